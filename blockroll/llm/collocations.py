"""Collocations: phrases whose words stand together more often than their parts would suggest.

Phrases are counted in suffix trees that reach three words deep, as follows. Every word of a text
begins a suffix, cut after three words or at the end of its piece. Suffixes are shared out by their first word,
in groups that fit a memory budget; a word that begins too many suffixes is extended by the
next one, so that its suffixes spread over many groups. Each group is a subtree of its own: its
sorted suffixes are the leaves, and the count of a phrase is the total of the leaves below it.

Suffixes travel in packs, as numbers into a list of the pack's words, and a pack holds each
different suffix once with its count. So a very common phrase is no more work than a rare one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockroll.llm.common import text_slices
from blockroll.operators.joins import broadcast_if_small
from blockroll.sources.sinks import stored

MIN_COUNT = 10
MAX_SHARE_INSIDE = 50   # per cent of a phrase's places that may lie inside one longer phrase
SUFFIXES_PER_GROUP = 1_000_000
# Words that are extended have more than this part of all words, so there are no more of them.
EXTENDED_SHARE = 1 / 50_000
CHARS_AT_ONCE = 6_000_000
WORDS_AT_ONCE = 1_000_000
ID_BITS = 21            # numbers the words of a pack, of which there are fewer than 2**21

# Ends a piece. It separates pieces itself, so no word is like it.
END = b"."
ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\n" * 10)
PACK = "group int, lang string, words binary, suffixes binary, counts binary"


def _words(text: str) -> list[bytes]:
    """The words of a text in lower case, with END after each piece."""
    return (text.encode().lower().translate(ENDS).replace(b"\n", b" . ") + b" .").split()


def _by_language(part: pa.RecordBatch, texts: list[str]) -> Iterator[tuple[str, list[bytes]]]:
    words: dict[str, list[bytes]] = {}
    for lang, text in zip(part.column("lang").to_pylist(), texts):
        words.setdefault(lang, []).extend(_words(text))
    yield from words.items()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches, "text", CHARS_AT_ONCE):
        for lang, words in _by_language(part, texts):
            found = Counter(words)
            del found[END]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary()).cast(pa.string()),
                 pa.array(found.values(), pa.int64())], names=["lang", "phrase", "n"])


def _groups(lang: str, words: list[bytes], first: np.ndarray, second: np.ndarray, extended: frozenset,
            n_groups: int) -> np.ndarray:
    """The group of each suffix, by its first word or first two."""
    seed = crc32(lang.encode())
    hashes = np.fromiter((crc32(w, seed) for w in words), np.uint64, len(words))
    long = np.fromiter(((lang, w) in extended for w in words), bool, len(words))
    mixed = (hashes[first] + np.where(long[first], hashes[second] + np.uint64(1), np.uint64(0)) * np.uint64(0x9E3779B1))
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % n_groups


def _packs(extended, n_groups: int):
    """A function for mapInArrow over (lang, text): all suffixes of two or more words, as packs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text", CHARS_AT_ONCE):
            for lang, words in _by_language(part, texts):
                for at in range(0, len(words), WORDS_AT_ONCE):
                    yield _packed(lang, words[at:at + WORDS_AT_ONCE + 2], extended.value, n_groups)
    return run


def _packed(lang: str, tokens: list[bytes], extended: frozenset, n_groups: int) -> pa.RecordBatch:
    """The packs of the suffixes that begin at one of the first WORDS_AT_ONCE tokens."""
    number = {w: i for i, w in enumerate(dict.fromkeys([END, *tokens]))}
    words = list(number)
    ids = np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens))
    ids = np.append(ids, [0, 0])
    n = min(len(tokens), WORDS_AT_ONCE)
    first, second, third = ids[:n], ids[1:n + 1], ids[2:n + 2]
    whole = (first > 0) & (second > 0)
    suffixes, counts = np.unique((first << 2 * ID_BITS | second << ID_BITS | third)[whole], return_counts=True)
    mask = (1 << ID_BITS) - 1
    three = np.stack([suffixes >> 2 * ID_BITS, suffixes >> ID_BITS & mask, suffixes & mask])
    group = _groups(lang, words, three[0], three[1], extended, n_groups)
    order = np.argsort(group, kind="stable")
    group, three, counts = group[order], three[:, order], counts[order].astype(np.int32)
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else np.zeros(1, int)
    listed, packed, sizes = [], [], []
    for start, end in zip(edges[:-1], edges[1:]):
        used, inverse = np.unique(np.append(three[:, start:end], 0), return_inverse=True)  # END comes first
        listed.append(b" ".join([words[i] for i in used]))
        packed.append(inverse[:-1].astype(np.int32).tobytes())
        sizes.append(counts[start:end].tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(group[edges[:-1]], pa.int32()), pa.array([lang] * len(listed), pa.string()),
         *(pa.array(x, pa.binary()) for x in (listed, packed, sizes))],
        names=["group", "lang", "words", "suffixes", "counts"])


class _Subtree:
    """The suffixes of one group and language."""

    def __init__(self) -> None:
        self.number: dict[bytes, int] = {END: 0}
        self.leaves = np.zeros((3, 0), np.int32)
        self.counts = np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, words: bytes, suffixes: bytes, counts: bytes) -> None:
        ids = np.array([self.number.setdefault(w, len(self.number)) for w in words.split(b" ")], np.int32)
        self.waiting.append((ids[np.frombuffer(suffixes, np.int32)].reshape(3, -1), np.frombuffer(counts, np.int32)))
        if sum(len(c) for _, c in self.waiting) > max(SUFFIXES_PER_GROUP, len(self.counts)):
            self._merge()

    def _merge(self) -> None:
        """Sorts the leaves and adds up those that are alike."""
        leaves = np.concatenate([self.leaves, *(s for s, _ in self.waiting)], axis=1)
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        order = np.lexsort(leaves[::-1])
        leaves = leaves[:, order]
        new = self._starts(leaves)
        self.leaves, self.counts, self.waiting = leaves[:, new], np.add.reduceat(counts[order], new), []

    @staticmethod
    def _starts(leaves: np.ndarray) -> np.ndarray:
        """Where each different column begins."""
        return np.flatnonzero(np.append(True, (leaves[:, 1:] != leaves[:, :-1]).any(axis=0)))

    def phrases(self, lang: str, min_count: int) -> pa.RecordBatch:
        """Phrases of two and three words with at least ``min_count`` places."""
        self._merge()
        words = list(self.number)
        pair = self._starts(self.leaves[:2])
        totals = np.add.reduceat(self.counts, pair)
        often = totals >= min_count
        found = [(*self.leaves[:2, i], None, n) for i, n in zip(pair[often], totals[often])]
        often = np.flatnonzero((self.counts >= min_count) & (self.leaves[2] > 0))
        found += [(*self.leaves[:, i], self.counts[i]) for i in often]
        text = lambda k: pa.array([words[f[k]].decode() if f[k] is not None else None for f in found], pa.string())
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), text(0), text(1), text(2),
                                           pa.array([int(f[3]) for f in found], pa.int64())],
                                          names=["lang", "first", "second", "third", "n"])


def _subtrees(min_count: int):
    """A function for mapInArrow over packs in the order of their groups: the frequent phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, tree = None, None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("group", "lang", "words", "suffixes", "counts"))):
                group, lang, words, suffixes, counts = (x.as_py() for x in row)
                if (group, lang) != here:
                    if tree:
                        yield tree.phrases(here[1], min_count)
                    here, tree = (group, lang), _Subtree()
                tree.add(words, suffixes, counts)
        if tree:
            yield tree.phrases(here[1], min_count)
    return run


def phrase_counts(docs: DataFrame, lang: str = "lang", text: str = "text",
                  min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All words (lang, phrase, n), and the phrases of two and three words with at least
    ``min_count`` places (lang, first, second, third, n; third is null for two words)."""
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = stored(rows.mapInArrow(_word_counts, "lang string, phrase string, n long")
                   .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    total = words.agg(F.sum("n")).first()[0] or 0
    most = max(SUFFIXES_PER_GROUP / 8, total * EXTENDED_SHARE)
    extended = frozenset((r["lang"], r["phrase"].encode()) for r in words.where(F.col("n") > most).collect())
    packs = rows.mapInArrow(_packs(docs.sparkSession.sparkContext.broadcast(extended), total // SUFFIXES_PER_GROUP + 1), PACK)
    counted = (packs.repartition("group").sortWithinPartitions("group", "lang")
               .mapInArrow(_subtrees(min_count), "lang string, first string, second string, third string, n long"))
    return words, stored(counted)


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", top: int = 2000,
                 min_count: int = MIN_COUNT) -> DataFrame:
    """Each language's ``top`` phrases of two or three words: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words of the language. The
    score is a * a / (l * r) in millionths, rounded down, for the cut into parts that gives the
    least (of several, the first). A pair of words goes if half its places or more lie inside one
    phrase of three. Equal scores rank by a, then by phrase.

    Phrases don't reach over ``.,;:!?`` or line ends, and only A-Z are lower-cased. Null texts are
    empty, rows without a language count as ``und``, repeated rows count each time, and without
    any phrase the result is empty. Other columns are not read.
    """
    words, phrases = phrase_counts(docs, lang, text, min_count)
    both = lambda a, b: F.concat_ws(" ", a, b)
    named = phrases.withColumn("phrase", F.concat_ws(" ", "first", "second", "third"))
    known = stored(words.where(F.col("n") >= min_count).unionByName(named.where("third is null").select("lang", "phrase", "n")))
    longer = (named.where("third is not null")
              .select("lang", F.explode(F.array(both("first", "second"), both("second", "third"))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("inside")))
    kept = (named.join(longer, ["lang", "phrase"], "left")
            .where(F.col("third").isNotNull() | F.col("inside").isNull()
                   | (100 * F.col("inside") < MAX_SHARE_INSIDE * F.col("n"))))
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    first, second, third = F.col("first"), F.col("second"), F.col("third")
    cuts = F.when(third.isNull(), F.array(cut(1, first, second))).otherwise(
        F.array(cut(1, first, both(second, third)), cut(2, both(first, second), third)))
    # Stored, so that each join has shuffles of its own, in which Spark can split a very common word.
    halves = stored(kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("cut")))
    part = lambda side, n: known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    scored = (stored(halves.select("lang", "phrase", "a", "cut.*").join(part("left", "l"), ["lang", "left"]))
              .join(part("right", "r"), ["lang", "right"]))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (scored.withColumn("up", (F.lit(10**6) * exact("a") * exact("a")).cast("decimal(38,0)"))
              .withColumn("down", (exact("l") * exact("r")).cast("decimal(38,0)"))
              .withColumn("score", F.expr("up div down")))
    best = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.*").withColumn("part", F.spark_partition_id()))
    # The best of each partition first, so that no task has to sort a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    totals = broadcast_if_small(words.groupBy("lang").agg(F.sum("n").alias("n")))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
