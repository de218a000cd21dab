"""Token counts of whole texts without encoding them.

A word (a run between spaces) has the same pieces wherever it stands. So pieces are counted
once per distinct word of the corpus, and a document's count is the sum over its words of
frequency times pieces.

The most frequent words, up to a fixed number, are sent to all tasks, which sum them on the
spot. Only a document's rarer words are shuffled to meet their counts; none of those is
frequent enough to crowd a task.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.llm.bpe import Vocabulary
from blockroll.llm.common import most_frequent, text_slices, with_row_id
from blockroll.llm.encode import SEPARATORS, read_vocabulary
from blockroll.sources.sinks import stored

VOCABULARY_FILE = "word_bpe_49k.json"
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
FREQUENT_WORDS = 300_000


class Words:
    """Cuts texts into words; a special token's string is a word of its own."""

    def __init__(self, special: dict[str, int]):
        self.special = special
        self.exact = regex.compile(r"\S+")
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def __call__(self, text: str) -> list[str]:
        split = self.exact.findall if any(c in text for c in SEPARATORS) else str.split
        if not any(s in text for s in self.special):
            return split(text)
        return [w for part in self.cut.split(text) for w in ([part] if part in self.special else split(part))]


def normalised(word: str) -> str:
    """Composed, then each character in lower case by itself, so a sigma has one form."""
    return unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()


def count_pieces(words: DataFrame, vocabulary: str) -> DataFrame:
    """``words`` (word, n) with ``pieces``, the number of tokens of the word."""
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, cut = Vocabulary(shared.value), regex.compile(PRE_TOKENS)
        for batch in batches:
            words_ = batch.column("word").to_pylist()
            tokens = [[] if w in known.special else cut.findall(normalised(w)) for w in words_]
            _, sizes = known.pieces([t.encode() for ts in tokens for t in ts])
            upto = np.concatenate(([0], np.cumsum(sizes)))
            pieces = np.diff(upto[np.cumsum([0, *map(len, tokens)])]) + [w in known.special for w in words_]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(pieces, pa.int64())],
                                             names=["word", "n", "pieces"])
    return words.mapInArrow(run, "word string, n long, pieces long")


def token_counts(docs: DataFrame, id_column: str = "doc_id", text: str = "text", limit: int = 2048,
                 vocabulary: str | None = None, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """One row per row of ``docs``: id, n_bytes (UTF-8), n_tokens and over_limit.

    Special tokens' strings in a text count as one token. Null texts are empty: 0 tokens.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or read_vocabulary(name=VOCABULARY_FILE)
    special = Vocabulary(vocabulary).special

    def corpus_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = Words(special), Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "n"])
            counts.clear()
            return out
        for _, texts in text_slices(batches, "text"):
            for t in texts:
                counts.update(words(t))
            if len(counts) > 500_000:
                yield flush()
        yield flush()

    texts = docs.select(F.col(text).alias("text"))
    distinct = texts.mapInArrow(corpus_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    known = stored(count_pieces(distinct, vocabulary))
    top = most_frequent(known.where(F.length("word") <= 64), frequent_words)
    frequent = spark.sparkContext.broadcast({r["word"]: r["pieces"] for r in top.select("word", "pieces").collect()})

    def per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with the sum over its frequent words, and one per rarer word."""
        words, pieces_of = Words(special), frequent.value.get
        for part, texts_ in text_slices(batches, "text"):
            of, rare, counts = [], [], []
            for i, t in enumerate(texts_):
                found = words(t)
                pieces = list(map(pieces_of, found))
                of.append(i)
                rare.append(None)
                if None in pieces:
                    left = Counter(w for w, n in zip(found, pieces) if n is None)
                    counts.append(sum(n for n in pieces if n is not None))
                    of += [i] * len(left)
                    rare += left.keys()
                    counts += left.values()
                else:
                    counts.append(sum(pieces))
            yield pa.RecordBatch.from_arrays(
                [part.column("row").take(pa.array(of, pa.int64())), pa.array(rare, pa.string()), pa.array(counts, pa.int64())],
                names=["row", "word", "n"])

    numbered = with_row_id(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), "row")
    found = numbered.select("row", "text").mapInArrow(per_document, "row long, word string, n long")
    rare = (found.where("word is not null").join(known.select("word", "pieces"), "word")
            .select("row", (F.col("n") * F.col("pieces")).alias("n")))
    sizes = numbered.select("row", "id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    sums = found.where("word is null").select("row", "n").union(rare).select(
        "row", F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("n_bytes"), "n")
    parts = sums.union(sizes.select("row", F.col("id").cast("long"), "n_bytes", F.lit(0).cast("long")))
    return (parts.groupBy("row").agg(F.max("id").alias(id_column), F.max("n_bytes").alias("n_bytes"),
                                     F.sum("n").alias("n_tokens"))
            .select(id_column, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
