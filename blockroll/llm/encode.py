"""BPE encoding and decoding with a lexicon of the corpus's frequent words.

The corpus is counted once; the most frequent chunks between spaces are compiled, with
their ids, into a minimal acyclic transducer that every executor memory-maps. Texts are
cut into such chunks; the transducer answers for most of them, and the others are cut into
pre-tokens and merged exactly. So the ids are those of the vocabulary's own encoder for any
lexicon, which only decides how many words are merged anew.

Ids are kept packed, four bytes each in little-endian order.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockroll.llm.bpe import Vocabulary
from blockroll.llm.common import most_frequent, text_slices
from blockroll.llm.lexicon import Lexicon, compile_lexicon
from blockroll.sources.sinks import checkpoint_root, stored

VOCABULARY_FILE = "byte_bpe_50k.json"
LEXICON_WORDS = 200_000

# Cuts of the vocabulary's own pattern never fall inside these chunks.
CHUNKS = r" ?\S+|\s+(?!\S)|\s+"
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Python's own functions take these for white space, Unicode doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """The text of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Chunker:
    """Cuts texts into chunks; a special token's string is a chunk of its own.

    Where no two white-space characters meet, as in most texts, a chunk starts at each
    space, and a line break is one by itself; that needs no pattern.
    """

    def __init__(self, special: dict[str, int]):
        self.special = special
        self.exact, self.spaces, self.control = regex.compile(CHUNKS), re.compile(r"\s\s"), re.compile(r"[\0\x1c-\x1f]")
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _find(self, text: str) -> list[str]:
        if self.spaces.search(text) or self.control.search(text):
            return self.exact.findall(text)
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")

    def __call__(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return self._find(text)
        return [c for part in self.cut.split(text) for c in ([part] if part in self.special else self._find(part))]


def pre_tokens(chunk: str, cut: regex.Pattern) -> list[str]:
    """The pre-tokens of a chunk. Most are a word, or a word and a stop."""
    word = chunk[1:] if chunk[:1] == " " else chunk
    if word.isalpha():
        return [chunk]
    if word[-1:] in (".", ",") and word[:-1].isalpha():
        return [chunk[:-1], chunk[-1]]
    return cut.findall(chunk)


def merge_chunks(chunks: list[str], vocabulary: Vocabulary, cut: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
    """The ids of many chunks, one after the other, and how many each has."""
    words = [pre_tokens(c, cut) for c in chunks]
    ids, sizes = vocabulary.pieces([w.encode() for ws in words for w in ws])
    upto = np.concatenate(([0], np.cumsum(sizes)))
    edges = np.cumsum([0, *map(len, words)])
    return ids, np.diff(upto[edges])


def count_chunks(texts: DataFrame, special: dict[str, int]) -> DataFrame:
    """(chunk, n) over the whole column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, counts = Chunker(special), Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["chunk", "n"])
            counts.clear()
            return out
        for _, texts_ in text_slices(batches, "text"):
            for text in texts_:
                counts.update(chunks(text))
            if len(counts) > 500_000:
                yield flush()
        yield flush()
    return texts.mapInArrow(run, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n"))


def build_lexicon(texts: DataFrame, vocabulary: str, words: int = LEXICON_WORDS) -> str:
    """Compiles the ``words`` most frequent chunks of ``text`` and gives the file to all
    executors. Returns its name. Special tokens are always in it. At most ``words`` chunks come to the driver; very long
    ones, which are never frequent words, aren't taken."""
    spark = texts.sparkSession
    known = Vocabulary(vocabulary)
    counts = stored(count_chunks(texts, known.special).where(F.length("chunk").between(1, 64)))
    frequent = most_frequent(counts, words).select("chunk").collect()
    chunks = [r["chunk"] for r in frequent if r["chunk"] not in known.special]
    ids, sizes = merge_chunks(chunks, known, regex.compile(PRE_TOKENS))
    entries = dict(zip((c.encode() for c in chunks), np.split(ids, np.cumsum(sizes)[:-1])))
    data = compile_lexicon(entries | {token.encode(): [i] for token, i in known.special.items()})
    return share_file(spark, data, "lexicon")


def share_file(spark: SparkSession, data: bytes, name: str) -> str:
    """Writes a file to the shared checkpoint folder, from where each executor fetches it."""
    name = f"{name}-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark).rstrip('/')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(data)
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode(docs: DataFrame, text: str = "text", out: str = "token_ids", vocabulary: str | None = None,
           lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` with column ``out``: the packed ids of each whole text.

    A null text is empty and has no ids. A column named like ``out`` is replaced.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or read_vocabulary()
    lexicon_file = build_lexicon(docs.select(F.col(text).alias("text")), vocabulary, lexicon_words)
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, lexicon = Vocabulary(shared.value), Lexicon(SparkFiles.get(lexicon_file))
        chunks, cut = Chunker(known.special), regex.compile(PRE_TOKENS)
        for part, texts in text_slices(batches, "text"):
            numbers: dict[str, int] = {}
            found, ends = [], []
            for t in texts:
                found += [numbers.setdefault(c, len(numbers)) for c in chunks(t)]
                ends.append(len(found))
            distinct = list(numbers)
            rank = lexicon.ranks([c.encode() for c in distinct])
            seen = np.maximum(rank, 0)
            start = lexicon.starts[seen].astype(np.int64)
            size = lexicon.starts[seen + 1] - start
            unseen = np.flatnonzero(rank < 0)
            more, sizes = merge_chunks([distinct[i] for i in unseen.tolist()], known, cut)
            start[unseen], size[unseen] = len(lexicon.ids) + np.cumsum(sizes) - sizes, sizes
            pool = np.concatenate((lexicon.ids, more.astype(np.int32)))
            order = np.array(found, dtype=np.int64)
            lengths = size[order]
            upto = np.concatenate(([0], np.cumsum(lengths)))
            ids = pool[np.repeat(start[order] - upto[:-1], lengths) + np.arange(upto[-1])].astype("<u4")
            edges = [0, *upto[np.array(ends, dtype=np.int64)].tolist()]
            packed = [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in part.schema.names if c != "text"],
                                              pa.array(packed, pa.binary())],
                                             names=[*[c for c in part.schema.names if c != "text"], "ids"])

    rest = [c for c in docs.columns if c != out]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"), F.col(text).alias("text"))
    schema = packed.select("rest", F.lit(b"").alias("ids")).schema
    return packed.mapInArrow(run, schema).select("rest.*", F.col("ids").alias(out))


def decode(encoded: DataFrame, ids: str = "token_ids", out: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with column ``out``: the text of packed ids, special tokens included.
    Bytes that aren't UTF-8 become U+FFFD; null ids give the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    @F.arrow_udf("string")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = Vocabulary(shared.value).token_bytes().__getitem__
        for column in columns:
            yield pa.array((b"".join(map(token, np.frombuffer(x.as_py() or b"", "<u4").tolist()))
                            .decode("utf-8", "replace") for x in column), pa.string())
    return encoded.withColumn(out, texts(F.col(ids)))
