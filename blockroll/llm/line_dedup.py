"""Line deduplication by overlapping three-line windows.

Every run of three consecutive lines is hashed. A run that occurs more than once in the
corpus stays where it occurs first (by document id, then row, then line); the lines of its later
occurrences are removed. Windows overlap, so a long repeated passage goes as a whole,
and a line is never removed merely because it is common on its own.

Only digests are grouped: occurrences are counted and their first place found with
partial aggregation, and the occurrences meet their first place in a join that Spark can
split where one window is very frequent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.llm.common import free_name, text_slices, with_row_id
from blockroll.sources.sinks import stored

WINDOW_LINES = 3
HAS_WORD = re.compile(r"[^\x20\x09-\x0D]")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per window: its row, the numbers of its first and last line, and its digest.
    Lines without a word are passed over, and spaces around a line don't count."""
    for part, texts in text_slices(batches, "text"):
        rows, ids, first, last, digests = [], [], [], [], []
        for row, doc, text in zip(part.column("row").to_pylist(), part.column("id").to_pylist(), texts):
            lines = [(i, line.strip().encode()) for i, line in enumerate(text.split("\n")) if HAS_WORD.search(line)]
            for k in range(len(lines) - WINDOW_LINES + 1):
                window = lines[k:k + WINDOW_LINES]
                rows.append(row)
                ids.append(doc)
                first.append(window[0][0])
                last.append(window[-1][0])
                digests.append(xxhash.xxh3_128_digest(b"\n".join(line for _, line in window)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), pa.array(ids, pa.int64()), pa.array(first, pa.int32()),
             pa.array(last, pa.int32()), pa.array(digests, pa.binary())],
            names=["row", "id", "first", "last", "digest"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the lines listed in ``cut`` from ``text``."""
    for part, texts in text_slices(batches, "text"):
        at = part.schema.get_field_index("text")
        out = part.column(at).to_pylist()
        for i, cut in enumerate(part.column("cut").to_pylist()):
            if cut:
                gone = {k for start, end in zip(cut[::2], cut[1::2]) for k in range(start, end + 1)}
                out[i] = "\n".join(line for k, line in enumerate(texts[i].split("\n")) if k not in gone)
        yield part.set_column(at, part.schema.field(at), pa.array(out, part.schema.field(at).type))


def repeated_lines(texts: DataFrame) -> DataFrame:
    """For columns ``row`` (unique), ``id`` and ``text``: the spans of lines to remove.

    Returns row and ``cut``, an array of first and last line numbers in turn; rows that
    lose nothing are absent. Where an occurrence overlaps the first one in its own
    document, only the lines beyond the first one go.
    """
    windows = texts.mapInArrow(_windows, "row long, id long, first int, last int, digest binary")
    place = F.struct(F.coalesce("id", F.lit(2**63 - 1)).alias("id"), "row", "first", "last")
    repeated = (windows.groupBy("digest").agg(F.min(place).alias("kept"), F.count("*").alias("n"))
                .where("n > 1").select("digest", "kept"))
    later = (windows.join(repeated, "digest")
             .where((F.col("row") != F.col("kept.row")) | (F.col("first") != F.col("kept.first")))
             .withColumn("first", F.when(F.col("row") == F.col("kept.row"),
                                         F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first")))
             .where("first <= last"))
    return later.groupBy("row").agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("cut"))


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, all other columns unchanged.

    Every row stays: one that repeats another entirely is left with what no window
    covers, often the empty text. Null and short texts (under three lines) don't change.
    A null id ranks last.
    """
    row, cut = free_name(docs, "row"), free_name(docs, "cut")
    numbered = stored(with_row_id(docs, row))
    found = repeated_lines(numbered.select(F.col(row).alias("row"), F.col(id_column).cast("long").alias("id"),
                                           F.col(text).alias("text")))
    joined = numbered.join(found.select(F.col("row").alias(row), F.col("cut").alias(cut)), row, "left")
    rest = [c for c in docs.columns if c != text]
    packed = joined.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"), F.col(text).alias("text"),
                           F.col(cut).alias("cut"))
    done = packed.mapInArrow(_cut, packed.schema)
    return done.select(*[F.col("text").alias(c) if c == text else F.col(f"rest.`{c}`") for c in docs.columns])
