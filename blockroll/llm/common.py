"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of text handled at once inside a task, so that a batch of very long
# documents takes no more memory than a batch of short ones.
CHARS_PER_SLICE = 1_500_000


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or the first variant of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Adds a number that is unique to each row, also among rows that repeat exactly."""
    return df.withColumn(name, F.monotonically_increasing_id())


def text_slices(batches: Iterator[pa.RecordBatch], text_column: str,
                chars_per_slice: int = CHARS_PER_SLICE) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cuts Arrow batches into slices of about ``chars_per_slice`` characters.

    Yields each slice with its texts; a null text is the empty text.
    """
    for batch in batches:
        texts, start, chars = [], 0, 0
        for i, text in enumerate(batch.column(text_column)):
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars >= chars_per_slice or i == batch.num_rows - 1:
                yield batch.slice(start, i + 1 - start), texts
                texts, start, chars = [], i + 1, 0


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``n``: as many as fit in ``limit`` when rows
    of nearly equal n go together. So no more than ``limit`` rows are ever gathered."""
    step = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    least, total = None, 0
    for r in sizes:
        total += r["count"]
        if total > limit:
            break
        least = r["step"]
    return counts.where(step >= least) if least is not None else counts.limit(0)
