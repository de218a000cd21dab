"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.sources.sinks import stored

# Parent areas (states, counties, CBSAs, the nation) are bounded by US geography:
# about 3,200 counties and fewer CBSAs. Above this many rows a side is not broadcast.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast after checking it holds at most ``max_rows`` rows;
    a larger side is left to a shuffled join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """``df`` stored, for joins that shuffle both sides whatever their size.

    Places, cells and blocks are short numbers and repeated text: as files they take a small part of
    what they need in memory. Spark judges a stored table by its files, so it would send
    millions of such rows through the driver to every executor.
    """
    return stored(df).hint("merge")


def drop_repeats(df: DataFrame, max_hashes: int = BROADCAST_ROW_LIMIT, id_columns: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with exact repeats as one row, for wide rows of which few repeat.

    Only a hash of each row is shuffled to find those that may repeat; these are then compared as a
    whole, and all others stay where they are. With more than ``max_hashes`` repeated hashes, all rows are
    compared. Where few rows share their ``id_columns``, a hash of these does, and the other columns
    needn't be read for it.
    """
    row_hash = F.xxhash64(*(id_columns or df.columns))
    repeated = df.groupBy(row_hash.alias("_hash")).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("_hash")
    repeated = stored(repeated)
    n = repeated.count()
    if n == 0:
        return df
    if n > max_hashes:
        return df.dropDuplicates()
    hashed, repeated = df.withColumn("_hash", row_hash), F.broadcast(repeated)
    return (hashed.join(repeated, "_hash", "left_anti").drop("_hash")
            .unionByName(hashed.join(repeated, "_hash", "left_semi").drop("_hash").dropDuplicates()))
