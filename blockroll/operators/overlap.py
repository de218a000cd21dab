"""How far the blocks of two releases are the same, from one small sketch per state and release.

A theta sketch keeps a sample of the hashes of a set. Sketches of states merge into one of the
nation, and those of two releases give what both have and what only one has. So once a release
is sketched, it is compared with any other without reading its lines again. Sets of up to
2**LOG_SIZE blocks are counted exactly; in larger ones, a count is off by more than 1.2% of the
blocks of both releases together about once in 300 times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.operators.blocks import BLOCK_ID

LOG_SIZE = 16


def release_sketches(lines: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """(state_code, vintage, blocks): a sketch of the blocks that each release lists in each
    state. ``lines`` come from :func:`counts.distinct_lines`; those without an id count for none."""
    return (lines.where(F.col(BLOCK_ID).isNotNull()).groupBy("state_code", "vintage")
            .agg(F.theta_sketch_agg(BLOCK_ID, log_size).alias("blocks")))


def compare_releases(sketches: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """Per state and for the nation (null state_code), each pair of releases with the number of
    blocks in both (kept), only in the later (new) and only in the earlier one (gone).

    A state that a release lacks has no pair with it.
    """
    nation = sketches.groupBy("vintage").agg(F.theta_union_agg("blocks", log_size).alias("blocks"))
    every = sketches.unionByName(nation.withColumn("state_code", F.lit(None).cast("string")))
    a = every.select(F.col("state_code").alias("_state"), F.col("vintage").alias("from_vintage"), F.col("blocks").alias("a"))
    b = every.select("state_code", F.col("vintage").alias("to_vintage"), F.col("blocks").alias("b"))
    pairs = b.join(a, F.col("state_code").eqNullSafe(F.col("_state")) & (F.col("from_vintage") < F.col("to_vintage")))
    return pairs.select("state_code", "from_vintage", "to_vintage",
                        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("kept"),
                        F.theta_sketch_estimate(F.theta_difference("b", "a")).alias("new"),
                        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("gone"))
