"""Every block's counts with the time in which they held.

A count line is known from the time it was fetched. So the block table has a state as of any
time: what it would be if only the lines fetched until then existed. The history keeps the
longest spans in which a block's state didn't change; a block's spans follow on each other, and
the last one is open.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockroll.operators.blocks import BLOCK_ID, vintage_sums
from blockroll.specs import MEASURES, VINTAGES, Vintage

KEY = ("state_code", BLOCK_ID)
STATE = (*MEASURES, "block_part_recs")


def _by_vintage(lines: DataFrame, vintages: tuple[Vintage, ...]) -> DataFrame:
    """Typed lines with their counts in the columns of their vintage."""
    count = lambda v, c: F.when(F.col("vintage") == v.suffix, F.col(c))
    return lines.select(*KEY, "block_geoid", "fetched_at",
                        *[count(v, c).alias(name) for v in vintages for name, c in ((v.hu, "hu"), (v.gq, "gq"))])


def _spans(lines: DataFrame, vintages: tuple[Vintage, ...]) -> DataFrame:
    """Spans of the blocks in ``lines``, which have their counts by vintage."""
    sums = [m for v in vintages for m in (v.hu, v.gq)]
    by_block = Window.partitionBy(*KEY)
    in_order = by_block.orderBy("fetched_at")
    until_then = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Each raw id counts from its first line on.
    first = F.row_number().over(Window.partitionBy(*KEY, "block_geoid").orderBy("fetched_at")) == 1
    states = lines.withColumn("_first", first.cast("long")).select(
        *KEY, "fetched_at", *[F.coalesce(F.sum(c).over(until_then), F.lit(0)).cast("long").alias(c) for c in sums],
        F.sum("_first").over(until_then).alias("block_part_recs"))
    # Lines of one fetch have the same state, so all but one of them change nothing.
    now = F.struct(*sums, "block_part_recs")
    changed = states.withColumn("before", F.lag(now).over(in_order)).where(F.col("before").isNull() | (F.col("before") != now))
    return (changed.withColumnRenamed("fetched_at", "valid_from")
            .withColumn("valid_to", F.lead("valid_from").over(by_block.orderBy("valid_from"))).select(*KEY, "valid_from", "valid_to", *STATE))


def block_history(known: DataFrame, unknown: DataFrame, vintages: tuple[Vintage, ...] = VINTAGES) -> DataFrame:
    """The spans of every block: state_code, block_geoid_2020, valid_from, valid_to (null while
    it is open), the six counts and block_part_recs. The lines come from :func:`counts.identified`
    and :func:`counts.unidentified`.

    Identified lines stay where they are, dealt by block. Those without an id make one null block for each
    state; they are summed by fetch before they meet, so any number of them spreads over all tasks.
    """
    by_fetch = unknown.groupBy(*KEY, "block_geoid", "fetched_at").agg(*[s.alias(c) for c, s in vintage_sums(vintages).items()])
    return _spans(_by_vintage(known, vintages), vintages).unionByName(_spans(by_fetch, vintages))


def as_of(history: DataFrame, time: datetime.datetime) -> DataFrame:
    """The blocks and counts that held at ``time``."""
    at = F.lit(time)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .drop("valid_from", "valid_to"))
