"""Rollups to areas that cut through blocks, by each area's share of a block."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockroll.functions.text import build_geoid, is_label_row, parse_double
from blockroll.specs import MEASURES


def block_shares(raw: DataFrame, code: str, parts: int, *more: str) -> DataFrame:
    """Lines of a correspondence file family as geoid, area code, the columns ``more`` and ``share``, the
    part of the block that lies in the area. Label rows go, exact repeats count once, and a share
    that is no number is 0. Lines are dealt over ``parts`` partitions by geoid."""
    geoid = build_geoid(F.col("county"), F.col("tract"), F.col("block"))
    rows = raw.where(~is_label_row(F.col("county"))).withColumn("geoid", geoid).repartition(parts, "geoid").dropDuplicates()
    return rows.select("geoid", code, *more, F.coalesce(parse_double(F.col("afact2")), F.lit(0.0)).alias("share"))


def allocated_rollup(blocks: DataFrame, shares: DataFrame, parts: int, *keys: str) -> DataFrame:
    """The measures summed per state and the columns ``keys`` of ``shares``, each block split by its shares.

    A block without a line goes whole to the null area of its state. Lines are as many as blocks but
    small as files, so Spark would send them all to every executor; here both are dealt by block instead.
    """
    split = (blocks.select("state_code", "block_geoid_2020", *MEASURES).repartition(parts, "block_geoid_2020")
             .join(shares.hint("merge"), F.col("block_geoid_2020") == F.col("geoid"), "left"))
    share = F.when(F.col("geoid").isNull(), F.lit(1.0)).otherwise(F.col("share"))
    return split.groupBy("state_code", *keys).agg(*[F.sum(F.col(m) * share).alias(m) for m in MEASURES])


def whole_units(sums: DataFrame, within: str, code: str, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """``sums`` with whole ``measures`` that still add up within each ``within``.

    Each area gets its measure rounded down, and the units that are then left in the whole go one
    by one to the areas with the largest fractions (of equal ones to the smallest code, null
    first). So every area is within one unit of its exact sum, which simple rounding can't
    offer together with right totals. Fractions count to six decimals, as sums of shares are
    exact to no more. ``sums`` has one row per area, of which a state has few.
    """
    area = Window.partitionBy(within)
    exact = {m: F.round(m, 6).cast("decimal(24,6)") for m in measures}
    parts = sums.select(within, code, *[F.floor(x).alias(m) for m, x in exact.items()],
                        *[(x - F.floor(x)).alias(f"_part_{m}") for m, x in exact.items()])
    left = {m: F.round(F.sum(f"_part_{m}").over(area), 0) for m in measures}
    place = {m: F.row_number().over(area.orderBy(F.desc(f"_part_{m}"), F.asc_nulls_first(code))) for m in measures}
    return parts.select(within, code, *[(F.col(m) + (place[m] <= left[m]).cast("int")).cast("long").alias(m) for m in measures])
