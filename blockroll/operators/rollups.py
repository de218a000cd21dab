"""Rollups of the block table to every geographic level.

All levels come from one grouping-sets aggregation over the stored block table: one
scan, partial aggregation on the map side (so a county holding a large share of the
blocks collapses before the shuffle), and one exchange. Levels are told apart by
grouping_id(), never by null tests, because null keys are real groups (blocks with no
place, or with a lost Connecticut id, form their own rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.functions.growth import with_growth
from blockroll.operators.joins import broadcast_if_small
from blockroll.specs import GROWTH_COLUMNS, LEVELS, MEASURES, Level

KEY_COLUMNS = ("state_code", "block_group", "tract", "co_fips", "zcta_20", "cousub", "place", "ua", "cbsa23")
TOTALS = (*MEASURES, "block_recs")


def with_level_keys(blocks: DataFrame, bridge: DataFrame) -> DataFrame:
    """Adds the prefix keys of the rollup id (block_group, tract, co_fips) and cbsa23,
    the CBSA of the block's county (null for counties outside any CBSA or null ids).

    ``bridge`` (one row per county) should be marked for broadcast after a size check.
    """
    keyed = blocks.withColumns({
        lv.key: F.substring("block_geoid", 1, lv.prefix) for lv in LEVELS if lv.prefix is not None
    })
    return keyed.join(bridge.select(F.col("county").alias("co_fips"), "cbsa23"), "co_fips", "left")


def _grouping_columns(level: Level) -> list[str]:
    cols = ["state_code"] if level.per_state else []
    if level.key is not None:
        cols.append(level.key)
    return cols


def _grouping_id(cols: list[str]) -> int:
    """grouping_id() of a set: one bit per grouping column, 1 when the column is not
    grouped, the first column being the most significant bit."""
    gid = 0
    for c in KEY_COLUMNS:
        gid = (gid << 1) | (0 if c in cols else 1)
    return gid


def rollup_levels(keyed_blocks: DataFrame, levels: tuple[Level, ...] = LEVELS) -> DataFrame:
    """Sums of the six measures and the block count for every level at once.

    Returns one row per level and area with a ``level`` column naming the level; the
    other levels' key columns are null on its rows.
    """
    sets = [_grouping_columns(lv) for lv in levels]
    level_name = F.lit(None).cast("string")
    for lv, cols in zip(levels, sets):
        level_name = F.when(F.col("_gid") == _grouping_id(cols), F.lit(lv.name)).otherwise(level_name)
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES]
    # Each row is expanded once for every level, so blocks with the same keys are summed before.
    alike = keyed_blocks.groupBy(*KEY_COLUMNS).agg(*sums, F.count("*").alias("block_recs"))
    agg = alike.groupingSets(sets, *KEY_COLUMNS).agg(
        *sums, F.sum("block_recs").cast("long").alias("block_recs"), F.grouping_id().alias("_gid"))
    return agg.withColumn("level", level_name).drop("_gid")


def level_table(levels: DataFrame, name: str, growth: bool = True) -> DataFrame:
    """One level's rows from :func:`rollup_levels`, with its key columns and growth."""
    lv = next(x for x in LEVELS if x.name == name)
    out = levels.where(F.col("level") == name).select(*_grouping_columns(lv), *TOTALS)
    return with_growth(out) if growth else out


def merge_across_states(parts: DataFrame, key: str) -> DataFrame:
    """One national row per non-null area from its per-state rows: measures and
    block_recs re-summed, n_states = number of state rows; growth recomputed."""
    merged = (parts.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count("*").cast("long").alias("n_states"),
                   *[F.sum(c).cast("long").alias(c) for c in TOTALS]))
    return with_growth(merged).select(key, "n_states", *TOTALS, *GROWTH_COLUMNS)


def name_counties(county: DataFrame, names: DataFrame, states: DataFrame) -> DataFrame:
    """Adds county_name (the name the adjacency list assigns to the id) and state_name."""
    by_id = names.groupBy("county_geoid").agg(F.min("county_name").alias("county_name"))
    out = county.join(broadcast_if_small(by_id.withColumnRenamed("county_geoid", "co_fips")), "co_fips", "left")
    out = out.join(F.broadcast(states.select("state_code", "state_name")), "state_code", "left")
    return out.select("state_code", "co_fips", "county_name", "state_name", *TOTALS, *GROWTH_COLUMNS)


def name_states(state: DataFrame, states: DataFrame) -> DataFrame:
    """Adds state_name from the state dimension."""
    out = state.join(F.broadcast(states.select("state_code", "state_name")), "state_code", "left")
    return out.select("state_code", "state_name", *TOTALS, *GROWTH_COLUMNS)
