"""Data quality checks. Each returns its findings as a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockroll.functions.growth import is_number
from blockroll.operators import blocks, counts
from blockroll.operators.joins import broadcast_if_small
from blockroll.operators.indexes import PCTL_COLUMNS
from blockroll.plans.run import INDEX_LEVELS, HousingRun
from blockroll.specs import STATES, VINTAGES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _column_stats(df: DataFrame, table: str, columns: list[str],
                  stats: Callable[[str], dict[str, Column]]) -> DataFrame:
    """One row per column of a table with the column's aggregates, from a single scan."""
    rows = [F.struct(F.lit(c).alias("column_name"), *[v.alias(k) for k, v in stats(c).items()]) for c in columns]
    return df.agg(F.array(*rows).alias("stats")).select(F.lit(table).alias("table_name"), F.inline("stats"))


def delivery_audit(run: HousingRun) -> DataFrame:
    """Every expected state x vintage count file: its rows, fetch times, and whether it
    is missing. Unexpected files are not reported."""
    spark = run.spark
    expected = spark.createDataFrame(
        [(code, v.stamp, f"{code}_{name}_AddressBlockCountList_{v.stamp}.txt")
         for code, _, name in STATES for v in VINTAGES],
        "state_code string, stamp string, file_name string")
    got = (run.inputs.block_counts.groupBy("file_name")
           .agg(F.count("*").alias("n_rows"), F.min("fetched_at").alias("first_fetched_at"),
                F.max("fetched_at").alias("last_fetched_at")))
    return (expected.join(got, "file_name", "left")
            .select("state_code", "stamp", "file_name",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce(F.col("n_rows") == 0, F.col("n_rows").isNull()).alias("missing"),
                    "first_fetched_at", "last_fetched_at"))


def late_fetch_report(run: HousingRun, late_after_hours: float = 24.0) -> DataFrame:
    """Count files whose lines arrived in more than one fetch: lines fetched more than
    ``late_after_hours`` after the file's first line."""
    bc = run.inputs.block_counts
    # One row per delivered file (bounded by states x releases), checked and broadcast,
    # so a file holding a large share of the lines is never gathered into one task.
    first = broadcast_if_small(bc.groupBy("file_name").agg(F.min("fetched_at").alias("_first")))
    secs = F.col("fetched_at").cast("double") - F.col("_first").cast("double")
    return (bc.join(first, "file_name")
            .groupBy("file_name")
            .agg(F.count("*").cast("long").alias("n_lines"),
                 F.count_if(secs > late_after_hours * 3600).cast("long").alias("n_late"),
                 (F.max(secs) / 3600.0).alias("max_delay_hours"))
            .where(F.col("n_late") > 0))


def file_total_check(run: HousingRun) -> DataFrame:
    """Each count file's listed lines against its publisher's own total; a difference shows
    an incomplete file. Exact repeats count once."""
    lines = counts.parsed(run.inputs.block_counts.select(*counts.RAW_COLUMNS).distinct())
    listed = counts.not_total(F.col("block_geoid"))
    sums = lines.groupBy("file_name").agg(
        F.count_if(listed).cast("long").alias("n_lines"),
        F.coalesce(F.sum(F.when(listed, F.col("hu"))), F.lit(0)).cast("long").alias("listed_hu"),
        F.sum(F.when(~listed, F.col("hu"))).cast("long").alias("publisher_hu"))
    return sums.withColumn("diff_hu", F.col("listed_hu") - F.col("publisher_hu"))


def row_count_check(run: HousingRun, expected: dict[str, int] | None = None) -> DataFrame:
    """Row count of each built level and index table, against expected sizes."""
    expected = expected or {}
    frames = {"block": run.block_table()}
    for level in ("block_group", "tract", "county", "zcta", "cousub", "place", "ua", "state", "us", "cbsa"):
        frames[level] = run.rollup(level)
    for level in INDEX_LEVELS:
        frames[f"{level}_indexes"] = run.indexes(level)
    parts = [df.agg(F.count("*").cast("long").alias("n_rows")).select(F.lit(name).alias("level"), "n_rows")
             for name, df in frames.items()]
    exp = run.spark.createDataFrame([(k, int(v)) for k, v in expected.items()] or [("", None)],
                                    "level string, expected long")
    return (_union(parts).join(F.broadcast(exp), "level", "left")
            .select("level", "n_rows", "expected", (F.col("n_rows") == F.col("expected")).alias("ok")))


def percentile_range_check(run: HousingRun) -> DataFrame:
    """Minimum, maximum and count of every national percentile; all must be in 1-100."""
    parts = [_column_stats(run.indexes(level), f"{level}_indexes", PCTL_COLUMNS, lambda c: {
        "min_value": F.min(c).cast("int"), "max_value": F.max(c).cast("int"),
        "n_values": F.count(c), "n_rows": F.count("*")}) for level in INDEX_LEVELS]
    ok = F.coalesce((F.col("min_value") >= 1) & (F.col("max_value") <= 100), F.lit(True))
    return _union(parts).withColumn("ok", ok)


def missing_index_check(run: HousingRun) -> DataFrame:
    """Null, NaN and infinite values in every index column (three disjoint counts)."""
    parts = []
    for level in INDEX_LEVELS:
        df = run.indexes(level)
        parts.append(_column_stats(df, f"{level}_indexes", [c for c in df.columns if c.startswith("idx_")], lambda c: {
            "n_rows": F.count("*"), "n_null": F.count_if(F.col(c).isNull()), "n_nan": F.count_if(F.isnan(c)),
            "n_infinite": F.count_if(F.abs(c) == float("inf"))}))
    return _union(parts)


def growth_bounds_check(run: HousingRun, low: float = -0.05, high: float = 0.10) -> DataFrame:
    """Counties whose latest annual growth lies outside [low, high]; NaN is not flagged."""
    c = run.rollup("county").where(F.col("co_fips").isNotNull() & is_number(F.col("agr_25")))
    flag = F.when(F.col("agr_25") < low, "low").when(F.col("agr_25") > high, "high")
    return c.select("co_fips", "county_name", "agr_25", flag.alias("flag")).where(F.col("flag").isNotNull())


def state_totals_check(run: HousingRun) -> DataFrame:
    """Each state's share of national housing, and whether its total fell between vintages."""
    us = run.rollup("us").select(F.col("HU_20").alias("_us20"), F.col("HU_25").alias("_us25"))
    from blockroll.functions.growth import ieee_divide
    return (run.rollup("state").crossJoin(F.broadcast(us))
            .select("state_code", "state_name", "HU_20", "HU_24", "HU_25",
                    ieee_divide(F.col("HU_20"), F.col("_us20")).alias("share_20"),
                    ieee_divide(F.col("HU_25"), F.col("_us25")).alias("share_25"),
                    (F.col("HU_24") < F.col("HU_20")).alias("falls_20_24"),
                    (F.col("HU_25") < F.col("HU_24")).alias("falls_24_25")))


def duplicate_id_audit(run: HousingRun) -> DataFrame:
    """Ids occurring on two or more rows where one row per id is expected, with the
    number of distinct full rows among them (1 means exact repeats only)."""
    i = run.inputs
    bc = i.block_counts.where(counts.not_total(F.col("block_geoid")))
    sources = [
        (bc, F.col("file_name"), "block_geoid"),
        (i.zcta_blocks, F.lit("zcta_blocks"), "geoid_tabblock_20"),
        (i.ct_block_remap, F.lit("ct_block_remap"), "block_fips_2020"),
        (i.county_cbsa, F.lit("county_cbsa"), "county"),
    ]
    parts = []
    for df, source, idcol in sources:
        parts.append(df.where(F.col(idcol).isNotNull())
                     .groupBy(source.alias("source"), F.col(idcol).alias("id"))
                     .agg(F.count("*").cast("long").alias("n_rows"),
                          F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).cast("long").alias("n_distinct"))
                     .where(F.col("n_rows") >= 2))
    return _union(parts)


def malformed_count_rows(run: HousingRun) -> DataFrame:
    """Quarantine list: count lines whose housing or group-quarters text is not a whole number."""
    return counts.malformed_values(run.inputs.block_counts)


def ct_remap_gaps(run: HousingRun) -> DataFrame:
    """Connecticut blocks missing from the 2022 remap."""
    return blocks.remap_gaps(run.block_table())


def lookup_coverage(run: HousingRun) -> DataFrame:
    """Per state and lookup: blocks, blocks matched, share, and HU_25 of unmatched blocks."""
    per_lookup = [F.struct(
        F.lit(lookup).alias("lookup"), F.count("*").alias("n_blocks"), F.count(col).alias("n_matched"),
        (F.count(col) / F.count("*")).alias("share"),
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("HU_25"))), F.lit(0)).cast("long").alias("HU_25_unmatched"))
        for lookup, col in (("zcta", "zcta_20"), ("place", "place"), ("cousub", "cousub"), ("ua", "ua"))]
    return (run.block_table().groupBy("state_code").agg(F.array(*per_lookup).alias("lookups"))
            .select("state_code", F.inline("lookups")))


def block_parts_report(run: HousingRun) -> DataFrame:
    """Blocks delivered as several parts and how their parts changed across vintages."""
    return blocks.part_changes(run.identified_lines())


def level_total_conservation(run: HousingRun) -> DataFrame:
    """Each level's HU totals minus the national ones; 0 everywhere but ZCTA, which
    leaves out the blocks without a ZCTA."""
    lv = run.levels()
    us = lv.where(F.col("level") == "us").select(*[F.col(f"HU_{s}").alias(f"_us{s}") for s in ("20", "24", "25")])
    names_ = {"zcta_part": "zcta"}
    sums = (lv.where(F.col("level") != "us").groupBy("level")
            .agg(*[F.sum(f"HU_{s}").alias(f"_s{s}") for s in ("20", "24", "25")]))
    zcta_fix = (lv.where((F.col("level") == "zcta_part") & F.col("zcta_20").isNull())
                .agg(*[F.coalesce(F.sum(f"HU_{s}"), F.lit(0)).alias(f"_z{s}") for s in ("20", "24", "25")]))
    level_name = F.coalesce(*[F.when(F.col("level") == k, F.lit(v)) for k, v in names_.items()], F.col("level"))
    out = sums.crossJoin(F.broadcast(us)).crossJoin(F.broadcast(zcta_fix))
    diffs = {}
    for s in ("20", "24", "25"):
        minus = F.when(F.col("level") == "zcta_part", F.col(f"_z{s}")).otherwise(F.lit(0))
        diffs[f"diff_{s}"] = (F.col(f"_s{s}") - minus - F.col(f"_us{s}")).cast("long")
    return out.select(level_name.alias("level"), *[diffs[k].alias(k) for k in diffs])
