"""Reports that compare counties with the counties around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.functions.growth import ieee_divide, is_number
from blockroll.operators.components import components
from blockroll.operators.joins import broadcast_if_small
from blockroll.plans.run import HousingRun
from blockroll.sources.sinks import stored


def county_totals(run: HousingRun) -> DataFrame:
    """HU_20, HU_24 and HU_25 of each county, blocks filed under another state included."""
    return (run.rollup("county").where(F.col("co_fips").isNotNull()).groupBy("co_fips")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("HU_20", "HU_24", "HU_25")]))


def adjoining(county_adjacency: DataFrame) -> DataFrame:
    """Pairs (co_fips, neighbor) of different counties that share a border, each in both
    directions and once, whichever way the adjacency list names them."""
    pairs = county_adjacency.select(F.col("county_geoid").alias("co_fips"), F.col("neighbor_geoid").alias("neighbor"))
    return pairs.union(pairs.select("neighbor", "co_fips")).where("co_fips <> neighbor").distinct()


def county_neighbor_growth(run: HousingRun) -> DataFrame:
    """Each county's growth beside that of its neighbours taken together."""
    counties = broadcast_if_small(county_totals(run))
    around = (adjoining(run.inputs.county_adjacency)
              .join(counties.withColumnRenamed("co_fips", "neighbor"), "neighbor").groupBy("co_fips")
              .agg(F.count("*").alias("n"), *[F.sum(c).alias(f"_{c}") for c in ("HU_20", "HU_24", "HU_25")]))
    return county_totals(run).join(around, "co_fips", "left").select(
        "co_fips", ieee_divide(F.col("HU_25"), F.col("HU_20")).alias("hgi_20_25"),
        ieee_divide(F.col("HU_25"), F.col("HU_24")).alias("hgi_25"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_neighbors"),
        ieee_divide(F.col("_HU_25"), F.col("_HU_20")).alias("neighbor_hgi_20_25"),
        ieee_divide(F.col("_HU_25"), F.col("_HU_24")).alias("neighbor_hgi_25"))


def growth_regions(run: HousingRun) -> DataFrame:
    """Counties that outgrew the nation since 2020, joined with adjoining ones into regions.

    A region is named after its smallest county id.
    """
    nation = run.rollup("us").select(F.col("hgi_20_25").alias("national"))
    ratio = ieee_divide(F.col("HU_25"), F.col("HU_20"))
    fast = stored(county_totals(run).crossJoin(F.broadcast(nation)).where(is_number(ratio) & (ratio > F.col("national")))
                  .select("co_fips", (F.col("HU_25") - F.col("HU_20")).alias("gain")))
    links = (adjoining(run.inputs.county_adjacency).join(fast.select("co_fips"), "co_fips", "left_semi")
             .join(fast.select(F.col("co_fips").alias("neighbor")), "neighbor", "left_semi"))
    roots = components(links.select(F.col("co_fips").alias("a"), F.col("neighbor").alias("b")))
    members = (fast.join(roots, F.col("co_fips") == F.col("node"), "left")
               .select("co_fips", F.coalesce("root", "co_fips").alias("region_id"), "gain"))
    regions = members.groupBy("region_id").agg(F.count("*").cast("long").alias("region_counties"),
                                               F.sum("gain").cast("long").alias("region_hg_20_25"))
    return members.join(regions, "region_id").select("co_fips", "region_id", "region_counties", "region_hg_20_25")
