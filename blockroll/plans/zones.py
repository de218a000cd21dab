"""Reports on what lies near what, whatever boundaries run between."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.functions.growth import ieee_divide
from blockroll.operators import blocks, nearby
from blockroll.operators.components import components
from blockroll.operators.joins import spread
from blockroll.operators.nearby import CELL, CUBE, XYZ
from blockroll.plans.run import HousingRun
from blockroll.sources.sinks import stored

COUNTS = ("HU_20", "HU_24", "HU_25")


def block_points(run: HousingRun) -> DataFrame:
    """geoid, lat and lon of each block with a valid internal point; of several points the one
    with the smallest latitude, then longitude."""
    lat, lon = F.col("intptlat"), F.col("intptlon")
    return (run.crosswalk("place").where(F.col("geoid").isNotNull() & nearby.is_valid(lat, lon))
            .groupBy("geoid").agg(F.min(F.struct(lat.alias("lat"), lon.alias("lon"))).alias("at")).select("geoid", "at.*"))


# -- blocks that the remap lacks --------------------------------------------------------

def ct_remap_inference(run: HousingRun) -> DataFrame:
    """A planning region and 2022 id for each block that the remap lacks: the region that most
    mapped blocks of its tract have, else that of the nearest mapped block."""
    gaps = stored(blocks.remap_gaps(run.block_table()).select("block_geoid_2020").distinct())
    mapped = run.inputs.ct_block_remap.select(F.col("block_fips_2020").alias("geoid"),
                                              F.substring("block_fips_2022", 1, 5).alias("region"))
    tract = lambda c: F.substring(c, 1, 11).alias("tract")
    votes = mapped.groupBy(tract("geoid"), "region").count().where("region is not null")
    # The most votes first, then the smallest region.
    by_tract = votes.groupBy("tract").agg(F.min(F.struct(-F.col("count"), "region"))["region"].alias("by_tract"))
    voted = stored(gaps.withColumn("tract", tract("block_geoid_2020")).join(by_tract, "tract", "left").drop("tract"))
    points = block_points(run).select("geoid", *nearby.in_space(F.col("lat"), F.col("lon")))
    asked = (voted.where("by_tract is null").select(F.col("block_geoid_2020").alias("geoid")).join(points, "geoid"))
    near = nearby.nearest(asked, mapped.where("region is not null").join(points, "geoid").select("region", *XYZ).distinct(),
                          "geoid", "region")
    region = F.coalesce("by_tract", "region")
    return (voted.join(near.withColumnRenamed("geoid", "block_geoid_2020"), "block_geoid_2020", "left")
            .select("block_geoid_2020", region.alias("region"),
                    F.concat(region, F.substring("block_geoid_2020", 6, 100)).alias("proposed_block_geoid"),
                    F.when(F.col("by_tract").isNotNull(), "tract").when(F.col("region").isNotNull(), "nearest").alias("basis")))


# -- clusters of new housing -------------------------------------------------------------

def _dense_spots(spots: DataFrame, side: float, min_units: int) -> DataFrame:
    """``spots`` with ``is_dense``: at least ``min_units`` within ``side``.

    A cell's spots are all near each other, so those of a full cell are dense. Of the others,
    few in each cell, most are settled by the cells that lie within reach as a whole.
    """
    half = nearby.diagonal(side) / 2
    cells = spread(spots.groupBy(*CUBE, *CELL).agg(F.sum("units").alias("cell_units"))
                   .withColumn("middle", nearby.middle(side)))
    full = cells.where(F.col("cell_units") >= min_units).select(*CELL, F.lit(True).alias("is_full"))
    rated = spread(spots.join(full, CELL, "left"))
    at = F.struct(*XYZ).alias("at")
    reach = spread(nearby.around(rated.where("is_full is null").select("spot", at, *CUBE)).join(cells, CUBE)
                   .select("spot", "at", *CELL, "cell_units", nearby.distance("at", "middle").alias("far"))
                   .where(F.col("far") <= side + half))
    whole = F.col("far") + half <= side
    sure = reach.groupBy("spot").agg(F.coalesce(F.sum(F.when(whole, F.col("cell_units"))), F.lit(0)).alias("sure"))
    open_ = spread(sure.where(F.col("sure") < min_units))
    cut = (reach.where(~whole).join(open_.select("spot"), "spot", "left_semi").select("spot", "at", *CELL)
           .join(spots.select(*CELL, F.struct(*XYZ).alias("place"), "units"), CELL)
           .where(nearby.distance("at", "place") <= side).groupBy("spot").agg(F.sum("units").alias("more")))
    counted = (sure.join(cut, "spot", "left")
               .select("spot", (F.col("sure") + F.coalesce("more", F.lit(0)) >= min_units).alias("enough")))
    return rated.join(counted, "spot", "left").withColumn("is_dense", F.coalesce("is_full", "enough")).drop("is_full", "enough")


def _linked_cells(dense: DataFrame, side: float) -> DataFrame:
    """cell_x, ..., and ``zone``, the same for all dense spots that chains of near ones link."""
    half = nearby.diagonal(side) / 2
    node = F.struct(*CELL)
    cells = spread(dense.select(*CUBE, *CELL).distinct().withColumn("node", node).withColumn("middle", nearby.middle(side)))
    other = cells.select(*CUBE, F.col("node").alias("other"), F.col("middle").alias("other_middle"))
    far = nearby.distance("middle", "other_middle")
    pairs = spread(nearby.around(cells.select("node", "middle", *CUBE)).join(other, CUBE).where("node < other")
                   .select("node", "other", far.alias("far")).where(F.col("far") <= side + 2 * half))

    def zones(links: DataFrame) -> DataFrame:
        roots = components(links.select(F.col("node").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "of")
        return spread(cells.join(roots, F.col("node") == F.col("of"), "left")
                      .select("node", *CELL, F.coalesce("root", "node").alias("zone")))

    sure = pairs.where(F.col("far") + 2 * half <= side).select("node", "other")
    first = zones(sure)
    # Only cells that aren't linked yet are compared spot by spot.
    zone_of = lambda c, name: first.select(F.col("node").alias(c), F.col("zone").alias(name))
    apart = (pairs.where(F.col("far") + 2 * half > side).join(zone_of("node", "a"), "node").join(zone_of("other", "b"), "other")
             .where("a <> b").select("node", "other"))
    spots = lambda c, at: dense.select(node.alias(c), F.struct(*XYZ).alias(at))
    more = (apart.join(spots("node", "at"), "node").join(spots("other", "place"), "other")
            .where(nearby.distance("at", "place") <= side).select("node", "other").distinct())
    return zones(sure.union(more)).select(*CELL, "zone")


def new_development_clusters(run: HousingRun, radius_km: float = 2.0, min_units: int = 100) -> DataFrame:
    """Dense clusters of newly built blocks: one row for each block of a cluster.

    A block is dense if it and the new blocks within ``radius_km`` have ``min_units`` homes together.
    Chains of near dense blocks make a cluster, named after its smallest block id; other new
    blocks near a dense one join the cluster of the nearest.
    """
    side = nearby.chord(radius_km)
    new = run.block_table().where("HU_20 = 0 and HU_25 > 0").select("state_code", "block_geoid_2020", "HU_25")
    placed = spread(new.hint("merge").join(block_points(run), F.col("block_geoid_2020") == F.col("geoid")).drop("geoid"))
    spot = F.struct("lat", "lon").alias("spot")
    spots = spread(nearby.with_cells(
        placed.groupBy("lat", "lon").agg(F.sum("HU_25").alias("units"), F.min("block_geoid_2020").alias("first_block"))
        .select(spot, "units", "first_block", *nearby.in_space(F.col("lat"), F.col("lon"))), side))
    rated = spread(_dense_spots(spots, side, min_units))
    dense = rated.where("is_dense")
    zoned = spread(dense.join(_linked_cells(dense, side), CELL))
    names = zoned.groupBy("zone").agg(F.min("first_block").alias("cluster_id"))
    named = spread(zoned.join(names, "zone").drop("zone"))
    half = nearby.diagonal(side) / 2
    cells = named.select(*CUBE, *CELL).distinct().withColumn("middle", nearby.middle(side))
    edge = (nearby.around(rated.where("not is_dense").select("spot", F.struct(*XYZ).alias("at"), *CUBE)).join(cells, CUBE)
            .where(nearby.distance("at", "middle") <= side + half).select("spot", "at", *CELL)
            .join(named.select(*CELL, F.struct(*XYZ).alias("place"), "cluster_id"), CELL)
            .withColumn("far", nearby.distance("at", "place")).where(F.col("far") <= side)
            .groupBy("spot").agg(F.min(F.struct("far", "cluster_id"))["cluster_id"].alias("cluster_id")))
    member = named.select("spot", F.lit(True).alias("is_dense"), "cluster_id").union(
        edge.select("spot", F.lit(False).alias("is_dense"), "cluster_id"))
    blocks_ = spread(placed.withColumn("spot", spot).join(member, "spot"))
    totals = blocks_.groupBy("cluster_id").agg(F.count("*").alias("cluster_blocks"), F.sum("HU_25").alias("cluster_units"))
    return blocks_.join(totals, "cluster_id").select("state_code", "block_geoid_2020", "HU_25", "is_dense", "cluster_id",
                                                     "cluster_blocks", "cluster_units")


# -- market areas of places --------------------------------------------------------------

def place_market_areas(run: HousingRun, radius_km: float = 10.0) -> DataFrame:
    """Housing within ``radius_km`` of each place's centre, the mean point of its homes.

    Blocks are summed by cell first. A cell that lies within the circle counts as a whole, so
    only the blocks of cells on its edge are measured one by one.
    """
    side = nearby.chord(radius_km)
    placed = spread(run.block_table().select("state_code", "place", "block_geoid_2020", *COUNTS)
                    .join(block_points(run), F.col("block_geoid_2020") == F.col("geoid")).drop("geoid", "block_geoid_2020"))
    mean = lambda c: (F.sum(F.col(c) * F.col("HU_25")) / F.sum("HU_25")).alias(f"center_{c}")
    centers = spread(placed.where(F.col("place").isNotNull()).groupBy("state_code", "place")
                     .agg(mean("lat"), mean("lon"), F.sum("HU_25").alias("homes")).where("homes > 0").drop("homes"))
    sums = lambda n: [n.alias("n_blocks"), *[F.sum(c).alias(c) for c in COUNTS]]
    spots = spread(nearby.with_cells(placed.groupBy("lat", "lon").agg(*sums(F.count("*")))
                                     .select("n_blocks", *COUNTS, *nearby.in_space(F.col("lat"), F.col("lon"))), side))
    cells = spots.groupBy(*CUBE, *CELL).agg(*sums(F.sum("n_blocks"))).withColumn("middle", nearby.middle(side))
    half = nearby.diagonal(side) / 2
    asked = nearby.with_cells(centers.select("state_code", "place", *nearby.in_space(F.col("center_lat"), F.col("center_lon"))), side)
    key = ["state_code", "place"]
    reach = spread(nearby.around(asked.select(*key, F.struct(*XYZ).alias("at"), *CUBE)).join(cells, CUBE)
                   .withColumn("far", nearby.distance("at", "middle")).where(F.col("far") <= side + half))
    whole = F.col("far") + half <= side
    cut = (reach.where(~whole).select(*key, "at", *CELL)
           .join(spots.select(*CELL, F.struct(*XYZ).alias("spot"), "n_blocks", *COUNTS), CELL)
           .where(nearby.distance("at", "spot") <= side))
    parts = [part.select(*key, "n_blocks", *COUNTS) for part in (reach.where(whole), cut)]
    areas = reduce(DataFrame.union, parts).groupBy(*key).agg(*sums(F.sum("n_blocks")))
    total = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (centers.join(areas, key, "left")
            .select(*key, "center_lat", "center_lon", *[total(c) for c in ("n_blocks", *COUNTS)])
            .withColumns({"hgi_20_25": ieee_divide(F.col("HU_25"), F.col("HU_20")),
                          "hgi_25": ieee_divide(F.col("HU_25"), F.col("HU_24"))}))
