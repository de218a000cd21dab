"""Joins by distance and the reports built on them, on places made up for the test."""

import math
import random

from pyspark.sql import functions as F

from blockroll.operators import nearby
from blockroll.operators.joins import spread
from blockroll.plans import zones
from blockroll.plans.run import HousingRun
from inputs import count_line, inputs


def km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in at] for at in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def points(spark, rows, key):
    df = spark.createDataFrame([(str(k), *map(float, at)) for k, at in rows], f"{key} string, lat double, lon double")
    return df.select(key, *nearby.in_space(F.col("lat"), F.col("lon")))


def block(county, tract, number):
    return f"{county}{tract:06d}{number:04d}"


def place_line(geoid, at, place="00001"):
    return ("block-place-xx.csv", geoid[:5], f"{geoid[5:9]}.{geoid[9:11]}", geoid[11:], place, "County", "Place", "1", *map(str, at), "1", "1")


def test_nearest_place_anywhere_on_the_globe(spark):
    rng = random.Random(2)
    spot = lambda: (round(rng.uniform(-90, 90), 1), round(rng.uniform(-180, 180), 1))
    known = [(f"r{i}", spot()) for i in range(60)] + [("r0", (90, 0)), ("b", (10, 180)), ("a", (10, -180))]
    asked = [(i, spot()) for i in range(60)] + [("pole", (89.9, 77)), ("date line", (10, 179.99))]
    got = {r["id"]: r["label"] for r in nearby.nearest(points(spark, asked, "id"), points(spark, known, "label"), "id", "label").collect()}
    assert len(got) == len(asked)
    for i, at in asked:
        least = min(km(at, b) for _, b in known)
        assert got[str(i)] in {k for k, b in known if km(at, b) <= least + 1e-6}
    assert got["date line"] == "a" and got["pole"] == "r0"  # of equally near places the smallest
    assert nearby.nearest(points(spark, asked, "id"), points(spark, known[:0] or [("x", (0, 0))], "label").limit(0), "id", "label").count() == 0


def test_regions_for_blocks_that_the_remap_lacks(spark, out_dir):
    # Tract 1 is mapped to two regions; tract 2 isn't mapped; the last block has no point.
    voted, near, lost = block("09001", 1, 9), block("09001", 2, 1), block("09001", 3, 1)
    mapped = [(block("09001", 1, i), block("09190" if i < 3 else "09110", 1, i)) for i in range(5)] + [(block("09003", 7, 1), block("09120", 7, 1))]
    where = [(near, (41.5, -73.0)), (block("09003", 7, 1), (41.6, -73.0)), (block("09001", 1, 1), (41.0, -73.0)), (lost, (95, 0))]
    run = HousingRun(spark, inputs(
        spark, block_counts=[count_line("09", "072025", g, "3") for g in (voted, near, lost, mapped[0][0])],
        ct_block_remap=mapped, block_place_raw=[place_line(g, at) for g, at in where]), out_dir)
    got = {r.block_geoid_2020: (r.region, r.proposed_block_geoid, r.basis) for r in zones.ct_remap_inference(run).collect()}
    assert got == {voted: ("09190", "09190" + voted[5:], "tract"), near: ("09120", "09120" + near[5:], "nearest"), lost: (None, None, None)}


def test_spots_are_never_broadcast(spark):
    """However small their files are; dense spots are found from joins of spots with spots."""
    side = nearby.chord(2.0)
    at = spark.range(50).select((40 + F.col("id") / 100).alias("lat"), F.lit(-100.0).alias("lon"), F.lit(60).alias("units"))
    spots = spread(nearby.with_cells(
        at.select(F.struct("lat", "lon").alias("spot"), "units", *nearby.in_space(F.col("lat"), F.col("lon"))), side))
    dense = zones._dense_spots(spots, side, 100)
    plan = dense._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert dense.where("is_dense").count() == 50


def test_clusters_of_new_blocks(spark, out_dir):
    """About 0.011 degrees of latitude are 1.2 km, so neighbours in a row are near, the next ones aren't."""
    at = lambda i, j=0.0: (40 + 0.011 * i, -100 + j)
    rows = {1: (at(0), 60), 2: (at(1), 60), 3: (at(2), 60), 4: (at(3), 1),   # a chain, and a small block at its end
            5: (at(20), 99), 6: (at(30), 100), 7: (at(30), 1), 8: (at(30, 0.5), 5)}
    ids = {k: block("20001", 1, k) for k in rows}
    lines = [count_line("20", "072025", ids[k], str(n)) for k, (_, n) in rows.items()]
    lines += [count_line("20", "062022", ids[5], "0"), count_line("20", "062022", block("20001", 1, 9), "7")]
    run = HousingRun(spark, inputs(spark, block_counts=lines, block_place_raw=[place_line(ids[k], p) for k, (p, _) in rows.items()]), out_dir)
    got = {int(r.block_geoid_2020[-4:]): (r.is_dense, int(r.cluster_id[-4:]), r.cluster_blocks, r.cluster_units)
           for r in zones.new_development_clusters(run).collect()}
    assert got == {**{k: (True, 1, 4, 181) for k in (1, 2, 3)}, 4: (False, 1, 4, 181), 6: (True, 6, 2, 101), 7: (True, 6, 2, 101)}
    assert zones.new_development_clusters(run, min_units=1000).count() == 0
    area = zones.place_market_areas(run, radius_km=1.0).first()
    assert area.n_blocks == 0 and math.isnan(area.hgi_25) and 40 < area.center_lat < 40.4
