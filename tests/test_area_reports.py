"""Worked examples of the reports on neighbouring counties, districts, new blocks and files."""

import math

import pytest

from blockroll.plans import neighbors, quality, reports
from blockroll.plans.run import HousingRun
from inputs import count_line, inputs

COUNTS = {  # block: units in 2020, 2024, 2025
    "270010001001000": (100, 110, 150), "270030001001000": (100, 100, 140), "270050001001000": (100, 100, 90),
    "270070001001000": (0, 5, 10), "270090001001000": (100, 100, 160), "270010001001001": (10, 10, 4),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    lines = [count_line("27", stamp, block, str(n)) for block, counts in COUNTS.items()
             for stamp, n in zip(("062022", "072024", "072025"), counts)]
    lines += [count_line("27", "062022", "27TOTAL", "500"), count_line("27", "062022", None, "NA"), lines[0]]
    pairs = [("27001", "27001"), ("27003", "27001"), ("27003", "27005"), ("27005", "27003"), ("27005", "27007"), ("27009", "99999")]
    shares = [("block-sduni-mn.csv", "27001", "0001.00", "1000", "A", None, None, "0.25"),
              ("block-sduni-mn.csv", "27001", "0001.00", "1000", None, None, None, "0.75"),
              ("block-sduni-mn.csv", "27003", "0001.00", "1000", "A", None, None, "none"),
              ("block-sduni-mn.csv", "County code", "Tract", "Block", "District", None, None, "Share")]
    tables = inputs(spark, block_counts=lines, county_adjacency=[("x", a, "y", b, 1.0) for a, b in pairs],
                    county_cbsa=[("27001", "1", b"M", "Metro"), ("27003", "1", b"M", "Metro"), ("27005", "2", b"N", "Micro")],
                    block_district_raw=shares + shares[:1])
    return HousingRun(spark, tables, str(tmp_path_factory.mktemp("tables")))


def _rows(df, *columns):
    return {r[columns[0]]: tuple(r[c] for c in columns[1:]) for r in df.collect()}


def test_regions_join_adjoining_fast_counties(run):
    # The nation grew from 410 to 554: 27005 shrank and parts 27007 from the others.
    assert _rows(neighbors.growth_regions(run), "co_fips", "region_id", "region_counties", "region_hg_20_25") == {
        "27001": ("27001", 2, 84), "27003": ("27001", 2, 84), "27007": ("27007", 1, 10), "27009": ("27009", 1, 60)}


def test_neighbours_count_once_in_either_order(run):
    got = _rows(neighbors.county_neighbor_growth(run), "co_fips", "n_neighbors", "neighbor_hgi_20_25", "hgi_20_25")
    assert got["27001"] == (1, 1.4, 1.4)
    assert got["27005"] == (2, 1.5, 0.9)
    assert got["27009"] == (0, None, 1.6)
    assert math.isinf(got["27007"][2])


def test_districts_get_their_share_of_a_block(run):
    got = _rows(reports.district_rollup(run), "sduni20", "HU_20", "HU_25")
    assert got == {"A": (25.0, 37.5), None: (75.0 + 210, 112.5 + 264)}


def test_growth_splits_into_new_blocks_infill_and_losses(run):
    got = _rows(reports.new_block_growth(run), "co_fips", "n_new_blocks", "new_block_units", "infill_units", "lost_units", "hg_20_25")
    assert got["27001"] == (0, 0, 50, 6, 44) and got["27007"] == (1, 10, 0, 0, 10) and got[None] == (0, 0, 0, 0, 0)


def test_growth_by_type_of_area(run):
    got = _rows(reports.block_growth_by_cbsa_type(run), "cbsa_type", "HU_20", "HU_25", "block_recs")
    assert got == {"Metro": (210, 294, 3), "Micro": (100, 90, 1), None: (100, 170, 3)}


def test_files_against_their_totals(run):
    got = _rows(quality.file_total_check(run), "file_name", "n_lines", "listed_hu", "publisher_hu", "diff_hu")
    assert sorted(got.values(), key=str) == [(6, 425, None, None), (6, 554, None, None), (7, 410, 500, -90)]


def test_late_lines_are_judged_by_the_earliest_line(spark, out_dir):
    from blockroll.streaming.late import LateLines
    store = LateLines(spark, out_dir)
    day = lambda *days: spark.createDataFrame(
        [count_line("27", "062022", "x", "1", day=d) for d in days],
        "file_name string, block_geoid string, total_housing_units string, total_group_quarters string, fetched_at timestamp")
    assert store.late_files().count() == 0 and store.alerts().count() == 0
    store.add(day(5, 6), 0)   # a day later exactly isn't late
    store.add(day(8, 8), 1)
    store.add(day(8, 8), 1)   # a batch that runs again counts once
    store.add(day(2), 2)      # the earliest comes last
    assert {tuple(r) for r in store.alerts().collect()} == {(0, 0), (1, 1), (2, 0)}
    r = store.late_files().first()
    assert (r.first_fetched_at.day, r.first_late_at.day, r.n_late) == (2, 5, 4)


def test_district_lines_meet_the_blocks_once(spark, out_dir):
    # Made-up districts: D1 has two spellings and a line without a name, D2 has no name at all.
    def line(block, code, name, share):
        return ("block-sduni-ks.csv", "20001", "0001.00", block, code, name, "1", share)
    counts = [count_line("20", "072025", f"20001000100100{i}", "10") for i in range(3)]
    lines = [line("1000", "D1", "Zeta", "1"), line("1001", "D1", "Alma", "0.5"), line("1001", "D2", None, "0.5"), line("1002", "D1", None, "1")]
    report = reports.district_growth_report(HousingRun(spark, inputs(spark, block_counts=counts, block_district_raw=lines), out_dir))
    assert [(r.sduni20, r.sduniname, r.HU_25) for r in report.collect()] == [("D1", "Alma", 25.0)]
    plan = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Join") == 1 and "BroadcastHashJoin" not in plan
