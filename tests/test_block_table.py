import os

from blockroll import jobs
from blockroll.plans import quality
from blockroll.plans.run import HousingRun
from inputs import count_line, inputs


def _xw(county, tract, block, code, name, file_name="block-place-nm.csv"):
    # A correspondence line: file, county, tract, block, code, countyname, name, pop20 and text numbers.
    return (file_name, county, tract, block, code, "Some County", name, "10", "1.0", "2.0", "1", "1")


def _run(spark, out_dir, **tables):
    return HousingRun(spark, inputs(spark, **tables), out_dir)


def test_parts_new_blocks_totals_and_bad_numbers(spark, out_dir):
    lines = [
        count_line("20", "062022", "200010001001000", "10"),
        count_line("20", "072024", "200010001001000A", "6"), count_line("20", "072024", "200010001001000B", "7"),
        count_line("20", "072025", "200010001001000A", "6"), count_line("20", "072025", "200010001001000B", "7"),
        count_line("20", "072025", "200010001001000B", "7"),  # exact repeat, counted once
        count_line("20", "072025", "200010001002000", "4"),  # new in 2025
        count_line("20", "072025", "20TOTAL", "999"),  # publisher total
        count_line("20", "062022", "200010001003000", "x"), count_line("20", "072024", "200010001003000", "3.7"),
        count_line("20", "122024", "200010001003000", "50"),  # stamp not used
    ]
    b = {r.block_geoid_2020: r for r in _run(spark, out_dir, block_counts=lines).block_table().collect()}
    assert set(b) == {"200010001001000", "200010001002000", "200010001003000"}
    x = b["200010001001000"]
    assert (x.HU_20, x.HU_24, x.HU_25, x.block_part_recs) == (10, 13, 13, 3)
    y = b["200010001002000"]
    assert (y.HU_20, y.HU_24, y.HU_25) == (0, 0, 4)
    z = b["200010001003000"]
    assert (z.HU_20, z.HU_24, z.HU_25) == (0, 3, 0)


def test_remap_lookups_and_state_totals(spark, out_dir):
    lines = [count_line("09", "062022", "090010101011000", "5"), count_line("09", "072025", "090010101011000", "8"),
             count_line("09", "062022", "090010101011001", "2")]
    run = _run(spark, out_dir, block_counts=lines,
               ct_block_remap=[("090010101011000", "091900101011000")],
               zcta_blocks=[("090010101011000", "06001")],
               block_place_raw=[("block-place-ct.csv", "County code", "Tract", "Block", "Place code", "County name",
                                 "Place name", "Total population", "lat", "lon", "f", "f2"),
                                _xw("09001", "0101.01", "1000", "12345", "Town")])
    b = {r.block_geoid_2020: r for r in run.block_table().collect()}
    mapped = b["090010101011000"]
    assert mapped.block_geoid == "091900101011000" and mapped.zcta_20 == "06001" and mapped.place == "12345"
    assert b["090010101011001"].block_geoid is None
    county = {r.co_fips: r.HU_20 for r in run.rollup("county").collect()}
    assert county == {"09190": 5, None: 2}
    assert [(r.state_code, r.HU_20) for r in run.rollup("state").collect()] == [("09", 7)]
    gaps = run.block_table().where("block_geoid is null").count()
    assert gaps == 1


def test_two_state_zcta_and_urban_area(spark, out_dir):
    lines = [count_line("20", "062022", "200010001001000", "10"), count_line("29", "062022", "290010001001000", "5")]
    ua = [("block-ua-ks.csv", "20001", "0001.00", "1000", "00001", "C", "U", "1", "1", "1", "1", "1"),
          ("block-ua-mo.csv", "29001", "0001.00", "1000", "00001", "C", "U", "1", "1", "1", "1", "1")]
    run = _run(spark, out_dir, block_counts=lines, zcta_blocks=[("200010001001000", "64101"),
                                                                ("290010001001000", "64101")], block_ua_raw=ua)
    z = run.rollup("zcta").collect()
    assert [(r.zcta_20, r.HU_20, r.n_states) for r in z] == [("64101", 15, 2)]
    assert sorted((r.state_code, r.HU_20) for r in run.rollup("ua").collect()) == [("20", 10), ("29", 5)]
    assert [(r.ua, r.n_states, r.HU_20) for r in run.urban_area_totals().collect()] == [("00001", 2, 15)]


def test_unmapped_counties_pool_into_null_cbsa(spark, out_dir):
    lines = [count_line("20", "062022", "200010001001000", "100"), count_line("20", "072024", "200010001001000", "110"),
             count_line("20", "062022", "200030001001000", "100"), count_line("20", "072024", "200030001001000", "130")]
    run = _run(spark, out_dir, block_counts=lines)
    idx = {r.co_fips: r for r in run.indexes("county").collect()}
    assert idx["20001"].cbsa23 == "CT000" and idx["20003"].cbsa23 == "CT000"
    assert round(idx["20001"].idx_20_24_cbsa, 6) == 50.0 and round(idx["20003"].idx_20_24_cbsa, 6) == 150.0


def test_label_rows_dropped_by_content(spark, out_dir):
    raw = [("block-place-nm.csv", "County code", "Tract", "Block", "Place code", "County name", "Place name",
            "Total population", "lat", "lon", "f", "f2"),
           _xw("35039", "0001.02", "1000", "1", "A"), _xw("35039", "0001.02", "1001", "1", "A"),
           _xw("35039", "0001.02", "1002", None, None)]
    xw = _run(spark, out_dir, block_place_raw=raw).crosswalk("place").collect()
    assert sorted(r.geoid for r in xw) == ["350390001021000", "350390001021001", "350390001021002"]
    assert all(r.state_tag == "nm" for r in xw)


def test_null_ids_form_one_null_block_per_state(spark, out_dir):
    # Made-up count lines with missing block ids in two releases of one state.
    lines = [count_line("27", "062022", None, "4"), count_line("27", "072025", None, "6"),
             count_line("27", "072025", None, "6"),  # exact repeat, counted once
             count_line("27", "072025", "270010001001000", "2")]
    b = {r.block_geoid_2020: r for r in _run(spark, out_dir, block_counts=lines).block_table().collect()}
    assert set(b) == {None, "270010001001000"}
    n = b[None]
    # The missing id is one raw id of its own.
    assert (n.state_code, n.HU_20, n.HU_25, n.block_part_recs, n.block_geoid) == ("27", 4, 6, 1, None)


def test_build_reports_repeated_ids_and_quarantines_bad_counts(spark, out_dir):
    # Made-up count lines: one id sent twice with different counts, and one count that is no number.
    lines = [count_line("20", "072025", "200010001001000", "7"), count_line("20", "072025", "200010001001000", "8"),
             count_line("20", "072024", "200010001001000", "7"),
             count_line("20", "072025", "200010001002000", "n/a"), count_line("20", "072025", "200010001003000", None)]
    run = _run(spark, out_dir, block_counts=lines)
    run.block_table()
    stored = lambda name: spark.table(f"{run.database}.{name}").collect()
    assert [(r.block_geoid, r.n_rows) for r in stored("hu_block_repeated_ids")] == [("200010001001000", 2)]
    assert [(r.block_geoid, r.total_housing_units) for r in stored("hu_block_quarantine")] == \
        [("200010001002000", "n/a")]


def test_changed_inputs_start_a_new_run(spark, out_dir):
    source = os.path.join(out_dir, "source")

    def write(hu):
        tables = inputs(spark, block_counts=[count_line("20", "072025", "200010001001000", hu)]).overrides
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{source}/{name}.parquet")
    total = lambda: [r.HU_25 for r in HousingRun.for_source(spark, source, f"{out_dir}/out").block_table().collect()]
    write("7")
    run = HousingRun.for_source(spark, source, f"{out_dir}/out")
    assert total() == [7] and HousingRun.for_source(spark, source, f"{out_dir}/out") is run
    write("12345")
    assert total() == [12345] and spark.table(f"{run.database}.hu_block").first().HU_25 == 12345


def test_runs_with_their_own_database(spark, out_dir):
    for name, hu in (("first_source", "1"), ("second_source", "2")):
        lines = [count_line("20", "072025", "200010001001000", hu)]
        HousingRun(spark, inputs(spark, block_counts=lines), f"{out_dir}/{name}", database=name).block_table()
    assert [spark.table(f"{d}.hu_block").first().HU_25 for d in ("first_source", "second_source")] == [1, 2]


def test_jobs_leave_each_others_tables_alone(spark, out_dir):
    # Made-up count lines, one with a count that is no number and one with a decimal.
    lines = [count_line("20", "072025", "200010001001000", "n/a"), count_line("20", "072025", "200010001002000", "2.5")]
    frames = inputs(spark, block_counts=lines).overrides
    calls = {
        "block_table": jobs.block_table, "malformed_count_rows": jobs.malformed_count_rows,
        "stream": lambda s, source: jobs.block_ingest_stream(s, source, f"{source}/block_counts.parquet", f"{source}/store"),
        "merge": jobs.incremental_vintage_merge,
    }
    seen = []
    for i, order in enumerate([("block_table", "malformed_count_rows", "stream", "merge"),
                               ("merge", "stream", "malformed_count_rows", "block_table")]):
        source = f"{out_dir}/{i}"
        for name, df in frames.items():
            df.write.parquet(f"{source}/{name}.parquet")
        for name in order:
            calls[name](spark, source)
        database = HousingRun.for_source(spark, source).database
        seen.append({name: sorted(map(str, calls[name](spark, source).collect())) for name in calls}
                    | {t: sorted(map(str, spark.table(f"{database}.{t}").collect()))
                       for t in ("hu_block", "hu_block_quarantine", "hu_malformed_counts")})
    assert seen[0] == seen[1]
    assert len(seen[0]["malformed_count_rows"]) == 2 and len(seen[0]["hu_block_quarantine"]) == 1


def test_lookup_coverage_scans_the_block_table_once(spark, out_dir):
    lines = [count_line("20", "072025", "200010001001000", "3"), count_line("20", "072025", "200010001002000", "5")]
    df = quality.lookup_coverage(_run(spark, out_dir, block_counts=lines, zcta_blocks=[("200010001001000", "67001")]))
    assert {(r.lookup, r.n_blocks, r.n_matched, r.share, r.HU_25_unmatched) for r in df.collect()} == {
        ("zcta", 2, 1, 0.5, 5), ("place", 2, 0, 0.0, 8), ("cousub", 2, 0, 0.0, 8), ("ua", 2, 0, 0.0, 8)}
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
