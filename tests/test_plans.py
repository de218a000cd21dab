"""Plan shape: no Python UDFs, parents broadcast, filters and projections at the scan."""

import os

from blockroll.plans.run import HousingRun


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_plan_broadcasts_parents(spark, data_dir, out_dir):
    run = HousingRun(spark, HousingRun.for_source(spark, os.path.join(data_dir, "sf0.001")).inputs, out_dir)
    idx = run._build_indexes("block_group")
    plan = _plan(idx)
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_block_table_plan(spark, data_dir, out_dir):
    from blockroll.operators import blocks
    i = HousingRun.for_source(spark, os.path.join(data_dir, "sf0.001")).inputs
    run = HousingRun(spark, i, out_dir)
    df = blocks.build_blocks(i.block_counts, i.zcta_blocks, run.crosswalk("place"), run.crosswalk("cosub"),
                             run.crosswalk("ua"), i.ct_block_remap)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "BatchEvalPython" not in plan
    # The count lines are read with only the five columns the job needs.
    assert "ReadSchema: struct<file_name:string,block_geoid:string" in _plan(df)


def test_block_table_shuffles_count_lines_once_when_lookups_are_large(spark, data_dir, out_dir):
    from blockroll.operators import blocks
    i = HousingRun.for_source(spark, os.path.join(data_dir, "sf0.001")).inputs
    run = HousingRun(spark, i, out_dir)
    xw = [run.crosswalk(k) for k in ("place", "cosub", "ua")]
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    # No broadcast, as when the block-sized lookups are too large for it.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = blocks.identified_blocks(i.block_counts, i.zcta_blocks, *xw, i.ct_block_remap)
        lines = _plan(df).split("\n")
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    exchanges = [line for line in lines if "Exchange hashpartitioning" in line]
    # One exchange of the count lines, one per lookup (ZCTA, place, cousub, UA, remap):
    # dedup, part collapse and all five joins reuse the count side's partitioning.
    assert len(exchanges) == 6
    assert sum("SortMergeJoin" in line for line in lines) == 5


def test_count_lines_are_read_once(spark, out_dir):
    from inputs import count_line, inputs
    run = HousingRun(spark, inputs(spark, block_counts=[count_line("20", "072025", "200010001001000", "3")]), out_dir)
    run.count_lines()
    del run.inputs.overrides["block_counts"]  # all that follows comes from the stored lines
    assert run.block_table().count() == run.history().count() == 1


def test_all_levels_from_one_expansion_of_summed_blocks(spark, data_dir, out_dir):
    from blockroll.operators import rollups
    run = HousingRun(spark, HousingRun.for_source(spark, os.path.join(data_dir, "sf0.001")).inputs, out_dir)
    plan = _plan(rollups.rollup_levels(rollups.with_level_keys(run.block_table(), run.small_bridge())))
    # One scan of the stored block table, whose rows are summed by all keys together, then one
    # Expand for the grouping sets and an exchange of partial sums; the CBSA bridge is broadcast.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Expand" in plan and "BroadcastHashJoin" in plan


def test_blocks_and_their_parts_come_from_stored_lines_without_a_shuffle(spark, data_dir, out_dir):
    from blockroll.operators import blocks
    run = HousingRun(spark, HousingRun.for_source(spark, os.path.join(data_dir, "sf0.001")).inputs, out_dir)
    lines, places = run.identified_lines(), run.geographies()
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        table = _plan(blocks.blocks_of_lines(lines, lines.limit(0), places))
        parts = _plan(blocks.part_changes(lines))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert "SortMergeJoin" in table
    assert "Exchange hashpartitioning(block_geoid_2020" not in table and "Exchange hashpartitioning(line_key" not in table
    assert "Exchange" not in parts and "Expand" not in parts


def test_only_rows_that_may_repeat_are_compared(spark):
    from blockroll.operators.joins import drop_repeats
    once = [(str(i), None if i % 2 else "a") for i in range(20)]
    df = spark.createDataFrame(once, "id string, name string")
    assert "Exchange" not in _plan(drop_repeats(df))
    twice = df.unionByName(df.limit(5))
    for most in (3, 100):
        assert sorted(map(str, drop_repeats(twice, most).collect())) == sorted(map(str, df.collect()))


def test_rows_that_share_an_id_but_differ_are_kept(spark):
    from blockroll.operators.joins import drop_repeats
    df = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), ("2", None), ("2", None)], "id string, name string")
    for most in (0, 100):
        found = drop_repeats(df, most, id_columns=("id",)).collect()
        assert sorted(map(str, found)) == sorted(map(str, df.distinct().collect()))


def test_block_table_reads_only_codes_and_names_of_crosswalks(spark, out_dir):
    from inputs import count_line, inputs
    place = ("block-place-ks.csv", "20001", "0001.00", "1000", "12345", "County", "Town", "10", "1.0", "2.0", "1", "1")
    run = HousingRun(spark, inputs(spark, block_counts=[count_line("20", "072025", "200010001001000", "3")],
                                   block_place_raw=[place]), out_dir)
    assert [(r.place, r.placename) for r in run.block_table().collect()] == [("12345", "Town")]
    assert not spark.catalog.tableExists(f"{run.database}.block_place")
    assert run.crosswalk("place").first().intptlat == 1.0  # stored once it is asked for
    assert spark.catalog.tableExists(f"{run.database}.block_place")
