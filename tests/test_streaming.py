"""Stream ingest and release merge: the maintained tables equal the batch-built ones,
whatever the arrival order, and reruns change nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from blockroll import jobs
from blockroll.operators.counts import stamp_of, vintage_of
from blockroll.sources.sinks import own_database


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _deliver(df, landing):
    df.repartition(2, "file_name").write.mode("append").parquet(landing)


def test_block_stream_equals_block_table_in_any_order(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    counts = spark.read.parquet(os.path.join(src, "block_counts.parquet"))
    root = tempfile.mkdtemp(prefix="run-")
    landing, store = f"{root}/landing", f"{root}/store"
    latest = stamp_of(F.col("file_name")) == "072025"
    # The latest release arrives first, then the rest, then a re-sent copy of the latest.
    for part in (counts.where(latest), counts.where(~latest), counts.where(latest)):
        _deliver(part, landing)
        got = jobs.block_ingest_stream(spark, src, landing, store, max_files_per_trigger=1)
    again = jobs.block_ingest_stream(spark, src, landing, store)
    want = jobs.block_table(spark, src).select(*got.columns)
    assert _same(got, want)
    assert _same(again, want)
    assert spark.table(f"{own_database(spark, store)}.hu_block").count() == want.count()


def test_state_totals_survive_restarts(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    counts = spark.read.parquet(os.path.join(src, "block_counts.parquet"))
    root = tempfile.mkdtemp(prefix="run-")
    landing, store = f"{root}/landing", f"{root}/store"
    first = counts.where(stamp_of(F.col("file_name")) == "062022")
    _deliver(first, landing)
    early = jobs.state_vintage_totals_stream(spark, landing, store)
    assert {r.vintage for r in early.collect()} == {"20"}
    _deliver(counts, landing)  # everything, the 2020 files a second time
    done = jobs.state_vintage_totals_stream(spark, landing, store, max_files_per_trigger=1)
    rerun = jobs.state_vintage_totals_stream(spark, landing, store)
    assert _same(done, rerun)
    # Brute force: distinct kept lines, summed per state and release.
    lines = counts.where(stamp_of(F.col("file_name")).isin("062022", "072024", "072025")
                         & (F.col("block_geoid").isNull() | ~F.col("block_geoid").contains("TOTAL"))).distinct()
    want = (lines.groupBy(F.substring("file_name", 1, 2).alias("state_code"),
                          vintage_of(F.col("file_name")).alias("vintage"))
            .agg(F.sum(F.col("total_housing_units").try_cast("double").try_cast("long")).alias("hu"),
                 F.sum(F.col("total_group_quarters").try_cast("double").try_cast("long")).alias("gq"),
                 F.count("*").alias("n_lines"),
                 F.count_distinct(F.substring("block_geoid", 1, 15)).alias("n_blocks")))
    assert _same(done.select(*want.columns), want)


def test_release_merge_equals_full_build_and_is_idempotent(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    location = tempfile.mkdtemp(prefix="run-")
    merged = jobs.incremental_vintage_merge(spark, src, location)
    want = jobs.block_table(spark, src).select(*merged.columns)
    assert _same(merged, want)
    assert _same(jobs.incremental_vintage_merge(spark, src, location), want)
    county = spark.read.parquet(f"{location}/rollups/hu_county")
    assert _same(county.select("co_fips", "HU_25"), jobs.county_rollup(spark, src).select("co_fips", "HU_25"))


def test_streams_before_the_first_delivery_are_empty(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    root = tempfile.mkdtemp(prefix="run-")
    landing = f"{root}/landing"  # not created: nothing has arrived yet
    assert jobs.state_vintage_totals_stream(spark, landing, f"{root}/totals").count() == 0
    assert jobs.block_ingest_stream(spark, src, landing, f"{root}/blocks").count() == 0
    assert not os.path.exists(landing)


def _lines(spark):
    from inputs import count_line, table
    return table(spark, "block_counts", [count_line(state, "072025", f"{state}0010001001{i:03d}", "3")
                                         for state in ("01", "06", "20", "27", "29") for i in range(4)])


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}
