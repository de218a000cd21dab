import os
import tempfile

from pyspark.sql import functions as F
from blockroll.sources.sinks import write_table


COUNTS = ("block_geoid", "total_housing_units", "total_group_quarters")


def _write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_write_table_round_trip_keeps_text_partitions(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("01", "a", 1), ("06", "b", 2)], "state_code string, k string, v long")
    back = write_table(df, "round_trip", os.path.join(d, "t"), partition_by=("state_code",))
    assert back.columns == df.columns
    assert sorted(tuple(r) for r in back.collect()) == [("01", "a", 1), ("06", "b", 2)]
    assert spark.table("round_trip").where(F.col("state_code") == "01").count() == 1
    again = write_table(df.limit(1), "round_trip", os.path.join(d, "t"), partition_by=("state_code",))
    assert again.count() == 1


def test_write_partitioned_table_without_rows(spark, out_dir):
    df = spark.createDataFrame([], "a long, state_code string")
    assert write_table(df, "no_rows", os.path.join(out_dir, "t"), partition_by=("state_code",)).columns == ["a", "state_code"]
    assert spark.table("no_rows").count() == 0


def test_state_slices_snapshots_and_csv_round_trip(spark):
    from blockroll.sources.sinks import write_by_state, write_csv, write_parquet
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("01", "a", 1), ("06", "b", 2)], "state_code string, k string, v long")
    loc = os.path.join(d, "by_state")
    write_by_state(df, loc)
    # Replacing one state's slice leaves the other state untouched.
    write_by_state(spark.createDataFrame([("06", "c", 3)], df.schema), loc)
    back = spark.read.schema(df.schema).parquet(loc).select(*df.columns)
    assert sorted(tuple(r) for r in back.collect()) == [("01", "a", 1), ("06", "c", 3)]
    write_parquet(df, os.path.join(d, "snap"))
    assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(d, "snap")).collect()) == \
        [("01", "a", 1), ("06", "b", 2)]
    write_csv(df, os.path.join(d, "csv"))
    text = spark.read.option("header", True).csv(os.path.join(d, "csv"))
    assert text.columns == df.columns
    assert sorted(tuple(r) for r in text.collect()) == [("01", "a", "1"), ("06", "b", "2")]
