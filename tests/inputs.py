"""Small input tables built by the tests, with every column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockroll.sources.tables import INPUT_COLUMNS, InputTables

NUMERIC = {"zcta_county_overlap": {"arealand_zcta5_20": "long", "arealand_county_20": "long", "arealand_part": "long"},
           "county_adjacency": {"length": "double"}, "county_cbsa": {"cbsaname23": "binary"},
           "block_counts": {"fetched_at": "timestamp"}, "prior_block_counts": {"fetched_at": "timestamp"}}


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    types = NUMERIC.get(name, {})
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in INPUT_COLUMNS[name])
    return spark.createDataFrame(rows, schema)


def inputs(spark: SparkSession, **tables: list[tuple]) -> InputTables:
    """Input tables from row lists; tables not given are empty."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in INPUT_COLUMNS}
    return InputTables(spark, None, frames)


def count_line(state: str, stamp: str, geoid: str | None, hu: str | None, gq: str | None = "0", day: int = 1):
    import datetime
    names = {"01": "Alabama", "06": "California", "09": "Connecticut", "20": "Kansas", "27": "Minnesota",
             "29": "Missouri"}
    return (f"{state}_{names[state]}_AddressBlockCountList_{stamp}.txt", geoid, hu, gq,
            datetime.datetime(2024, 7, day, 12, 0, 0))
