"""Inputs of the housing pipeline.

The pipeline works on twelve input tables. They can come from a folder of Parquet
tables (one ``<name>.parquet`` per table) or from the delivered text files, through
the readers in :mod:`blockroll.sources.files`. Every reader returns the same
string-typed schema, so the operators never see how an input arrived.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from blockroll.sources.sinks import files_state

# The input tables of the pipeline and the columns the operators use.
INPUT_COLUMNS: dict[str, tuple[str, ...]] = {
    "block_counts": ("file_name", "block_geoid", "total_housing_units", "total_group_quarters", "fetched_at"),
    "prior_block_counts": ("file_name", "block_geoid", "total_housing_units", "total_group_quarters", "fetched_at"),
    "block_place_raw": ("file_name", "county", "tract", "block", "place", "countyname", "placename",
                        "pop20", "intptlat", "intptlon", "afact", "afact2"),
    "block_cosub_raw": ("file_name", "county", "tract", "block", "cousub20", "countyname", "mcdname",
                        "pop20", "intptlat", "intptlon", "afact", "afact2"),
    "block_ua_raw": ("file_name", "county", "tract", "block", "ua", "countyname", "uaname",
                     "pop20", "intptlat", "intptlon", "afact", "afact2"),
    "block_district_raw": ("file_name", "county", "tract", "block", "sduni20", "sduniname", "afact", "afact2"),
    "zcta_blocks": ("geoid_tabblock_20", "geoid_zcta5_20"),
    "zcta_county_overlap": ("geoid_zcta5_20", "geoid_county_20", "arealand_zcta5_20",
                            "arealand_county_20", "arealand_part"),
    "ct_block_remap": ("block_fips_2020", "block_fips_2022"),
    "area_names": ("geoid", "layer", "statefp", "code", "namelsad", "namelsadco", "stusps"),
    "county_adjacency": ("county_name", "county_geoid", "neighbor_name", "neighbor_geoid", "length"),
    "county_cbsa": ("county", "cbsa23", "cbsaname23", "cbsa_type"),
}


@dataclass
class InputTables:
    """Named input DataFrames, read lazily from a folder of Parquet tables.

    ``overrides`` replaces any table by a DataFrame, for inputs read from delivered
    files or derived by another job.
    """

    spark: SparkSession
    root: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.root is None:
            raise KeyError(f"no source for input table {name!r}")
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_COLUMNS:
            return self.table(name)
        raise AttributeError(name)

    def state(self) -> tuple:
        """Time of change, bytes and number of files of each table in the folder; it differs
        once a table was written anew."""
        return tuple(files_state(self.spark, f"{self.root.rstrip('/')}/{name}.parquet") for name in INPUT_COLUMNS)

    def with_table(self, name: str, df: DataFrame) -> "InputTables":
        return InputTables(self.spark, self.root, {**self.overrides, name: df})
