"""Name and bridge tables: county names, county -> CBSA, place codes per name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.specs import STATES


def state_dimension(spark) -> DataFrame:
    """The 50 states and DC: state_code, state_code_alpha, state_name (no spaces)."""
    return spark.createDataFrame(list(STATES), "state_code string, state_code_alpha string, state_name string")


def county_names(county_adjacency: DataFrame) -> DataFrame:
    """One id per county name: the largest county_geoid (as text) of each exact name.
    A second county sharing a name is left unnamed."""
    return (county_adjacency.groupBy("county_name").agg(F.max("county_geoid").alias("county_geoid")))


def county_cbsa_bridge(county_cbsa: DataFrame) -> DataFrame:
    """One row per county: its CBSA code, name decoded from ISO-8859-1, and type.

    Exact repeated rows count once; should a county carry two different rows, the
    smallest is kept so the bridge stays one row per county.
    """
    decoded = county_cbsa.select(
        "county", "cbsa23", F.decode(F.col("cbsaname23"), "ISO-8859-1").alias("cbsa_name"), "cbsa_type")
    picked = F.min(F.struct("cbsa23", "cbsa_name", "cbsa_type")).alias("_v")
    return (decoded.where(F.col("county").isNotNull()).groupBy("county").agg(picked)
            .select("county", "_v.cbsa23", "_v.cbsa_name", "_v.cbsa_type"))


def place_codes_per_name(area_names: DataFrame) -> DataFrame:
    """The distinct place codes carrying each place name, sorted as text."""
    places = area_names.where(F.col("layer") == "place").select("namelsad", "code").distinct()
    return (places.groupBy("namelsad")
            .agg(F.sort_array(F.collect_set("code")).alias("codes"))
            .withColumn("n_codes", F.size("codes").cast("int")))


def search_names(area_names: DataFrame, text: str, layer: str = "place") -> DataFrame:
    """Areas of a layer whose name contains ``text``, ignoring case (no accent folding)."""
    return (area_names.where((F.col("layer") == layer) & F.lower("namelsad").contains(F.lower(F.lit(text))))
            .select("geoid", "statefp", "code", "namelsad"))
