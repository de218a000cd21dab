"""Assignment of each ZCTA to one county (and so one state) from their land overlaps.

The score of a ZCTA-county edge is (part / ZCTA's total overlap) * (part / county
land): the share of the ZCTA in the county times the share of the county in the ZCTA.
It favours the county the ZCTA dominates, which is not always the largest overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.functions.growth import ieee_divide, is_number
from blockroll.operators.joins import broadcast_if_small
from blockroll.operators.ranking import average_rank_desc


def scored_edges(overlap: DataFrame) -> DataFrame:
    """Edges with both ids present (repeats included), with area_share and score.

    The per-ZCTA total is a partial aggregation joined back on the ZCTA id; it holds
    one row per ZCTA, so it is broadcast after a size check and a ZCTA with many
    edges is never gathered into one task.
    """
    edges = overlap.where(F.col("geoid_zcta5_20").isNotNull() & F.col("geoid_county_20").isNotNull())
    totals = edges.groupBy("geoid_zcta5_20").agg(F.sum("arealand_part").alias("_zcta_total"))
    e = edges.join(broadcast_if_small(totals), "geoid_zcta5_20")
    share = ieee_divide(F.col("arealand_part"), F.col("_zcta_total"))
    return (e.withColumn("area_share", share)
            .withColumn("score", F.col("area_share") * ieee_divide(F.col("arealand_part"), F.col("arealand_county_20")))
            .drop("_zcta_total"))


def ranked_candidates(overlap: DataFrame) -> DataFrame:
    """Every edge with its score and its average rank within the ZCTA (ties share the
    mean position, missing scores last)."""
    e = scored_edges(overlap)
    return average_rank_desc(e, "geoid_zcta5_20", "score").select(
        "geoid_zcta5_20", "geoid_county_20", "arealand_part", "area_share", "score", "rank")


def best_county(overlap: DataFrame, ties: str = "drop") -> DataFrame:
    """(zcta, county_fips_code) for each ZCTA whose top score is held by one edge.

    With ``ties="drop"`` a tie for first place leaves the ZCTA unassigned; with
    ``ties="lowest_id"`` the smallest county id among the tied edges wins. A lone
    edge wins even with a NaN score. Computed with aggregations only: the top score of
    each ZCTA and the number of edges holding it.
    """
    e = scored_edges(overlap)
    # Sort key: numbers above missing scores, then the score itself.
    has_number = is_number(F.col("score"))
    keyed = e.withColumn("_top", F.struct(has_number.alias("n"),
                                          F.when(has_number, F.col("score")).otherwise(F.lit(0.0)).alias("s")))
    top = broadcast_if_small(keyed.groupBy("geoid_zcta5_20").agg(F.max("_top").alias("_best")))
    hits = keyed.join(top, "geoid_zcta5_20").where(F.col("_top") == F.col("_best"))
    winners = hits.groupBy("geoid_zcta5_20").agg(F.count("*").alias("_n"),
                                                 F.min("geoid_county_20").alias("county_fips_code"))
    if ties == "drop":
        winners = winners.where(F.col("_n") == 1)
    return winners.select(F.col("geoid_zcta5_20").alias("zcta"), "county_fips_code")


def zcta_states(assignment: DataFrame, states: DataFrame) -> DataFrame:
    """(state_fips, geoid_zcta5_20, state_name) from the winning county's state."""
    pairs = assignment.select(F.substring("county_fips_code", 1, 2).alias("state_fips"),
                              F.col("zcta").alias("geoid_zcta5_20")).distinct()
    names = broadcast_if_small(states.select(F.col("state_code").alias("state_fips"), "state_name"))
    return pairs.join(names, "state_fips", "left").select("state_fips", "geoid_zcta5_20", "state_name")
