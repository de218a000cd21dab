"""Block correspondence files -> block crosswalks (block to place, county subdivision
or urban area), and their per-area profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockroll.operators.joins import drop_repeats
from blockroll.functions.text import build_geoid, file_tag, is_label_row, parse_double, parse_int, repair_text


@dataclass(frozen=True)
class CrosswalkKind:
    """A correspondence file family: its file tag and its area code and name columns."""

    kind: str
    code: str
    name: str

    @property
    def tag_pattern(self) -> str:
        return rf"block-{self.kind}-(.*)\.csv$"


PLACE = CrosswalkKind("place", "place", "placename")
COSUB = CrosswalkKind("cosub", "cousub20", "mcdname")
UA = CrosswalkKind("ua", "ua", "uaname")
KINDS = {k.kind: k for k in (PLACE, COSUB, UA)}


def build_crosswalk(raw: DataFrame, kind: CrosswalkKind) -> DataFrame:
    """One row per delivered block line of a correspondence family.

    Drops the descriptive label rows by content (county not five ASCII digits), so every
    real block is kept; exact repeated lines count once. The block id is county + tract
    without its dot + block; text keeps its case and white space, with '?' for invalid
    bytes; numbers are parsed, unparsable text becoming null.
    """
    def text(c):
        return repair_text(F.col(c)).alias(c)

    rows = drop_repeats(raw.where(~is_label_row(F.col("county"))), id_columns=("file_name", "county", "tract", "block"))
    return rows.select(
        file_tag(F.col("file_name"), kind.tag_pattern).alias("state_tag"),
        build_geoid(F.col("county"), F.col("tract"), F.col("block")).alias("geoid"),
        text("county"), text("tract"), text("block"), text(kind.code), text(kind.name), text("countyname"),
        parse_int(F.col("pop20")).alias("pop20"),
        parse_double(F.col("intptlat")).alias("intptlat"),
        parse_double(F.col("intptlon")).alias("intptlon"),
        parse_double(F.col("afact")).alias("afact"),
        parse_double(F.col("afact2")).alias("afact2"),
    )


def profile(crosswalk: DataFrame, kind: CrosswalkKind) -> DataFrame:
    """Blocks and 2020 population per county and area of one crosswalk.

    Null codes or names are their own groups; the population sum skips nulls and is
    null when all are null.
    """
    return (crosswalk.groupBy("county", "countyname", F.col(kind.code).alias("code"), F.col(kind.name).alias("name"))
            .agg(F.count("*").cast("long").alias("block_count"), F.sum("pop20").cast("long").alias("total_population"))
            .select(F.lit(kind.kind).alias("kind"), "county", "countyname", "code", "name", "block_count",
                    "total_population",
                    (F.col("total_population") / F.col("block_count")).alias("population_per_block")))


def review_sample(crosswalk: DataFrame, state_tag: str = "mn", n: int = 1000, seed: int = 0) -> DataFrame:
    """A repeatable sample of up to n distinct crosswalk rows of one state, drawn without
    replacement: rows are ordered by a hash of their content and the seed."""
    cols = ["geoid", "county", "place", "placename", "pop20"]
    rows = crosswalk.where(F.col("state_tag") == state_tag).select(*cols).distinct()
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return rows.withColumn("_k", key).orderBy("_k", *cols).limit(n).drop("_k")
