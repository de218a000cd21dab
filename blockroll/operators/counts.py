"""Count lines: the delivered block count files as typed, de-duplicated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockroll.functions.text import is_whole_number_text, parse_whole
from blockroll.specs import VINTAGES, Vintage

RAW_COLUMNS = ("file_name", "block_geoid", "total_housing_units", "total_group_quarters", "fetched_at")
LINE_KEY = "line_key"
STAMP_PATTERN = r"_([0-9]{6})\.txt$"


def stamp_of(file_name: Column) -> Column:
    """The MMYYYY release stamp at the end of a count file name."""
    return F.regexp_extract(file_name, STAMP_PATTERN, 1)


def vintage_of(file_name: Column, vintages: tuple[Vintage, ...] = VINTAGES) -> Column:
    """The vintage suffix ('20', '24', '25') of a file, null for other stamps.

    Compares the ends of names, since a pattern search in every line takes much longer.
    """
    expr = F.lit(None).cast("string")
    for v in reversed(vintages):
        expr = F.when(file_name.endswith(f"_{v.stamp}.txt"), F.lit(v.suffix)).otherwise(expr)
    return expr


def not_total(block_geoid: Column) -> Column:
    """Keeps block rows: drops publisher totals (ids containing 'TOTAL', case-sensitive),
    keeps null ids."""
    return block_geoid.isNull() | ~block_geoid.contains("TOTAL")


def kept_lines(block_counts: DataFrame, vintages: tuple[Vintage, ...] = VINTAGES) -> DataFrame:
    """Raw lines of the kept vintages without publisher totals, with state and vintage.

    Adds state_code (the file name's first two characters) and vintage; keeps the raw
    text columns so exact repeats can still be recognised.
    """
    return (block_counts.select(*RAW_COLUMNS)
            .where(vintage_of(F.col("file_name"), vintages).isNotNull() & not_total(F.col("block_geoid")))
            .withColumn("state_code", F.substring("file_name", 1, 2))
            .withColumn("vintage", vintage_of(F.col("file_name"), vintages)))


def parsed(lines: DataFrame) -> DataFrame:
    """Adds hu and gq: counts parsed as numbers truncated toward zero, null if unparsable."""
    return lines.withColumns({
        "hu": parse_whole(F.col("total_housing_units")),
        "gq": parse_whole(F.col("total_group_quarters")),
    })


def typed(lines: DataFrame, vintages: tuple[Vintage, ...] = VINTAGES) -> DataFrame:
    """Adds state_code, vintage, block_geoid_2020, hu and gq to raw lines."""
    return parsed(lines.withColumns({"state_code": F.substring("file_name", 1, 2),
                                     "vintage": vintage_of(F.col("file_name"), vintages),
                                     "block_geoid_2020": F.substring("block_geoid", 1, 15)}))


def distinct_lines(block_counts: DataFrame, parts: int, vintages: tuple[Vintage, ...] = VINTAGES) -> DataFrame:
    """The kept lines with their counts parsed, exact repeats as one row: line_key, the raw columns,
    n_lines (how often the line came), state_code, vintage, hu and gq.

    Lines are dealt over ``parts`` partitions by line_key, which is the only time that they move. It is
    the block id; lines without one are no block's, so theirs is a hash of the line, and any number of
    them spreads over all partitions.
    """
    raw = kept_lines(block_counts, vintages).select(*RAW_COLUMNS)
    key = F.coalesce(F.substring("block_geoid", 1, 15), F.xxhash64(*RAW_COLUMNS).cast("string"))
    once = (raw.withColumn(LINE_KEY, key).repartition(parts, LINE_KEY)
            .groupBy(LINE_KEY, *RAW_COLUMNS).agg(F.count("*").alias("n_lines")))
    return parsed(once.withColumns({"state_code": F.substring("file_name", 1, 2),
                                    "vintage": vintage_of(F.col("file_name"), vintages)}))


def identified(lines: DataFrame) -> DataFrame:
    """The lines of :func:`distinct_lines` that have an id, with their block_geoid_2020; they stay dealt by it."""
    return lines.where(F.col("block_geoid").isNotNull()).withColumnRenamed(LINE_KEY, "block_geoid_2020")


def unidentified(lines: DataFrame) -> DataFrame:
    """The lines of :func:`distinct_lines` without an id; their block_geoid_2020 is null."""
    return (lines.where(F.col("block_geoid").isNull()).drop(LINE_KEY)
            .withColumn("block_geoid_2020", F.lit(None).cast("string")))


def repeated_ids(lines: DataFrame) -> DataFrame:
    """Raw ids with more than one line in a file, where one is expected: file_name,
    block_geoid and n_rows. ``lines`` come from :func:`identified`."""
    return (lines.groupBy("block_geoid_2020", "file_name", "block_geoid").agg(F.sum("n_lines").cast("long").alias("n_rows"))
            .where(F.col("n_rows") > 1).drop("block_geoid_2020"))


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with a count that is no number at all, as delivered; such a count is null in
    the block table. ``lines`` come from :func:`distinct_lines`."""
    lost = ((F.col("total_housing_units").isNotNull() & F.col("hu").isNull())
            | (F.col("total_group_quarters").isNotNull() & F.col("gq").isNull()))
    return lines.where(lost).select(*RAW_COLUMNS)


def malformed_values(block_counts: DataFrame, vintages: tuple[Vintage, ...] = VINTAGES) -> DataFrame:
    """Count lines whose housing or group-quarters text is not a whole number.

    One row per line and offending column (exact repeated lines once), with the text as
    delivered. Such values are still used after truncation; this is the quarantine list.
    """
    lines = kept_lines(block_counts, vintages)
    cols = ("total_housing_units", "total_group_quarters")
    stacked = lines.select(
        "file_name", "block_geoid",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("v"),
    ).select("file_name", "block_geoid", "v.column_name", "v.value")
    return (stacked.where(F.col("value").isNotNull() & ~is_whole_number_text(F.col("value")))
            .dropDuplicates(["file_name", "block_geoid", "column_name", "value"]))
