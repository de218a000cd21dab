"""The national block table.

Three vintages of count lines are aligned on the block id, block parts (ids with an
``A``/``B`` suffix) are collapsed into their 15-character block, the geographic
lookups are attached by the 2020 id, and Connecticut ids are remapped to the 2022
planning regions.

Plan shape: the count lines are shuffled once, hash-partitioned by the 15-character
block id. The exact-repeat removal, the part collapse and the four lookup joins all
reuse that partitioning, so no further exchange touches the count side; only the
lookups are shuffled to meet it. No key is hot at block grain (a block has a handful
of lines), so a county holding a large share of the rows does not skew this plan. Lines
without an id would all meet in one task there; they match no lookup, so they are summed
per state on their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockroll.operators import counts
from blockroll.specs import MEASURES, REMAPPED_STATE, VINTAGES, Vintage

BLOCK_ID = "block_geoid_2020"

BLOCK_COLUMNS = ("state_code", BLOCK_ID, "block_geoid", *MEASURES, "block_part_recs",
                 "zcta_20", "place", "placename", "cousub", "mcdname", "ua", "uaname")


def _typed(raw: DataFrame, vintages: tuple[Vintage, ...]) -> DataFrame:
    """Distinct raw lines with state_code, vintage and parsed counts."""
    return counts.parsed(raw.withColumns({"state_code": F.substring("file_name", 1, 2),
                                          "vintage": counts.vintage_of(F.col("file_name"), vintages)}))


def vintage_sums(vintages: tuple[Vintage, ...]) -> dict[str, Column]:
    """HU_v and gq_v: each vintage's sums over typed lines, null where it has no count."""
    return {name: F.sum(F.when(F.col("vintage") == v.suffix, F.col(source)))
            for v in vintages for name, source in ((v.hu, "hu"), (v.gq, "gq"))}


def collapse_block_parts(block_counts: DataFrame, vintages: tuple[Vintage, ...] = VINTAGES) -> DataFrame:
    """One row per state_code and 15-character block, with HU_v and gq_v per vintage.

    Exact repeated lines count once. A block's measure in a vintage is the sum over its
    parts, 0 when it has no lines there or only null counts. block_part_recs counts the
    distinct raw ids over all vintages. Lines without an id are left out.
    """
    raw = (counts.kept_lines(block_counts, vintages).where(F.col("block_geoid").isNotNull())
           .select(*counts.RAW_COLUMNS))
    # One exchange: everything downstream is keyed by (a superset of) the block id.
    # Exact repeats are removed on the raw columns alone, a hash aggregation on keys.
    return _collapsed(_typed(raw.withColumn(BLOCK_ID, F.substring("block_geoid", 1, 15)).repartition(BLOCK_ID).distinct(),
                             vintages), vintages)


def _collapsed(lines: DataFrame, vintages: tuple[Vintage, ...]) -> DataFrame:
    """One row per block from distinct, typed lines that have an id."""
    # Per raw id (a block part, or the block itself), then per block. Both run inside
    # the block-id partitioning, and the number of raw ids is a plain row count, so no row
    # is expanded for a distinct count.
    per_id = vintage_sums(vintages)
    parts = lines.groupBy("state_code", BLOCK_ID, "block_geoid").agg(*[s.alias(c) for c, s in per_id.items()])
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in per_id]
    return parts.groupBy("state_code", BLOCK_ID).agg(*sums, F.count("*").cast("long").alias("block_part_recs"))


def unidentified_blocks(block_counts: DataFrame, vintages: tuple[Vintage, ...] = VINTAGES) -> DataFrame:
    """One null block per state for the lines without an id; a missing id counts as one raw id.

    Repeats are removed on all columns and the sums combined before the shuffle, so any
    number of such lines spreads over all tasks.
    """
    raw = (counts.kept_lines(block_counts, vintages).where(F.col("block_geoid").isNull())
           .select(*counts.RAW_COLUMNS).distinct())
    return _unidentified(_typed(raw, vintages), vintages)


def _unidentified(lines: DataFrame, vintages: tuple[Vintage, ...]) -> DataFrame:
    sums = [F.coalesce(s, F.lit(0)).cast("long").alias(c) for c, s in vintage_sums(vintages).items()]
    return (lines.groupBy("state_code").agg(*sums)
            .withColumn("block_part_recs", F.lit(1).cast("long")))


def one_per_block(lookup: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """A lookup reduced to one row per block id.

    Lookups are expected to hold one row per block; should a block appear with
    differing values, the smallest value set is kept so the block table keeps one row
    per block. The grouping is on the join key, so the join reuses its partitioning.
    """
    picked = F.min(F.struct(*[F.col(c) for c in columns])).alias("_v")
    return (lookup.where(F.col(key).isNotNull()).groupBy(key).agg(picked)
            .select(F.col(key).alias(BLOCK_ID), *[F.col(f"_v.{c}").alias(c) for c in columns]))


def attach_geographies(blocks: DataFrame, zcta_blocks: DataFrame, place: DataFrame, cosub: DataFrame,
                       ua: DataFrame) -> DataFrame:
    """Left joins the ZCTA, place, county subdivision and urban area of each block by its
    2020 id; unmatched blocks get nulls."""
    lookups = [
        one_per_block(zcta_blocks.select(F.col("geoid_tabblock_20").alias("geoid"),
                                         F.col("geoid_zcta5_20").alias("zcta_20")), "geoid", ("zcta_20",)),
        one_per_block(place, "geoid", ("place", "placename")),
        one_per_block(cosub.withColumnRenamed("cousub20", "cousub"), "geoid", ("cousub", "mcdname")),
        one_per_block(ua, "geoid", ("ua", "uaname")),
    ]
    out = blocks
    for lk in lookups:
        out = out.join(lk, BLOCK_ID, "left")
    return out


def remap_ids(blocks: DataFrame, ct_block_remap: DataFrame, state: str = REMAPPED_STATE) -> DataFrame:
    """Adds block_geoid, the rollup id: the 2020 id, except in the remapped state where it
    is the 2022 id of the remap (null when the block is missing from the remap)."""
    remap = one_per_block(ct_block_remap.select(F.col("block_fips_2020").alias("geoid"), "block_fips_2022"),
                          "geoid", ("block_fips_2022",))
    joined = blocks.join(remap, BLOCK_ID, "left")
    return joined.withColumn("block_geoid", _rollup_id(state)).drop("block_fips_2022")


def _rollup_id(state: str) -> Column:
    return F.when(F.col("state_code") == state, F.col("block_fips_2022")).otherwise(F.col(BLOCK_ID))


def identified_blocks(block_counts: DataFrame, zcta_blocks: DataFrame, place: DataFrame, cosub: DataFrame,
                      ua: DataFrame, ct_block_remap: DataFrame,
                      vintages: tuple[Vintage, ...] = VINTAGES) -> DataFrame:
    """The blocks that have an id, with geographies and remapped ids."""
    blocks = collapse_block_parts(block_counts, vintages)
    blocks = attach_geographies(blocks, zcta_blocks, place, cosub, ua)
    return remap_ids(blocks, ct_block_remap).select(*BLOCK_COLUMNS)


def build_blocks(block_counts: DataFrame, zcta_blocks: DataFrame, place: DataFrame, cosub: DataFrame,
                 ua: DataFrame, ct_block_remap: DataFrame, vintages: tuple[Vintage, ...] = VINTAGES) -> DataFrame:
    """The block table: aligned vintages, collapsed parts, geographies, remapped ids, and
    one null block for each state with lines that lack an id."""
    known = identified_blocks(block_counts, zcta_blocks, place, cosub, ua, ct_block_remap, vintages)
    return known.unionByName(unidentified_blocks(block_counts, vintages), allowMissingColumns=True)


def geographies(zcta_blocks: DataFrame, place: DataFrame, cosub: DataFrame, ua: DataFrame,
                ct_block_remap: DataFrame, parts: int) -> DataFrame:
    """The lookups of :func:`attach_geographies` and :func:`remap_ids` as one table with a row per
    block id, dealt over ``parts`` partitions by it.

    As in :func:`one_per_block`, the smallest value set counts where a lookup has several.
    """
    lookups = [(zcta_blocks, "geoid_tabblock_20", {"zcta_20": "geoid_zcta5_20"}),
               (place, "geoid", {"place": "place", "placename": "placename"}),
               (cosub, "geoid", {"cousub": "cousub20", "mcdname": "mcdname"}),
               (ua, "geoid", {"ua": "ua", "uaname": "uaname"}),
               (ct_block_remap, "block_fips_2020", {"block_fips_2022": "block_fips_2022"})]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        df.where(F.col(key).isNotNull()).select(
            F.col(key).alias(BLOCK_ID), F.struct(*[F.col(c).alias(name) for name, c in values.items()]).alias(f"_{i}"))
        for i, (df, key, values) in enumerate(lookups)])
    found = rows.repartition(parts, BLOCK_ID).groupBy(BLOCK_ID).agg(*[F.min(f"_{i}").alias(f"_{i}") for i in range(len(lookups))])
    return found.select(BLOCK_ID, *[f"_{i}.{name}" for i, (_, _, values) in enumerate(lookups) for name in values])


def blocks_of_lines(known: DataFrame, unknown: DataFrame, places: DataFrame,
                    vintages: tuple[Vintage, ...] = VINTAGES) -> DataFrame:
    """Like :func:`build_blocks`, from distinct, typed lines with and without an id. ``known`` and
    ``places`` (from :func:`geographies`) should be dealt by block id alike, so that neither moves."""
    found = _collapsed(known, vintages).join(places, BLOCK_ID, "left")
    return (found.withColumn("block_geoid", _rollup_id(REMAPPED_STATE)).select(*BLOCK_COLUMNS)
            .unionByName(_unidentified(unknown, vintages), allowMissingColumns=True))


def remap_gaps(blocks: DataFrame, state: str = REMAPPED_STATE) -> DataFrame:
    """Blocks of the remapped state that the remap does not list: they lose their rollup
    id but still count in their state's and the nation's totals."""
    return (blocks.where((F.col("state_code") == state) & F.col("block_geoid").isNull()
                         & F.col(BLOCK_ID).isNotNull())
            .select(BLOCK_ID, *[v.hu for v in VINTAGES]))


def part_changes(lines: DataFrame, vintages: tuple[Vintage, ...] = VINTAGES) -> DataFrame:
    """Blocks delivered as two or more distinct raw ids over the vintages, with the number
    of distinct ids per vintage and the latest vintage's housing units. ``lines`` come from
    :func:`counts.identified`.

    Lines are summed up by raw id first, so ids are counted as rows and no line is repeated for it.
    """
    last = vintages[-1]
    listed = {f"parts_{v.suffix}": F.max((F.col("vintage") == v.suffix).cast("long")) for v in vintages}
    ids = (lines.groupBy("state_code", BLOCK_ID, "block_geoid")
           .agg(*[found.alias(c) for c, found in listed.items()],
                F.sum(F.when(F.col("vintage") == last.suffix, F.col("hu"))).alias(last.hu)))
    return (ids.groupBy("state_code", BLOCK_ID)
            .agg(F.count("*").cast("long").alias("block_part_recs"), *[F.sum(c).cast("long").alias(c) for c in listed],
                 F.coalesce(F.sum(last.hu), F.lit(0)).cast("long").alias(last.hu))
            .where(F.col("block_part_recs") >= 2)
            .select("state_code", F.col(BLOCK_ID).alias("block_geoid"), "block_part_recs", *listed, last.hu))
