"""Reports over the stored tables: named areas with facts and indexes, scatter points,
rankings and summaries. Each takes a :class:`~blockroll.plans.run.HousingRun`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockroll.functions.growth import ieee_divide, is_number, nan_to_null, with_growth
from blockroll.operators.allocation import allocated_rollup, block_shares, whole_units
from blockroll.operators.joins import broadcast_if_small
from blockroll.plans.run import TABLE_NAMES, TOTALS, HousingRun
from blockroll.specs import PERIODS


def _layer(run: HousingRun, layer: str) -> DataFrame:
    return run.inputs.area_names.where(F.col("layer") == layer)


def block_group_report(run: HousingRun, state: str = "27") -> DataFrame:
    """Named block groups of one state with counts, growth and indexes; names without
    facts are dropped."""
    names_ = _layer(run, "block_group").where(F.col("statefp") == state).select("geoid", "namelsad")
    facts = run.rollup("block_group").where(F.col("block_group").isNotNull()).select(
        F.col("block_group").alias("geoid"), "HU_20", "HU_24", "HU_25", "hgi_20_24", "hgi_20_25", "agr_25")
    idx = run.indexes("block_group").select(F.col("block_group").alias("geoid"), "idx_20_25_county",
                                            "idx_20_25_state", "idx_20_25_us", "pctl_20_25_us")
    return (names_.join(facts, "geoid", "left").join(idx, "geoid", "left").where(F.col("HU_20").isNotNull()))


def cbsa_report(run: HousingRun) -> DataFrame:
    """Named CBSAs with counts, growth and national indexes, largest first."""
    names_ = _layer(run, "cbsa").select("code", "namelsad")
    facts = run.rollup("cbsa").where(F.col("cbsa23").isNotNull()).select(
        F.col("cbsa23").alias("code"), "HU_20", "HU_25", "hg_20_25", "cagr_20_25", "agr_25")
    idx = run.indexes("cbsa").select(F.col("cbsa23").alias("code"), "idx_20_25_us", "pctl_20_25_us")
    return (names_.join(facts, "code", "left").join(idx, "code", "left").where(F.col("HU_20").isNotNull())
            .orderBy(F.col("HU_20").desc(), F.col("code").asc()))


def place_report(run: HousingRun, min_base: int = 100000) -> DataFrame:
    """Places of the states (not territories) with at least ``min_base`` units in 2020,
    largest first."""
    names_ = _layer(run, "place").where(F.col("statefp") <= "56").select(
        "geoid", "namelsad", "stusps", F.col("statefp").alias("state_code"), F.col("code").alias("place"))
    facts = run.rollup("place").select("state_code", "place", "HU_20", "HU_25", "cagr_20_25", "agr_25")
    idx = run.indexes("place").select("state_code", "place", "idx_20_25_state", "idx_20_25_us", "pctl_20_25_us")
    return (names_.join(facts, ["state_code", "place"], "left").join(idx, ["state_code", "place"], "left")
            .where(F.col("HU_20") >= min_base)
            .orderBy(F.col("HU_20").desc(), F.col("geoid").asc())
            .select("geoid", "namelsad", "stusps", "HU_20", "HU_25", "cagr_20_25", "agr_25",
                    "idx_20_25_state", "idx_20_25_us", "pctl_20_25_us"))


def cousub_report(run: HousingRun) -> DataFrame:
    """County subdivision indexes with subdivision, county and state names."""
    names_ = _layer(run, "cousub").select(F.col("statefp").alias("state_code"), F.col("code").alias("cousub"),
                                          "namelsad", "namelsadco", "stusps")
    idx = run.indexes("cousub").select("state_code", "cousub", "idx_20_25_state", "idx_20_25_us", "pctl_20_25_us")
    return idx.join(names_, ["state_code", "cousub"], "left").select(
        "state_code", "cousub", "namelsad", "namelsadco", "stusps", "idx_20_25_state", "idx_20_25_us",
        "pctl_20_25_us")


def county_growth_points(run: HousingRun, state: str = "27") -> DataFrame:
    """Early and recent growth, size and a label per county of one state."""
    c = run.rollup("county").where((F.col("state_code") == state) & F.col("co_fips").isNotNull())
    label = F.format_string("%s (%s): %d units in 2024", F.coalesce(F.col("county_name"), F.lit("unnamed")),
                            F.col("co_fips"), F.col("HU_24"))
    return c.select("co_fips", "county_name", F.col("cagr_20_24").alias("early_rate"),
                    F.col("agr_25").alias("recent_rate"), F.col("HU_24").alias("size"), label.alias("label"))


def block_group_growth_points(run: HousingRun, state: str = "27", min_units: int = 5) -> DataFrame:
    """Block groups of one state growing in both periods, with at least ``min_units``
    units in 2020 (NaN fails every comparison; Infinity passes)."""
    bg = run.rollup("block_group").where(
        (F.col("state_code") == state) & F.col("block_group").isNotNull() & (F.col("HU_20") >= min_units)
        & is_number(F.col("cagr_20_24")) & (F.col("cagr_20_24") > 0)
        & is_number(F.col("agr_25")) & (F.col("agr_25") > 0))
    label = F.format_string("Block group %s: %d units in 2024", F.col("block_group"), F.col("HU_24"))
    return bg.select("block_group", F.col("cagr_20_24").alias("early_rate"), F.col("agr_25").alias("recent_rate"),
                     F.col("HU_24").alias("size"), label.alias("label"))


def fastest_growing_counties(run: HousingRun, min_base: int = 10000, k: int = 10) -> DataFrame:
    """The k counties with the highest 2020-2025 annual growth above a size threshold."""
    c = run.rollup("county").where(F.col("co_fips").isNotNull() & (F.col("HU_20") > min_base)
                                   & ~F.isnan("cagr_20_25") & F.col("cagr_20_25").isNotNull())
    top = c.orderBy(F.col("cagr_20_25").desc(), F.col("co_fips").asc()).limit(k)
    w = Window.orderBy(F.col("cagr_20_25").desc(), F.col("co_fips").asc())
    # The window runs over at most k rows, after the top-k cut.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "co_fips", "county_name", "state_name",
                      "HU_20", "HU_25", "cagr_20_25")


def state_median_growth(run: HousingRun) -> DataFrame:
    """Each state's exact median county growth, and states ordered by it."""
    c = run.rollup("county").where(F.col("co_fips").isNotNull())
    med = c.groupBy("state_name").agg(F.median(nan_to_null(F.col("cagr_20_25"))).alias("median_cagr"))
    # One row per state: the ordering window spans ~51 rows.
    w = Window.orderBy(F.col("median_cagr").desc_nulls_last(), F.col("state_name").asc_nulls_last())
    return med.select("state_name", "median_cagr", F.row_number().over(w).cast("int").alias("state_order"))


def state_growth_distribution(run: HousingRun, cap: float = 0.1) -> DataFrame:
    """Count, minimum, quartiles and maximum of county growth per state, for counties
    growing no faster than ``cap``."""
    c = run.rollup("county").where(F.col("co_fips").isNotNull() & is_number(F.col("cagr_20_25"))
                                   & (F.col("cagr_20_25") <= cap))
    q = F.percentile_approx("cagr_20_25", [0.25, 0.5, 0.75], 100000)
    dist = c.groupBy("state_name").agg(F.count("*").cast("long").alias("n"), F.min("cagr_20_25").alias("min_cagr"),
                                       q.alias("_q"), F.max("cagr_20_25").alias("max_cagr"))
    order = state_median_growth(run).select("state_name", "state_order")
    return dist.join(order, dist["state_name"].eqNullSafe(order["state_name"]), "left").select(
        dist["state_name"], "state_order", "n", "min_cagr", F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max_cagr")


def zcta_trajectory(run: HousingRun) -> DataFrame:
    """ZCTAs turning up (below national growth before, above it in the last year),
    turning down (the reverse), or neither."""
    z = run.indexes("zcta")
    a, b = nan_to_null(F.col("idx_20_24_us")), nan_to_null(F.col("idx_25_us"))
    traj = (F.when((a < 100) & (b > 100), "up").when((a > 100) & (b < 100), "down").otherwise("neither"))
    return z.select("zcta_20", "idx_20_24_us", "idx_25_us", traj.alias("trajectory"))


def lookup_places(run: HousingRun, pairs: list[tuple[str, str]]) -> DataFrame:
    """Place rollup rows for a list of (place code, state code) pairs."""
    cond = F.lit(False)
    for place, state in sorted(set(pairs)):
        cond = cond | ((F.col("place") == place) & (F.col("state_code") == state))
    return run.rollup("place").where(cond)


def search_place_names(run: HousingRun, text: str) -> DataFrame:
    """Places whose name contains ``text``, ignoring case."""
    from blockroll.operators.names import search_names
    return search_names(run.inputs.area_names, text, "place")


def match_places(run: HousingRun) -> DataFrame:
    """Named places paired with their housing facts where both exist."""
    n = _layer(run, "place").select("geoid", "namelsad", "stusps", F.col("statefp").alias("state_code"),
                                    F.col("code").alias("place"))
    f = run.rollup("place").select("state_code", "place", "HU_20", "HU_25", "hg_20_25", "cagr_20_25")
    return n.join(f, ["state_code", "place"], "inner").select("geoid", "namelsad", "stusps", "HU_20", "HU_25",
                                                              "hg_20_25", "cagr_20_25")


def county_facts_with_indexes(run: HousingRun) -> DataFrame:
    """Each county's counts and growth beside its indexes."""
    f = run.rollup("county").where(F.col("co_fips").isNotNull()).drop("state_code", "state_name")
    i = run.indexes("county").select("co_fips", "cbsa23", "idx_20_25_cbsa", "idx_20_25_state", "idx_20_25_us",
                                     "pctl_20_25_us")
    return f.join(i, "co_fips", "inner")


def county_preview(run: HousingRun, n: int = 10) -> DataFrame:
    """A first look at up to n rows of the county table."""
    return run.rollup("county").select("state_code", "co_fips", "county_name", *[
        c for c in ("HU_20", "gq_20", "HU_24", "gq_24", "HU_25", "gq_25")]).limit(n)


def multi_state_zctas(run: HousingRun) -> DataFrame:
    """ZCTAs whose blocks lie in two or more states, with the states and total HU_25."""
    parts = run.rollup("zcta_part").where(F.col("zcta_20").isNotNull())
    return (parts.groupBy("zcta_20").agg(F.sort_array(F.collect_list("state_code")).alias("states"),
                                         F.sum("HU_25").cast("long").alias("HU_25"))
            .where(F.size("states") >= 2))


def county_cbsa_members(run: HousingRun) -> DataFrame:
    """Each CBSA's member counties with names, county HU_25 and the CBSA's HU_25."""
    bridge = run.cbsa_bridge()
    names_ = run.county_names().groupBy("county_geoid").agg(F.min("county_name").alias("county_name"))
    county_hu = (run.rollup("county").where(F.col("co_fips").isNotNull())
                 .groupBy("co_fips").agg(F.sum("HU_25").alias("county_HU_25")))
    cbsa_hu = run.rollup("cbsa").where(F.col("cbsa23").isNotNull()).select("cbsa23", F.col("HU_25").alias("cbsa_HU_25"))
    return (bridge.join(broadcast_if_small(names_.withColumnRenamed("county_geoid", "county")), "county", "left")
            .join(county_hu.withColumnRenamed("co_fips", "county"), "county", "left")
            .join(cbsa_hu, "cbsa23", "left")
            .select("cbsa23", "cbsa_name", "county", "county_name",
                    F.coalesce("county_HU_25", F.lit(0)).cast("long").alias("county_HU_25"),
                    F.coalesce("cbsa_HU_25", F.lit(0)).cast("long").alias("cbsa_HU_25")))


def block_growth_by_cbsa_type(run: HousingRun) -> DataFrame:
    """Growth in metropolitan, micropolitan and other areas of each state; a CBSA that spans
    states counts in each with its own blocks. Other areas have a null cbsa_type."""
    types = run.small_bridge().select(F.col("county").alias("co_fips"), "cbsa_type")
    sums = (run.rollup("county").join(types, "co_fips", "left").groupBy("state_code", "cbsa_type")
            .agg(*[F.sum(c).cast("long").alias(c) for c in TOTALS]))
    return with_growth(sums)


def new_block_growth(run: HousingRun) -> DataFrame:
    """Each county's growth since 2020 as units on blocks that were empty then, units added
    to other blocks, and losses."""
    gain = F.col("HU_25") - F.col("HU_20")
    empty = F.col("HU_20") == 0

    def total(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("long")
    return (run.block_table().groupBy("state_code", F.substring("block_geoid", 1, 5).alias("co_fips"))
            .agg(F.count_if(empty & (F.col("HU_25") > 0)).cast("long").alias("n_new_blocks"),
                 total(empty, gain).alias("new_block_units"),
                 total(~empty & (gain > 0), gain).alias("infill_units"),
                 total(~empty & (gain < 0), -gain).alias("lost_units"),
                 F.sum(gain).cast("long").alias("hg_20_25")))


def district_rollup(run: HousingRun) -> DataFrame:
    """Housing of each school district, blocks split by the part that lies in the district."""
    code = "sduni20"
    parts = run.parts()
    sums = allocated_rollup(run.block_table(), block_shares(run.inputs.block_district_raw, code, parts), parts, code)
    ratios = {p.ratio: ieee_divide(F.col(f"HU_{p.end}"), F.col(f"HU_{p.start}")) for p in PERIODS}
    return sums.withColumns(ratios)


def district_whole_units(run: HousingRun) -> DataFrame:
    """The counts of each school district in whole units that add up to its state's."""
    return whole_units(district_rollup(run), "state_code", "sduni20")


def district_growth_report(run: HousingRun) -> DataFrame:
    """Named school districts by the homes they gained since 2020.

    A district's name is the smallest on the lines of its blocks in that state. Group quarters
    don't count, as few pupils live there.
    """
    code, name, gain, parts = "sduni20", "sduniname", "hg_20_25", run.parts()
    # A district has few names, so it is summed up by name first: blocks and lines meet only once.
    by_name = allocated_rollup(run.block_table(), block_shares(run.inputs.block_district_raw, code, parts, name), parts, code, name)
    rows = (by_name.where(F.col(code).isNotNull()).groupBy("state_code", code)
            .agg(F.min(name).alias(name), *[F.round(F.sum(c), 6).alias(c) for c in ("HU_20", "HU_24", "HU_25")])
            .where(F.col(name).isNotNull()))
    ratio = ieee_divide(F.col("HU_25"), F.col("HU_20"))
    return rows.select(
        "state_code", code, "sduniname", "HU_20", "HU_24", "HU_25",
        F.round(F.col("HU_25") - F.col("HU_20"), 6).alias(gain), F.round(F.col("HU_25") - F.col("HU_24"), 6).alias("hg_24_25"),
        (F.pow(ratio, F.lit(1 / 5.33)) - 1).alias("cagr_20_25"), (ieee_divide(F.col("HU_25"), F.col("HU_24")) - 1).alias("agr_25"),
    ).orderBy(F.desc(gain), "state_code", code)


def release_summary(run: HousingRun) -> DataFrame:
    """Rows of every published table, and the housing totals of those that hold counts."""
    parts = []
    for level, df in run.publish_all().items():
        totals = [(F.sum(c) if c in df.columns else F.first(F.lit(None))).cast("long").alias(c)
                  for c in ("HU_20", "HU_24", "HU_25")]
        parts.append(df.agg(F.count("*").cast("long").alias("n_rows"), *totals)
                     .select(F.lit(TABLE_NAMES[level]).alias("table_name"), "n_rows", "HU_20", "HU_24", "HU_25"))
    return reduce(DataFrame.unionByName, parts)


def crosswalk_profiles(run: HousingRun) -> DataFrame:
    """Blocks and 2020 population per county and area, for the three crosswalks."""
    from blockroll.operators import crosswalks
    parts = [crosswalks.profile(run.crosswalk(k.kind), k) for k in (crosswalks.PLACE, crosswalks.COSUB, crosswalks.UA)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crosswalk_review_sample(run: HousingRun, state_tag: str = "mn", n: int = 1000, seed: int = 0) -> DataFrame:
    """A repeatable random sample of one state's place crosswalk rows for review."""
    from blockroll.operators.crosswalks import review_sample
    return review_sample(run.crosswalk("place"), state_tag, n, seed)


def column_catalog(run: HousingRun) -> DataFrame:
    """A data dictionary of the published tables: one row per column, with its type,
    nullability and 1-based position. It is stored as table metadata."""
    tables = run.publish_all()
    rows = []
    for level, df in tables.items():
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((TABLE_NAMES[level], f.name, f.dataType.simpleString(), None, bool(f.nullable), i, None))
    schema = ("table_name string, column_name string, data_type string, column_default string, "
              "is_nullable boolean, cid int, column_description string")
    return run.store("metadata", lambda: run.spark.createDataFrame(rows, schema))
