"""Entry points: one function per published table, report and check.

Every function takes a SparkSession and the folder holding the input tables (one
``<name>.parquet`` each) and returns a DataFrame. Functions of the same session and
folder share one :class:`~blockroll.plans.run.HousingRun`, so the block table and the
rollups are built and stored once, under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockroll.operators import assignment, history, names, overlap
from blockroll.plans import changes, neighbors, quality, reports, zones
from blockroll.plans.run import HousingRun
from blockroll.sources.delivery import read_delivery
from blockroll.sources.sinks import path_exists, write_csv
from blockroll.specs import LOOKUP_PLACE_PAIRS, MEASURES, VINTAGES, Vintage
from blockroll.streaming.ingest import StateVintageTotals, run_block_ingest, run_state_vintage_totals
from blockroll.streaming.late import LateLines, run_late_line_alerts
from blockroll.streaming.upsert import BlockStore


def _run(spark: SparkSession, source_dir: str) -> HousingRun:
    return HousingRun.for_source(spark, source_dir)


def tables_from_delivery(spark: SparkSession, folder: str, out_dir: str,
                         database: str | None = None) -> dict[str, DataFrame]:
    """Builds every published table from a folder of delivered text files, stores them under
    ``out_dir`` and returns them by name."""
    return _delivered_run(spark, folder, out_dir, database).publish_all()


def release_from_files(spark: SparkSession, folder: str, out_dir: str, database: str | None = None) -> DataFrame:
    """Publishes a release from a folder of delivered text files and returns the rows and
    housing totals of each table. Also stores the data dictionary (table metadata) and what
    columns the files lack (table missing_columns)."""
    run = _delivered_run(spark, folder, out_dir, database)
    reports.column_catalog(run)
    return reports.release_summary(run)


def _delivered_run(spark: SparkSession, folder: str, out_dir: str, database: str | None) -> HousingRun:
    inputs, missing = read_delivery(spark, folder)
    run = HousingRun(spark, inputs, out_dir, database)
    run.store("missing_columns", lambda: missing)
    return run


# -- tables -----------------------------------------------------------------------

def block_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The national block table (table hu_block, partitioned by state_code)."""
    return _run(spark, source_dir).block_table()


def block_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every block with its measures and the nine growth columns."""
    from blockroll.functions.growth import with_growth
    from blockroll.specs import GROWTH_COLUMNS, MEASURES
    b = _run(spark, source_dir).block_table()
    return with_growth(b).select("state_code", "block_geoid_2020", *MEASURES, *GROWTH_COLUMNS)


def _rollup(level: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _run(spark, source_dir).rollup(level)
    job.__name__ = f"{level}_rollup"
    job.__doc__ = f"Block housing counts summed to the {level} level, with growth."
    return job


block_group_rollup = _rollup("block_group")
tract_rollup = _rollup("tract")
county_rollup = _rollup("county")
zcta_rollup = _rollup("zcta")
cousub_rollup = _rollup("cousub")
place_rollup = _rollup("place")
ua_rollup = _rollup("ua")
state_rollup = _rollup("state")
national_rollup = _rollup("us")
cbsa_rollup = _rollup("cbsa")


def zcta_state_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ZCTA's blocks summed within each state, before the national merge."""
    return _run(spark, source_dir).rollup("zcta_part")


def urban_area_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Urban areas merged across states into one national row each."""
    return _run(spark, source_dir).urban_area_totals()


def _indexes(level: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _run(spark, source_dir).indexes(level)
    job.__name__ = f"{level}_indexes"
    job.__doc__ = f"{level} growth relative to its parent areas and the nation, with national percentiles."
    return job


block_group_indexes = _indexes("block_group")
tract_indexes = _indexes("tract")
county_indexes = _indexes("county")
cbsa_indexes = _indexes("cbsa")
zcta_indexes = _indexes("zcta")
cousub_indexes = _indexes("cousub")
place_indexes = _indexes("place")


def zcta_to_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ZCTA's county by overlap score. Also stores the overlap edges as table
    zcta_to_county and exports the assignment as a headed CSV."""
    run = _run(spark, source_dir)
    if "zcta_to_county_export" not in run._stored:
        run.store("zcta_to_county",
                  lambda: run.inputs.zcta_county_overlap.dropna(subset=["geoid_zcta5_20", "geoid_county_20"]))
        result = run.zcta_to_county()
        write_csv(result, f"{run.out_dir}/zcta_to_county_csv")
        run._stored["zcta_to_county_export"] = result
    return run.zcta_to_county()


def zcta_to_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each assigned ZCTA's state (that of its winning county), with the state name."""
    return _run(spark, source_dir).zcta_to_state()


def zcta_county_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ZCTA-county edge with its score and average rank, for review; best first
    within each ZCTA."""
    ranked = assignment.ranked_candidates(_run(spark, source_dir).inputs.zcta_county_overlap)
    return ranked.orderBy("geoid_zcta5_20", "rank")


def _crosswalk(kind: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _run(spark, source_dir).crosswalk(kind)
    job.__name__ = f"{kind}_crosswalk"
    job.__doc__ = f"The block-to-{kind} crosswalk (table block_{kind}) from the raw correspondence files."
    return job


place_crosswalk = _crosswalk("place")
cosub_crosswalk = _crosswalk("cosub")
ua_crosswalk = _crosswalk("ua")


def crosswalk_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks and 2020 population per county and area, for each of the three crosswalks."""
    return reports.crosswalk_profiles(_run(spark, source_dir))


def crosswalk_review_sample(spark: SparkSession, source_dir: str, state_tag: str = "mn", n: int = 1000,
                            seed: int = 0) -> DataFrame:
    """A repeatable random sample of up to n place crosswalk rows of one state, for manual review."""
    return reports.crosswalk_review_sample(_run(spark, source_dir), state_tag, n, seed)


def county_cbsa_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The county-to-CBSA bridge (table county_to_cbsa), names decoded from ISO-8859-1."""
    return _run(spark, source_dir).cbsa_bridge()


def county_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """One county id per county name of the adjacency list (the largest id when a name repeats)."""
    return names.county_names(_run(spark, source_dir).inputs.county_adjacency)


def place_codes_per_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct place codes that carry each place name."""
    return names.place_codes_per_name(_run(spark, source_dir).inputs.area_names)


# -- reports ----------------------------------------------------------------------

def lookup_places(spark: SparkSession, source_dir: str,
                  pairs: tuple[tuple[str, str], ...] = LOOKUP_PLACE_PAIRS) -> DataFrame:
    """The place rollup rows of the given (place code, state) pairs."""
    return reports.lookup_places(_run(spark, source_dir), list(pairs))


def search_place_names(spark: SparkSession, source_dir: str, text: str = "borough") -> DataFrame:
    """Places whose name contains ``text``, ignoring case."""
    return reports.search_place_names(_run(spark, source_dir), text)


def match_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named places paired with their housing facts, where both exist."""
    return reports.match_places(_run(spark, source_dir))


def county_facts_with_indexes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each county's counts and growth beside its indexes."""
    return reports.county_facts_with_indexes(_run(spark, source_dir))


def county_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Up to n rows of the county table, for a quick look."""
    return reports.county_preview(_run(spark, source_dir), n)


def column_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """A data dictionary: one row per column of every published housing table."""
    return reports.column_catalog(_run(spark, source_dir))


def multi_state_zctas(spark: SparkSession, source_dir: str) -> DataFrame:
    """ZCTAs whose blocks lie in more than one state."""
    return reports.multi_state_zctas(_run(spark, source_dir))


def block_group_report(spark: SparkSession, source_dir: str, state: str = "27") -> DataFrame:
    """Named block groups of one state with their counts, growth and indexes."""
    return reports.block_group_report(_run(spark, source_dir), state)


def cbsa_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named CBSAs with counts, growth and national indexes, largest first."""
    return reports.cbsa_report(_run(spark, source_dir))


def place_report(spark: SparkSession, source_dir: str, min_base: int = 100000) -> DataFrame:
    """Places of the states with at least ``min_base`` units in 2020, with growth and indexes, largest first."""
    return reports.place_report(_run(spark, source_dir), min_base)


def cousub_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """County subdivision indexes with subdivision, county and state names."""
    return reports.cousub_report(_run(spark, source_dir))


def county_growth_points(spark: SparkSession, source_dir: str, state: str = "27") -> DataFrame:
    """Early and recent growth rate, size and label of each county of one state (scatter data)."""
    return reports.county_growth_points(_run(spark, source_dir), state)


def block_group_growth_points(spark: SparkSession, source_dir: str, state: str = "27") -> DataFrame:
    """Early and recent growth rate, size and label of growing block groups of one state."""
    return reports.block_group_growth_points(_run(spark, source_dir), state)


def fastest_growing_counties(spark: SparkSession, source_dir: str, min_base: int = 10000, k: int = 10) -> DataFrame:
    """The k counties with the highest 2020-2025 annual growth among those above ``min_base`` units."""
    return reports.fastest_growing_counties(_run(spark, source_dir), min_base, k)


def state_median_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's median county growth rate, states numbered from the fastest."""
    return reports.state_median_growth(_run(spark, source_dir))


def state_growth_distribution(spark: SparkSession, source_dir: str, cap: float = 0.1) -> DataFrame:
    """Spread (count, min, quartiles, max) of county growth per state, below a growth cap."""
    return reports.state_growth_distribution(_run(spark, source_dir), cap)


def zcta_trajectory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ZCTA as turning up, turning down or neither, relative to national growth."""
    return reports.zcta_trajectory(_run(spark, source_dir))


def county_cbsa_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each CBSA's member counties with names and the CBSA's housing totals."""
    return reports.county_cbsa_members(_run(spark, source_dir))


def block_growth_by_cbsa_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Housing growth in metropolitan, micropolitan and other areas within each state."""
    return reports.block_growth_by_cbsa_type(_run(spark, source_dir))


def new_block_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each county's growth split into units on new blocks, units added to others, and losses."""
    return reports.new_block_growth(_run(spark, source_dir))


def district_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Housing of each school district, with its allocated share of every block."""
    return reports.district_rollup(_run(spark, source_dir))


def county_neighbor_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each county's growth beside the housing-weighted growth of its adjacent counties."""
    return neighbors.county_neighbor_growth(_run(spark, source_dir))


def growth_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adjoining counties that outgrow the nation, joined into regions."""
    return neighbors.growth_regions(_run(spark, source_dir))


def ct_remap_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """A planning region and 2022 id for each Connecticut block that the remap lacks."""
    return zones.ct_remap_inference(_run(spark, source_dir))


def new_development_clusters(spark: SparkSession, source_dir: str, radius_km: float = 2.0,
                             min_units: int = 100) -> DataFrame:
    """Where new housing goes up: dense clusters of newly built blocks, across all boundaries."""
    return zones.new_development_clusters(_run(spark, source_dir), radius_km, min_units)


def place_market_areas(spark: SparkSession, source_dir: str, radius_km: float = 10.0) -> DataFrame:
    """Housing and its growth within ``radius_km`` of each place's centre."""
    return zones.place_market_areas(_run(spark, source_dir), radius_km)


def district_whole_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Housing of each school district in whole units that add up to its state's."""
    return reports.district_whole_units(_run(spark, source_dir))


def vintage_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks that any two releases share, and those that only one lists, per state and for the nation."""
    return overlap.compare_releases(_run(spark, source_dir).release_sketches())


def district_growth_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named school districts with the growth of their housing units, largest gain first."""
    return reports.district_growth_report(_run(spark, source_dir))


# -- releases over time ---------------------------------------------------------------

def block_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every block's counts with the time span in which they held (table hu_block_history)."""
    return _run(spark, source_dir).history()


def block_table_as_of(spark: SparkSession, source_dir: str, time: datetime.datetime) -> DataFrame:
    """The counts of the block table as they stood at ``time``."""
    return history.as_of(block_history(spark, source_dir), time)


def release_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas that were added, dropped or restated since the release that prior_block_counts gave."""
    run = _run(spark, source_dir)
    return changes.release_diff(changes.earlier_run(run), run)


# -- checks -----------------------------------------------------------------------

def delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every expected state and release count file: arrived or missing, rows and fetch times."""
    return quality.delivery_audit(_run(spark, source_dir))


def file_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each count file's listed lines against the publisher's own total."""
    return quality.file_total_check(_run(spark, source_dir))


def row_count_check(spark: SparkSession, source_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Rows of every built level and index table, against optional expected sizes."""
    return quality.row_count_check(_run(spark, source_dir), expected)


def percentile_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range and count of every national percentile column; all must lie in 1-100."""
    return quality.percentile_range_check(_run(spark, source_dir))


def missing_index_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null, NaN and infinite values in every index column."""
    return quality.missing_index_check(_run(spark, source_dir))


def growth_bounds_check(spark: SparkSession, source_dir: str, low: float = -0.05, high: float = 0.10) -> DataFrame:
    """Counties whose latest annual growth lies outside [low, high]."""
    return quality.growth_bounds_check(_run(spark, source_dir), low, high)


def state_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's share of national housing, and whether its total fell between releases."""
    return quality.state_totals_check(_run(spark, source_dir))


def duplicate_id_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids found on more than one row where one row per id is expected."""
    return quality.duplicate_id_audit(_run(spark, source_dir))


def malformed_count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts that aren't whole numbers, as delivered (also stored as table hu_malformed_counts)."""
    run = _run(spark, source_dir)
    return run.store("hu_malformed_counts", lambda: quality.malformed_count_rows(run))


def ct_remap_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connecticut blocks missing from the 2022 remap: no rollup id, but still in state totals."""
    return quality.ct_remap_gaps(_run(spark, source_dir))


def lookup_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and lookup, how many blocks the lookup assigns and the units left unassigned."""
    return quality.lookup_coverage(_run(spark, source_dir))


def late_fetch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count files whose lines arrived in more than one fetch, with the delay of the late tail."""
    return quality.late_fetch_report(_run(spark, source_dir))


def block_parts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks delivered as several parts and how their parts changed across releases."""
    return quality.block_parts_report(_run(spark, source_dir))


def level_total_conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rollup level's totals against the national total."""
    return quality.level_total_conservation(_run(spark, source_dir))


# -- incremental and streaming maintenance --------------------------------------------

def incremental_vintage_merge(spark: SparkSession, source_dir: str, location: str | None = None,
                              initial: tuple[Vintage, ...] = VINTAGES[:-1], merged: Vintage = VINTAGES[-1]
                              ) -> DataFrame:
    """Merges a newly delivered vintage into an existing block table by upsert.

    The block table under ``location`` (default: the run's folder) starts from the
    ``initial`` vintages; the ``merged`` vintage's lines are then upserted: blocks it
    touches are recomputed, new blocks are inserted with zeros for earlier vintages,
    and untouched state slices are not rewritten. The level rollups are refreshed from
    the merged table. Running it again changes nothing.
    """
    run = _run(spark, source_dir)
    loc = location or f"{run.out_dir}/incremental"
    store = BlockStore(spark, loc, run.geographies())
    raw = run.inputs.block_counts
    store.upsert(raw, "initial", initial)
    store.upsert(raw, f"vintage_{merged.stamp}", (merged,))
    merged_blocks = store.blocks()
    refreshed = HousingRun.over_blocks(spark, run.inputs, f"{loc}/rollups", merged_blocks)
    for level in ("block_group", "tract", "county", "zcta", "cousub", "place", "ua", "state", "us", "cbsa"):
        refreshed.published(level)
    return merged_blocks.select(*INCREMENTAL_COLUMNS)


INCREMENTAL_COLUMNS = ("state_code", "block_geoid_2020", *MEASURES, "block_part_recs")


def block_ingest_stream(spark: SparkSession, source_dir: str, landing: str, location: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the block table under ``location`` current with the count files arriving
    under ``landing``, and returns it.

    Each call processes every file not yet seen and stops; progress is checkpointed
    under ``location``, so calls can be repeated as deliveries arrive (or after a
    failure) without losing or double counting lines. Lookups come from
    ``source_dir``.
    """
    store = BlockStore(spark, location, _run(spark, source_dir).geographies())
    if path_exists(spark, landing):  # before the first delivery nothing has arrived
        run_block_ingest(spark, landing, store, f"{location.rstrip('/')}/_stream_checkpoint",
                         max_files_per_trigger)
    return store.blocks().select(*STREAM_BLOCK_COLUMNS)


STREAM_BLOCK_COLUMNS = ("state_code", "block_geoid_2020", "block_geoid", *MEASURES, "block_part_recs")


def state_vintage_totals_stream(spark: SparkSession, landing: str, location: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running housing and group-quarters totals per state and vintage over the count
    files arriving under ``landing``; restartable like :func:`block_ingest_stream`."""
    totals = StateVintageTotals(spark, location)
    if path_exists(spark, landing):  # before the first delivery nothing has arrived
        run_state_vintage_totals(spark, landing, totals, f"{location.rstrip('/')}/_stream_checkpoint",
                                 max_files_per_trigger)
    return totals.current()


def late_line_alert_stream(spark: SparkSession, landing: str, location: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Count files arriving under ``landing`` that have lines fetched more than a day after
    their first; restartable like :func:`block_ingest_stream`. The number of such files in
    each batch is kept under ``location`` (see :meth:`LateLines.alerts`)."""
    store = LateLines(spark, location)
    if path_exists(spark, landing):  # before the first delivery nothing has arrived
        run_late_line_alerts(spark, landing, store, f"{location.rstrip('/')}/_stream_checkpoint",
                             max_files_per_trigger)
    return store.late_files()


def fastest_growing_counties_flagship(spark: SparkSession, source_dir: str, min_base: int = 200,
                                      k: int = 10) -> DataFrame:
    """The k counties of more than ``min_base`` units in 2020 that grew fastest since,
    with their indexes against state and nation and their national percentile."""
    top = fastest_growing_counties(spark, source_dir, min_base=min_base, k=k)
    idx = county_indexes(spark, source_dir).select("co_fips", "idx_20_25_state", "idx_20_25_us", "pctl_20_25_us")
    return top.join(idx, "co_fips", "left").orderBy("rank")

