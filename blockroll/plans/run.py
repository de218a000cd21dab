"""One run of the housing job over a set of inputs.

A :class:`HousingRun` builds each shared table once and stores it: the crosswalks,
the block table (partitioned by state), every rollup level from one grouping-sets
pass over the stored block table, the county->CBSA bridge, the ZCTA assignment and
the index tables. Stored tables are written as Parquet under the run's folder and
registered by name, which also cuts the lineage: a lost executor recomputes from the
stored table, not from the raw files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockroll.operators import assignment, blocks, counts, crosswalks, history, names, overlap, rollups
from blockroll.operators.indexes import PCTL_COLUMNS, Parent, area_indexes, index_columns
from blockroll.operators.joins import broadcast_if_small
from blockroll.sources.sinks import checkpoint_root, own_database, partitions_for, write_bucketed, write_table
from blockroll.sources.tables import InputTables
from blockroll.specs import MEASURES

TOTALS = (*MEASURES, "block_recs")

# Published table name of each stored table.
TABLE_NAMES = {
    "block": "hu_block", "block_group": "hu_block_group", "tract": "hu_tract", "county": "hu_county",
    "zcta": "hu_zcta", "cousub": "hu_cousub", "place": "hu_place", "ua": "hu_ua", "state": "hu_state",
    "us": "hu_us", "cbsa": "hu_cbsa",
    "block_group_indexes": "hu_block_group_indexes", "tract_indexes": "hu_tract_indexes",
    "county_indexes": "hu_county_indexes", "cbsa_indexes": "hu_cbsa_indexes",
    "zcta_indexes": "hu_zcta_indexes", "cousub_indexes": "hu_cousub_indexes",
    "place_indexes": "hu_place_indexes",
}

INDEX_LEVELS = ("block_group", "tract", "county", "cbsa", "zcta", "cousub", "place")

# The state of the inputs and the run over them, by session, source and output.
_RUNS: dict[tuple, tuple[tuple, "HousingRun"]] = {}


class HousingRun:
    """Shared, stored tables of one run; every query of the library reads from here."""

    def __init__(self, spark: SparkSession, inputs: InputTables, out_dir: str, database: str | None = None):
        """``database`` is the catalog database of the run's tables, made if absent. By default
        each output folder has one of its own, so runs never replace each other's tables."""
        self.spark = spark
        self.inputs = inputs
        self.out_dir = out_dir.rstrip("/")
        self.database = own_database(spark, self.out_dir, database)
        self._stored: dict[str, DataFrame] = {}
        self._parents: dict[str, DataFrame] = {}
        self._others: dict[str, HousingRun] = {}
        self._parts: int | None = None

    @classmethod
    def over_blocks(cls, spark: SparkSession, inputs: InputTables, out_dir: str, blocks_: DataFrame) -> "HousingRun":
        """A run whose block table is ``blocks_`` (maintained elsewhere, for example
        by upserts); its rollups and indexes are built from that table."""
        run = cls(spark, inputs, out_dir)
        run._stored["block"] = blocks_
        return run

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, out_dir: str | None = None) -> "HousingRun":
        """The run over a folder of input tables; one per session, source and output.

        Once an input file has changed, a new run begins, which overwrites the tables of
        the one before.
        """
        if out_dir is None:
            tag = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
            out_dir = f"{checkpoint_root(spark).rstrip('/')}/housing-{tag}"
        key = (spark.sparkContext.applicationId, source_dir, out_dir)
        inputs = InputTables(spark, source_dir)
        state = inputs.state()
        if key not in _RUNS or _RUNS[key][0] != state:
            _RUNS[key] = (state, cls(spark, inputs, out_dir))
        return _RUNS[key][1]

    def with_counts(self, block_counts: DataFrame, name: str) -> "HousingRun":
        """A run over other count lines, stored under ``name`` in this run's folder. It shares
        this run's lookups."""
        if name not in self._others:
            other = HousingRun(self.spark, self.inputs.with_table("block_counts", block_counts), f"{self.out_dir}/{name}")
            other._stored = ({f"block_{kind}": self._stored[f"block_{kind}"] for kind in crosswalks.KINDS if f"block_{kind}" in self._stored}
                             | {"county_to_cbsa": self.cbsa_bridge(), "block_geographies": self.geographies()})
            other._parts = self.parts()
            self._others[name] = other
        return self._others[name]

    # -- storage -------------------------------------------------------------------
    def store(self, name: str, build: Callable[[], DataFrame], partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Builds, writes and registers a table once per run; later calls read it."""
        if name not in self._stored:
            table = TABLE_NAMES.get(name, name)
            self._stored[name] = write_table(build(), f"`{self.database}`.{table}", f"{self.out_dir}/{table}",
                                             partition_by)
        return self._stored[name]

    # -- inputs and bridges -------------------------------------------------------
    def states(self) -> DataFrame:
        return names.state_dimension(self.spark)

    def crosswalk(self, kind: str) -> DataFrame:
        return self.store(f"block_{kind}", lambda: self.crosswalk_plan(kind))

    def crosswalk_plan(self, kind: str) -> DataFrame:
        """A crosswalk that isn't stored unless it has been. Who reads it once, for a few of its columns,
        then doesn't wait for the others to be parsed and written."""
        name = f"block_{kind}"
        if name in self._stored:
            return self._stored[name]
        return crosswalks.build_crosswalk(self.inputs.table(f"{name}_raw"), crosswalks.KINDS[kind])

    def county_names(self) -> DataFrame:
        return names.county_names(self.inputs.county_adjacency)

    def cbsa_bridge(self) -> DataFrame:
        return self.store("county_to_cbsa", lambda: names.county_cbsa_bridge(self.inputs.county_cbsa))

    def parts(self) -> int:
        """Buckets of the tables that are stored by block id."""
        if self._parts is None:
            self._parts = partitions_for(self.spark, self.inputs.block_counts.count())
        return self._parts

    def store_in_buckets(self, name: str, build: Callable[[], DataFrame], key: str = blocks.BLOCK_ID) -> DataFrame:
        """Like :meth:`store`, in buckets by ``key``, which holds block ids."""
        if name not in self._stored:
            self._stored[name] = write_bucketed(build(), f"`{self.database}`.{name}", f"{self.out_dir}/{name}",
                                                key, self.parts())
        return self._stored[name]

    def geographies(self) -> DataFrame:
        """The geographic lookups of the block table, one row per block id."""
        def build():
            i = self.inputs
            return blocks.geographies(i.zcta_blocks, *[self.crosswalk_plan(kind) for kind in ("place", "cosub", "ua")],
                                      i.ct_block_remap, self.parts())
        return self.store_in_buckets("block_geographies", build)

    # -- block table and rollups --------------------------------------------------
    def block_table(self) -> DataFrame:
        """The block table. Its build also stores what is wrong with the count lines: tables
        hu_block_repeated_ids and hu_block_quarantine."""
        def build():
            self.repeated_ids()
            self.quarantine()
            return blocks.blocks_of_lines(self.identified_lines(), self.lines_without_id(), self.geographies())
        return self.store("block", build, partition_by=("state_code",))

    def count_lines(self) -> DataFrame:
        """The count lines of the releases, parsed once for all tables that come from them."""
        return self.store_in_buckets("hu_count_lines", lambda: counts.distinct_lines(self.inputs.block_counts, self.parts()),
                                     counts.LINE_KEY)

    def identified_lines(self) -> DataFrame:
        return counts.identified(self.count_lines())

    def lines_without_id(self) -> DataFrame:
        return counts.unidentified(self.count_lines())

    def repeated_ids(self) -> DataFrame:
        """Raw ids with more than one line in a count file."""
        return self.store("hu_block_repeated_ids", lambda: counts.repeated_ids(self.identified_lines()))

    def history(self) -> DataFrame:
        """Every block's counts with the time in which they held."""
        return self.store("hu_block_history", lambda: history.block_history(self.identified_lines(), self.lines_without_id()), ("state_code",))

    def release_sketches(self) -> DataFrame:
        """A small sketch of the blocks that each release lists in each state."""
        return self.store("hu_release_sketches", lambda: overlap.release_sketches(self.identified_lines().unionByName(self.lines_without_id())))

    def quarantine(self) -> DataFrame:
        """Count lines with a count that isn't a number."""
        return self.store("hu_block_quarantine", lambda: counts.unparsed_lines(self.count_lines()))

    def levels(self) -> DataFrame:
        """All rollup levels from one pass over the stored block table."""
        def build():
            keyed = rollups.with_level_keys(self.block_table(), self.small_bridge())
            return rollups.rollup_levels(keyed)
        return self.store("hu_levels", build, partition_by=("level",))

    def rollup(self, level: str) -> DataFrame:
        """A level's published table (stored once per run)."""
        return self.published(level)

    def level_plan(self, level: str) -> DataFrame:
        """A level's table with growth, computed from the stored rollup levels."""
        lv = self.levels()
        if level == "county":
            base = rollups.level_table(lv, "county")
            return rollups.name_counties(base, self.county_names(), self.states())
        if level == "state":
            return rollups.name_states(rollups.level_table(lv, "state"), self.states())
        if level == "zcta":
            return rollups.merge_across_states(rollups.level_table(lv, "zcta_part", growth=False), "zcta_20")
        if level == "zcta_part":
            return rollups.level_table(lv, "zcta_part", growth=False)
        return rollups.level_table(lv, level)

    def urban_area_totals(self) -> DataFrame:
        return rollups.merge_across_states(self.level_plan("ua").select("state_code", "ua", *TOTALS), "ua")

    # -- ZCTA assignment ------------------------------------------------------------
    def zcta_to_county(self, ties: str = "drop") -> DataFrame:
        overlap = self.inputs.zcta_county_overlap
        return self.store(f"zcta_to_county_{ties}", lambda: assignment.best_county(overlap, ties))

    def zcta_to_state(self) -> DataFrame:
        return self.store("zcta_to_state", lambda: assignment.zcta_states(self.zcta_to_county(), self.states()))

    # -- indexes ------------------------------------------------------------------
    def indexes(self, level: str) -> DataFrame:
        if level not in INDEX_LEVELS:
            raise KeyError(level)
        return self.store(f"{level}_indexes", lambda: self._build_indexes(level))

    def parent(self, level: str) -> DataFrame:
        """A parent level (county, state, cbsa, us) as a stored table, marked for
        broadcast once its size is checked (parents are bounded by US geography)."""
        if level not in self._parents:
            self._parents[level] = broadcast_if_small(self.published(level))
        return self._parents[level]

    def _build_indexes(self, level: str) -> DataFrame:
        p = {lv: self.parent(lv) for lv in ("cbsa", "county", "state", "us")}
        pct = PCTL_COLUMNS
        if level in ("block_group", "tract"):
            child = self.rollup(level)
            bridge = self.small_bridge().select(F.col("county").alias("county_fips"), "cbsa23")
            child = (child.withColumn("county_fips", F.substring(level, 1, 5))
                     .withColumn("state_fips", F.substring(level, 1, 2))
                     .join(bridge, "county_fips", "left"))
            parents = [
                Parent("cbsa", p["cbsa"], F.col("cbsa23"), "cbsa23", null_safe=True),
                Parent("county", p["county"], F.col("county_fips"), "co_fips"),
                Parent("state", p["state"], F.col("state_fips"), "state_code"),
                Parent("us", p["us"]),
            ]
            out = [level, "cbsa23", *index_columns("cbsa"), "county_fips", *index_columns("county"),
                   "state_fips", *index_columns("state"), *index_columns("us"), *pct]
            return area_indexes(child, parents, [level], out, cbsa_column="cbsa23")
        if level == "county":
            bridge = self.small_bridge().select(F.col("county").alias("co_fips"), "cbsa23")
            child = (self.rollup("county").withColumn("state_fips", F.substring("co_fips", 1, 2))
                     .join(bridge, "co_fips", "left"))
            parents = [
                Parent("cbsa", p["cbsa"], F.col("cbsa23"), "cbsa23", null_safe=True),
                Parent("state", p["state"], F.col("state_fips"), "state_code"),
                Parent("us", p["us"]),
            ]
            out = ["co_fips", "cbsa23", *index_columns("cbsa"), "state_fips", *index_columns("state"),
                   *index_columns("us"), *pct]
            return area_indexes(child, parents, ["co_fips"], out, cbsa_column="cbsa23")
        if level == "cbsa":
            out = ["cbsa23", *index_columns("us"), *pct]
            return area_indexes(self.rollup("cbsa"), [Parent("us", p["us"])], ["cbsa23"], out,
                                drop_null_keys_first=True)
        if level == "zcta":
            z2s = self.zcta_to_state().select(F.col("geoid_zcta5_20").alias("zcta_20"), "state_fips")
            child = self.rollup("zcta").join(z2s, "zcta_20", "left")
            parents = [Parent("st", p["state"], F.col("state_fips"), "state_code"), Parent("us", p["us"])]
            out = ["zcta_20", *index_columns("st"), *index_columns("us"), *pct]
            return area_indexes(child, parents, ["zcta_20"], out)
        key = level  # cousub or place: compared with their own state
        parents = [Parent("state", p["state"], F.col("state_code"), "state_code"), Parent("us", p["us"])]
        out = [key, "state_code", *index_columns("state"), *index_columns("us"), *pct]
        return area_indexes(self.rollup(key), parents, [key], out)

    # -- publishing ---------------------------------------------------------------
    def publish_all(self) -> dict[str, DataFrame]:
        """Writes every published table of the run and returns them by level name."""
        out = {"block": self.block_table()}
        for level in ("block_group", "tract", "county", "zcta", "cousub", "place", "ua", "state", "us", "cbsa"):
            out[level] = self.published(level)
        for level in INDEX_LEVELS:
            out[f"{level}_indexes"] = self.indexes(level)
        return out

    def published(self, level: str) -> DataFrame:
        """A level's table, written once as its published table."""
        return self.store(level, lambda: self.level_plan(level))

    def small_bridge(self) -> DataFrame:
        """The county->CBSA bridge marked for broadcast after a size check."""
        if "bridge" not in self._parents:
            self._parents["bridge"] = broadcast_if_small(self.cbsa_bridge())
        return self._parents["bridge"]

