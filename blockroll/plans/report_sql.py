"""Reference SQL (DuckDB dialect) for the reports and checks; see
:mod:`blockroll.plans.reference_sql` for the shared block and rollup definitions."""

from __future__ import annotations

from blockroll.plans import reference_sql as R
from blockroll.sources.tables import INPUT_COLUMNS
from blockroll.specs import LOOKUP_PLACE_PAIRS, STATES, VINTAGES

_TOTALS = R.TOTALS
_G = "hg_20_24, hgi_20_24, cagr_20_24, hg_24_25, hgi_25, agr_25, hg_20_25, hgi_20_25, cagr_20_25"
_STAMP = r"regexp_extract(file_name, '_([0-9]{6})\.txt$', 1)"
_STAMPS = ", ".join(f"'{v.stamp}'" for v in VINTAGES)


def _profile(sql: str, kind: str, code: str, name: str) -> str:
    return (f"SELECT '{kind}' AS kind, county, countyname, {code} AS code, {name} AS name, COUNT(*)::BIGINT AS block_count, "
            f"SUM(pop20)::BIGINT AS total_population, SUM(pop20)::BIGINT / COUNT(*) AS population_per_block "
            f"FROM ({sql}) GROUP BY ALL")


CROSSWALK_PROFILES_SQL = " UNION ALL ".join([
    _profile(R.PLACE_CROSSWALK_SQL, "place", "place", "placename"),
    _profile(R.COSUB_CROSSWALK_SQL, "cosub", "cousub20", "mcdname"),
    _profile(R.UA_CROSSWALK_SQL, "ua", "ua", "uaname"),
])

COUNTY_CBSA_BRIDGE_SQL = R.with_blocks("SELECT county, cbsa23, cbsa_name, cbsa_type FROM bridge")

COUNTY_NAMES_SQL = "SELECT county_name, MAX(county_geoid) AS county_geoid FROM county_adjacency GROUP BY county_name"

PLACE_CODES_PER_NAME_SQL = """SELECT namelsad, list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL)) AS codes,
  len(list(DISTINCT code) FILTER (WHERE code IS NOT NULL))::INTEGER AS n_codes
FROM area_names WHERE layer = 'place' GROUP BY namelsad"""

_PAIRS = ", ".join(f"('{place}', '{state}')" for place, state in LOOKUP_PLACE_PAIRS)

# The lookup job's default pairs: one listed twice and one matching nothing.
LOOKUP_PLACES_SQL = R.with_blocks(f"""SELECT state_code, place, {_TOTALS}, {_G} FROM pc_g
WHERE (place, state_code) IN (SELECT * FROM (VALUES {_PAIRS}))""")

SEARCH_PLACE_NAMES_SQL = """SELECT geoid, statefp, code, namelsad FROM area_names
WHERE layer = 'place' AND contains(lower(namelsad), lower('borough'))"""

MATCH_PLACES_SQL = R.with_blocks("""SELECT n.geoid, n.namelsad, n.stusps, f.HU_20, f.HU_25, f.hg_20_25, f.cagr_20_25
FROM area_names n JOIN pc_g f ON f.place = n.code AND f.state_code = n.statefp WHERE n.layer = 'place'""")

COUNTY_FACTS_WITH_INDEXES_SQL = (
    f"SELECT f.co_fips, f.county_name, {', '.join('f.' + c for c in _TOTALS.split(', '))}, "
    f"{', '.join('f.' + c for c in _G.split(', '))}, i.cbsa23, i.idx_20_25_cbsa, i.idx_20_25_state, i.idx_20_25_us, "
    f"i.pctl_20_25_us FROM ({R.COUNTY_ROLLUP_SQL}) f JOIN ({R.COUNTY_INDEXES_SQL}) i ON i.co_fips = f.co_fips")

MULTI_STATE_ZCTAS_SQL = R.with_blocks("""SELECT zcta_20, list_sort(list(state_code)) AS states, SUM(HU_25)::BIGINT AS HU_25
FROM zp WHERE zcta_20 IS NOT NULL GROUP BY zcta_20 HAVING COUNT(*) >= 2""")

_EXPECTED = ", ".join(f"('{c}', '{v.stamp}', '{c}_{n}_AddressBlockCountList_{v.stamp}.txt')"
                      for c, _, n in STATES for v in VINTAGES)
DELIVERY_AUDIT_SQL = f"""WITH expected(state_code, stamp, file_name) AS (VALUES {_EXPECTED}),
got AS (SELECT file_name, COUNT(*) AS n, MIN(fetched_at) AS f, MAX(fetched_at) AS l FROM block_counts GROUP BY 1)
SELECT e.state_code, e.stamp, e.file_name, COALESCE(g.n, 0)::BIGINT AS n_rows, COALESCE(g.n, 0) = 0 AS missing,
       g.f AS first_fetched_at, g.l AS last_fetched_at FROM expected e LEFT JOIN got g USING (file_name)"""

GROWTH_BOUNDS_CHECK_SQL = R.with_blocks("""SELECT co_fips, county_name, agr_25, flag FROM (
  SELECT co_fips, county_name, agr_25,
         CASE WHEN isnan(agr_25) THEN NULL WHEN agr_25 < -0.05 THEN 'low' WHEN agr_25 > 0.10 THEN 'high' END AS flag
  FROM co_g WHERE co_fips IS NOT NULL) WHERE flag IS NOT NULL""")

STATE_TOTALS_CHECK_SQL = R.with_blocks(f"""SELECT s.state_code, s.state_name, s.HU_20, s.HU_24, s.HU_25,
  {R.ieee('s.HU_20', 'u.HU_20')} AS share_20, {R.ieee('s.HU_25', 'u.HU_25')} AS share_25,
  s.HU_24 < s.HU_20 AS falls_20_24, s.HU_25 < s.HU_24 AS falls_24_25 FROM st_g s CROSS JOIN us_g u""")


def _dups(table: str, cols: tuple[str, ...], source: str, idcol: str, where: str = "TRUE") -> str:
    row = "ROW(" + ", ".join(cols) + ")"
    return (f"SELECT {source} AS source, {idcol} AS id, COUNT(*)::BIGINT AS n_rows, "
            f"COUNT(DISTINCT {row})::BIGINT AS n_distinct FROM {table} WHERE {idcol} IS NOT NULL AND {where} "
            f"GROUP BY ALL HAVING COUNT(*) >= 2")


DUPLICATE_ID_AUDIT_SQL = " UNION ALL ".join([
    _dups("block_counts", INPUT_COLUMNS["block_counts"], "file_name", "block_geoid",
          "NOT contains(block_geoid, 'TOTAL')"),
    _dups("zcta_blocks", INPUT_COLUMNS["zcta_blocks"], "'zcta_blocks'", "geoid_tabblock_20"),
    _dups("ct_block_remap", INPUT_COLUMNS["ct_block_remap"], "'ct_block_remap'", "block_fips_2020"),
    _dups("county_cbsa", INPUT_COLUMNS["county_cbsa"], "'county_cbsa'", "county"),
])

MALFORMED_COUNT_ROWS_SQL = f"""SELECT DISTINCT file_name, block_geoid, column_name, value FROM (
  SELECT file_name, block_geoid, 'total_housing_units' AS column_name, total_housing_units AS value FROM block_counts
  WHERE {_STAMP} IN ({_STAMPS}) AND (block_geoid IS NULL OR NOT contains(block_geoid, 'TOTAL'))
  UNION ALL
  SELECT file_name, block_geoid, 'total_group_quarters', total_group_quarters FROM block_counts
  WHERE {_STAMP} IN ({_STAMPS}) AND (block_geoid IS NULL OR NOT contains(block_geoid, 'TOTAL')))
WHERE value IS NOT NULL AND NOT regexp_matches(value, '^[+-]?[0-9]+$')"""

CT_REMAP_GAPS_SQL = R.with_blocks("""SELECT block_geoid_2020, HU_20, HU_24, HU_25 FROM blocks
WHERE state_code = '09' AND block_geoid IS NULL AND block_geoid_2020 IS NOT NULL""")

LOOKUP_COVERAGE_SQL = R.with_blocks(" UNION ALL ".join(
    f"SELECT state_code, '{lk}' AS lookup, COUNT(*)::BIGINT AS n_blocks, COUNT({col})::BIGINT AS n_matched, "
    f"COUNT({col}) / COUNT(*) AS share, COALESCE(SUM(HU_25) FILTER (WHERE {col} IS NULL), 0)::BIGINT AS HU_25_unmatched "
    f"FROM blocks GROUP BY state_code"
    for lk, col in (("zcta", "zcta_20"), ("place", "place"), ("cousub", "cousub"), ("ua", "ua"))))

LATE_FETCH_REPORT_SQL = """WITH f AS (SELECT file_name, MIN(fetched_at) AS first FROM block_counts GROUP BY 1)
SELECT b.file_name, COUNT(*)::BIGINT AS n_lines,
       COUNT(*) FILTER (WHERE epoch(b.fetched_at) - epoch(f.first) > 86400)::BIGINT AS n_late,
       (MAX(epoch(b.fetched_at)) - epoch(f.first)) / 3600.0 AS max_delay_hours
FROM block_counts b JOIN f USING (file_name) GROUP BY b.file_name, f.first
HAVING COUNT(*) FILTER (WHERE epoch(b.fetched_at) - epoch(f.first) > 86400) > 0"""

BLOCK_PARTS_REPORT_SQL = R.with_blocks(f"""SELECT state_code, block_geoid_2020 AS block_geoid,
  COUNT(DISTINCT raw_id)::BIGINT AS block_part_recs,
  {", ".join(f"COUNT(DISTINCT raw_id) FILTER (WHERE vintage = '{v.suffix}')::BIGINT AS parts_{v.suffix}" for v in VINTAGES)},
  COALESCE(SUM(hu) FILTER (WHERE vintage = '25'), 0)::BIGINT AS HU_25
FROM parsed WHERE block_geoid_2020 IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT raw_id) >= 2""")

COUNTY_CBSA_MEMBERS_SQL = R.with_blocks("""SELECT b.cbsa23, b.cbsa_name, b.county, n.county_name,
  COALESCE((SELECT SUM(HU_25) FROM co WHERE co.co_fips = b.county), 0)::BIGINT AS county_HU_25,
  COALESCE((SELECT MAX(HU_25) FROM cb WHERE cb.cbsa23 = b.cbsa23), 0)::BIGINT AS cbsa_HU_25
FROM bridge b LEFT JOIN cname_by_id n ON n.co_fips = b.county""")

LEVEL_TOTAL_CONSERVATION_SQL = R.with_blocks(" UNION ALL ".join(
    f"SELECT '{lv}' AS level, " + ", ".join(
        f"((SELECT SUM(HU_{s}) FROM {t}) - (SELECT HU_{s} FROM us))::BIGINT AS diff_{s}" for s in ("20", "24", "25"))
    for lv, t in (("block_group", "bg"), ("tract", "tr"), ("county", "co"), ("cousub", "cu"), ("place", "pc"),
                  ("ua", "ua"), ("state", "st"), ("cbsa", "cb"), ("zcta", "zt"))))

BLOCK_GROUP_REPORT_SQL = (
    f"SELECT n.geoid, n.namelsad, f.HU_20, f.HU_24, f.HU_25, f.hgi_20_24, f.hgi_20_25, f.agr_25, "
    f"i.idx_20_25_county, i.idx_20_25_state, i.idx_20_25_us, i.pctl_20_25_us "
    f"FROM area_names n LEFT JOIN ({R.BLOCK_GROUP_ROLLUP_SQL}) f ON f.block_group = n.geoid "
    f"LEFT JOIN ({R.BLOCK_GROUP_INDEXES_SQL}) i ON i.block_group = n.geoid "
    f"WHERE n.layer = 'block_group' AND n.statefp = '27' AND f.HU_20 IS NOT NULL")

CBSA_REPORT_SQL = (
    f"SELECT n.code, n.namelsad, f.HU_20, f.HU_25, f.hg_20_25, f.cagr_20_25, f.agr_25, i.idx_20_25_us, i.pctl_20_25_us "
    f"FROM area_names n LEFT JOIN ({R.CBSA_ROLLUP_SQL}) f ON f.cbsa23 = n.code "
    f"LEFT JOIN ({R.CBSA_INDEXES_SQL}) i ON i.cbsa23 = n.code "
    f"WHERE n.layer = 'cbsa' AND f.HU_20 IS NOT NULL ORDER BY f.HU_20 DESC, n.code ASC")


def place_report_sql(min_base: int = 100000) -> str:
    return (
        f"SELECT n.geoid, n.namelsad, n.stusps, f.HU_20, f.HU_25, f.cagr_20_25, f.agr_25, i.idx_20_25_state, "
        f"i.idx_20_25_us, i.pctl_20_25_us FROM area_names n "
        f"LEFT JOIN ({R.PLACE_ROLLUP_SQL}) f ON f.state_code = n.statefp AND f.place = n.code "
        f"LEFT JOIN ({R.PLACE_INDEXES_SQL}) i ON i.state_code = n.statefp AND i.place = n.code "
        f"WHERE n.layer = 'place' AND n.statefp <= '56' AND f.HU_20 >= {min_base} ORDER BY f.HU_20 DESC, n.geoid")


PLACE_REPORT_SQL = place_report_sql()

COUSUB_REPORT_SQL = (
    f"SELECT i.state_code, i.cousub, n.namelsad, n.namelsadco, n.stusps, i.idx_20_25_state, i.idx_20_25_us, "
    f"i.pctl_20_25_us FROM ({R.COUSUB_INDEXES_SQL}) i LEFT JOIN (SELECT * FROM area_names WHERE layer = 'cousub') n "
    f"ON n.statefp = i.state_code AND n.code = i.cousub")

COUNTY_GROWTH_POINTS_SQL = R.with_blocks("""SELECT co_fips, county_name, cagr_20_24 AS early_rate, agr_25 AS recent_rate,
  HU_24 AS size, printf('%s (%s): %d units in 2024', COALESCE(county_name, 'unnamed'), co_fips, HU_24) AS label
FROM co_g WHERE state_code = '27' AND co_fips IS NOT NULL""")

BLOCK_GROUP_GROWTH_POINTS_SQL = R.with_blocks("""SELECT block_group, cagr_20_24 AS early_rate, agr_25 AS recent_rate,
  HU_24 AS size, printf('Block group %s: %d units in 2024', block_group, HU_24) AS label
FROM bg_g WHERE state_code = '27' AND block_group IS NOT NULL AND HU_20 >= 5
  AND NOT isnan(cagr_20_24) AND cagr_20_24 > 0 AND NOT isnan(agr_25) AND agr_25 > 0""")


def fastest_growing_counties_sql(min_base: int = 10000, k: int = 10) -> str:
    return R.with_blocks(f"""SELECT (row_number() OVER (ORDER BY cagr_20_25 DESC, co_fips ASC))::INTEGER AS rank,
  co_fips, county_name, state_name, HU_20, HU_25, cagr_20_25
FROM co_g WHERE co_fips IS NOT NULL AND HU_20 > {min_base} AND NOT isnan(cagr_20_25)
ORDER BY cagr_20_25 DESC, co_fips ASC LIMIT {k}""")


FASTEST_GROWING_COUNTIES_SQL = fastest_growing_counties_sql()

STATE_MEDIAN_GROWTH_SQL = R.with_blocks("""SELECT state_name, median_cagr,
  (row_number() OVER (ORDER BY median_cagr DESC NULLS LAST, state_name ASC NULLS LAST))::INTEGER AS state_order
FROM (SELECT state_name, median(CASE WHEN isnan(cagr_20_25) THEN NULL ELSE cagr_20_25 END) AS median_cagr
      FROM co_g WHERE co_fips IS NOT NULL GROUP BY state_name)""")

ZCTA_TRAJECTORY_SQL = f"""SELECT zcta_20, idx_20_24_us, idx_25_us,
  CASE WHEN NOT isnan(idx_20_24_us) AND NOT isnan(idx_25_us) AND idx_20_24_us < 100 AND idx_25_us > 100 THEN 'up'
       WHEN NOT isnan(idx_20_24_us) AND NOT isnan(idx_25_us) AND idx_20_24_us > 100 AND idx_25_us < 100 THEN 'down'
       ELSE 'neither' END AS trajectory
FROM ({R.ZCTA_INDEXES_SQL})"""


def _index_tables() -> dict[str, str]:
    return {
        "block_group_indexes": R.BLOCK_GROUP_INDEXES_SQL, "tract_indexes": R.TRACT_INDEXES_SQL,
        "county_indexes": R.COUNTY_INDEXES_SQL, "cbsa_indexes": R.CBSA_INDEXES_SQL,
        "zcta_indexes": R.ZCTA_INDEXES_SQL, "cousub_indexes": R.COUSUB_INDEXES_SQL,
        "place_indexes": R.PLACE_INDEXES_SQL,
    }


PERCENTILE_RANGE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, MIN({c})::INTEGER AS min_value, MAX({c})::INTEGER AS max_value, "
    f"COUNT({c})::BIGINT AS n_values, COUNT(*)::BIGINT AS n_rows, "
    f"COALESCE(MIN({c}) >= 1 AND MAX({c}) <= 100, TRUE) AS ok FROM ({sql})"
    for t, sql in _index_tables().items() for c in ("pctl_20_24_us", "pctl_20_25_us", "pctl_25_us"))


def _idx_cols_of(table: str) -> list[str]:
    suffix = {"block_group_indexes": ["cbsa", "county", "state", "us"], "tract_indexes": ["cbsa", "county", "state", "us"],
              "county_indexes": ["cbsa", "state", "us"], "cbsa_indexes": ["us"], "zcta_indexes": ["st", "us"],
              "cousub_indexes": ["state", "us"], "place_indexes": ["state", "us"]}[table]
    return [f"idx_{p}_{s}" for s in suffix for p in ("20_24", "20_25", "25")]


MISSING_INDEX_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*)::BIGINT AS n_rows, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, COUNT(*) FILTER (WHERE isnan({c}))::BIGINT AS n_nan, "
    f"COUNT(*) FILTER (WHERE isinf({c}))::BIGINT AS n_infinite FROM ({sql})"
    for t, sql in _index_tables().items() for c in _idx_cols_of(t))

_COUNTED = (
    ("block", R.BLOCK_TABLE_SQL), ("block_group", R.BLOCK_GROUP_ROLLUP_SQL), ("tract", R.TRACT_ROLLUP_SQL),
    ("county", R.COUNTY_ROLLUP_SQL), ("zcta", R.ZCTA_ROLLUP_SQL), ("cousub", R.COUSUB_ROLLUP_SQL),
    ("place", R.PLACE_ROLLUP_SQL), ("ua", R.UA_ROLLUP_SQL), ("state", R.STATE_ROLLUP_SQL),
    ("us", R.NATIONAL_ROLLUP_SQL), ("cbsa", R.CBSA_ROLLUP_SQL),
    ("block_group_indexes", R.BLOCK_GROUP_INDEXES_SQL), ("tract_indexes", R.TRACT_INDEXES_SQL),
    ("county_indexes", R.COUNTY_INDEXES_SQL), ("cbsa_indexes", R.CBSA_INDEXES_SQL),
    ("zcta_indexes", R.ZCTA_INDEXES_SQL), ("cousub_indexes", R.COUSUB_INDEXES_SQL),
    ("place_indexes", R.PLACE_INDEXES_SQL),
)

# Rows of every built level and index table, with no expected sizes given.
ROW_COUNT_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS level, (SELECT COUNT(*) FROM ({sql}))::BIGINT AS n_rows, NULL::BIGINT AS expected, "
    f"NULL::BOOLEAN AS ok" for name, sql in _COUNTED)

_HU = "TRY_CAST(trunc(TRY_CAST(total_housing_units AS DOUBLE)) AS BIGINT)"
FILE_TOTAL_CHECK_SQL = f"""SELECT *, listed_hu - publisher_hu AS diff_hu FROM (
  SELECT file_name, COUNT(*) FILTER (WHERE NOT total)::BIGINT AS n_lines,
    COALESCE(SUM(hu) FILTER (WHERE NOT total), 0)::BIGINT AS listed_hu, SUM(hu) FILTER (WHERE total)::BIGINT AS publisher_hu
  FROM (SELECT DISTINCT *, COALESCE(contains(block_geoid, 'TOTAL'), FALSE) AS total, {_HU} AS hu FROM block_counts)
  GROUP BY file_name)"""

BLOCK_GROWTH_BY_CBSA_TYPE_SQL = R.with_blocks(f"""SELECT *, {R.GROWTH} FROM (
  SELECT b.state_code, br.cbsa_type, {", ".join(f"SUM({c})::BIGINT AS {c}" for c in _TOTALS.split(", ")[:-1])},
    COUNT(*)::BIGINT AS block_recs
  FROM blocks b LEFT JOIN bridge br ON br.county = substr(b.block_geoid, 1, 5) GROUP BY ALL)""")

NEW_BLOCK_GROWTH_SQL = R.with_blocks("""SELECT state_code, substr(block_geoid, 1, 5) AS co_fips,
  COUNT(*) FILTER (WHERE HU_20 = 0 AND HU_25 > 0)::BIGINT AS n_new_blocks,
  SUM(CASE WHEN HU_20 = 0 THEN HU_25 ELSE 0 END)::BIGINT AS new_block_units,
  SUM(CASE WHEN HU_20 <> 0 THEN greatest(HU_25 - HU_20, 0) ELSE 0 END)::BIGINT AS infill_units,
  SUM(CASE WHEN HU_20 <> 0 THEN greatest(HU_20 - HU_25, 0) ELSE 0 END)::BIGINT AS lost_units,
  (SUM(HU_25) - SUM(HU_20))::BIGINT AS hg_20_25
FROM blocks GROUP BY ALL""")

_COUNTIES = """counties AS (SELECT co_fips, SUM(HU_20) AS HU_20, SUM(HU_24) AS HU_24, SUM(HU_25) AS HU_25
  FROM co WHERE co_fips IS NOT NULL GROUP BY co_fips)"""
_PAIRS_OF_COUNTIES = """pairs AS (SELECT county_geoid AS a, neighbor_geoid AS b FROM county_adjacency WHERE county_geoid <> neighbor_geoid
  UNION SELECT neighbor_geoid, county_geoid FROM county_adjacency WHERE county_geoid <> neighbor_geoid)"""

COUNTY_NEIGHBOR_GROWTH_SQL = f"""WITH {R.BLOCKS_CTE}, {_COUNTIES}, {_PAIRS_OF_COUNTIES},
around AS (SELECT a, COUNT(*) AS n, SUM(HU_20) AS n20, SUM(HU_24) AS n24, SUM(HU_25) AS n25
           FROM pairs JOIN counties ON co_fips = b GROUP BY a)
SELECT co_fips, {R.ieee("HU_25", "HU_20")} AS hgi_20_25, {R.ieee("HU_25", "HU_24")} AS hgi_25,
  COALESCE(n, 0)::BIGINT AS n_neighbors, {R.ieee("n25", "n20")} AS neighbor_hgi_20_25, {R.ieee("n25", "n24")} AS neighbor_hgi_25
FROM counties LEFT JOIN around ON a = co_fips"""

# Every county starts as its own region and passes the smallest id on to its neighbours.
GROWTH_REGIONS_SQL = f"""WITH RECURSIVE {R.BLOCKS_CTE}, {_COUNTIES}, {_PAIRS_OF_COUNTIES},
fast AS MATERIALIZED (SELECT co_fips, HU_25 - HU_20 AS gain FROM counties
  WHERE HU_25 > 0 AND (HU_20 = 0 OR HU_25 / HU_20 > (SELECT hgi_20_25 FROM us_g))),
links AS MATERIALIZED (SELECT a, b FROM pairs JOIN fast f ON f.co_fips = a JOIN fast g ON g.co_fips = b),
reached AS (SELECT co_fips, co_fips AS r FROM fast UNION SELECT b, r FROM reached JOIN links ON a = co_fips),
regions AS (SELECT co_fips, MIN(r) AS region_id FROM reached GROUP BY co_fips)
SELECT co_fips, region_id, COUNT(*) OVER (PARTITION BY region_id)::BIGINT AS region_counties,
  (SUM(gain) OVER (PARTITION BY region_id))::BIGINT AS region_hg_20_25 FROM regions JOIN fast USING (co_fips)"""

_SPLIT = ", ".join(f"SUM({c} * share)::DOUBLE AS {c}" for c in _TOTALS.split(", ")[:-1])
DISTRICT_ROLLUP_SQL = f"""WITH {R.BLOCKS_CTE},
shares AS (SELECT county || replace(tract, '.', '') || block AS geoid, sduni20, COALESCE(TRY_CAST(afact2 AS DOUBLE), 0) AS share
  FROM (SELECT DISTINCT * FROM block_district_raw WHERE regexp_matches(county, '^[0-9]{{5}}$'))),
sums AS (SELECT state_code, sduni20, {_SPLIT} FROM (
  SELECT b.*, s.sduni20, CASE WHEN s.geoid IS NULL THEN 1.0::DOUBLE ELSE s.share END AS share
  FROM blocks b LEFT JOIN shares s ON s.geoid = b.block_geoid_2020) GROUP BY ALL)
SELECT *, {R.ieee("HU_24", "HU_20")} AS hgi_20_24, {R.ieee("HU_25", "HU_24")} AS hgi_25, {R.ieee("HU_25", "HU_20")} AS hgi_20_25
FROM sums"""

# Rows and housing totals of each published table.
RELEASE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT 'hu_{name}' AS table_name, COUNT(*)::BIGINT AS n_rows, "
    + ", ".join(f"{'NULL' if name.endswith('_indexes') else f'SUM({c})'}::BIGINT AS {c}" for c in ("HU_20", "HU_24", "HU_25"))
    + f" FROM ({sql})" for name, sql in _COUNTED)
