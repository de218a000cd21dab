"""Reference SQL (DuckDB dialect) for what changed over time, stated by whole comparisons."""

from __future__ import annotations

from blockroll.plans import reference_sql as R
from blockroll.plans.report_sql import DISTRICT_ROLLUP_SQL

_COUNTS = ("HU_20", "gq_20", "HU_24", "gq_24")
# Each level's table with its state and area columns.
_LEVELS = (
    ("block", R.BLOCK_TABLE_SQL, "state_code", "block_geoid_2020"), ("block_group", R.BLOCK_GROUP_ROLLUP_SQL, "state_code", "block_group"),
    ("tract", R.TRACT_ROLLUP_SQL, "state_code", "tract"), ("county", R.COUNTY_ROLLUP_SQL, "state_code", "co_fips"),
    ("zcta", R.ZCTA_ROLLUP_SQL, "NULL", "zcta_20"), ("cousub", R.COUSUB_ROLLUP_SQL, "state_code", "cousub"),
    ("place", R.PLACE_ROLLUP_SQL, "state_code", "place"), ("ua", R.UA_ROLLUP_SQL, "state_code", "ua"),
    ("state", R.STATE_ROLLUP_SQL, "state_code", "state_code"), ("us", R.NATIONAL_ROLLUP_SQL, "NULL", "NULL"),
    ("cbsa", R.CBSA_ROLLUP_SQL, "NULL", "cbsa23"),
)
_NEW = " UNION ALL ".join(f"SELECT '{lv}' AS level, {state}::VARCHAR AS state_code, {area}::VARCHAR AS area_id, {', '.join(_COUNTS)} FROM ({sql})"
                          for lv, sql, state, area in _LEVELS)
_OLD = _NEW.replace("FROM block_counts", "FROM prior_block_counts")
RELEASE_DIFF_SQL = f"""WITH o AS MATERIALIZED ({_OLD}), n AS MATERIALIZED ({_NEW})
SELECT COALESCE(o.level, n.level) AS level, COALESCE(o.state_code, n.state_code) AS state_code, COALESCE(o.area_id, n.area_id) AS area_id,
  CASE WHEN o.level IS NULL THEN 'added' WHEN n.level IS NULL THEN 'dropped' ELSE 'restated' END AS change,
  {", ".join(f"o.{c} AS old_{c}, n.{c} AS new_{c}" for c in _COUNTS)}
FROM o FULL JOIN n ON o.level = n.level AND COALESCE(o.state_code, '-') = COALESCE(n.state_code, '-') AND COALESCE(o.area_id, '-') = COALESCE(n.area_id, '-')
WHERE o.level IS NULL OR n.level IS NULL OR {" OR ".join(f"o.{c} <> n.{c}" for c in _COUNTS)}"""

_MEASURES = ("HU_20", "gq_20", "HU_24", "gq_24", "HU_25", "gq_25")
_PARSED = R.BLOCKS_CTE.split("collapsed AS (")[0].rstrip().rstrip(",").replace("AS gq, file_name", "AS gq, fetched_at")
_SUM = ", ".join(f"COALESCE(SUM(p.{m[:2].lower()}) FILTER (WHERE p.vintage = '{m[-2:]}'), 0)::BIGINT AS {m}" for m in _MEASURES)
_STATE = ", ".join((*_MEASURES, "block_part_recs"))
# The whole state of each block at each of its fetches; equal neighbours are one span.
BLOCK_HISTORY_SQL = f"""WITH {_PARSED},
times AS (SELECT DISTINCT state_code, block_geoid_2020, fetched_at AS t FROM parsed),
states AS (SELECT s.state_code, s.block_geoid_2020, t, {_SUM},
    (COUNT(DISTINCT p.raw_id) + MAX(CASE WHEN p.raw_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS block_part_recs
  FROM times s JOIN parsed p ON p.state_code = s.state_code AND COALESCE(p.block_geoid_2020, '') = COALESCE(s.block_geoid_2020, '') AND p.fetched_at <= t
  GROUP BY ALL),
changed AS (SELECT * FROM (SELECT *, lag(({_STATE})) OVER w AS before FROM states WINDOW w AS (PARTITION BY state_code, block_geoid_2020 ORDER BY t))
  WHERE before IS NULL OR before <> ({_STATE}))
SELECT state_code, block_geoid_2020, t AS valid_from, lead(t) OVER (PARTITION BY state_code, block_geoid_2020 ORDER BY t) AS valid_to, {_STATE} FROM changed"""

DISTRICT_GROWTH_REPORT_SQL = f"""WITH blocks AS ({R.BLOCK_TABLE_SQL}),
names AS (SELECT state_code, sduni20, MIN(sduniname) AS sduniname FROM block_district_raw
  JOIN blocks ON county || replace(tract, '.', '') || block = block_geoid_2020
  WHERE regexp_matches(county, '^[0-9]{{5}}$') AND sduniname IS NOT NULL GROUP BY ALL),
rounded AS (SELECT state_code, sduni20, {", ".join(f"round({c}, 6) AS {c}" for c in ("HU_20", "HU_24", "HU_25"))} FROM ({DISTRICT_ROLLUP_SQL}))
SELECT state_code, sduni20, sduniname, HU_20, HU_24, HU_25, round(HU_25 - HU_20, 6) AS hg_20_25, round(HU_25 - HU_24, 6) AS hg_24_25,
  pow({R.ieee("HU_25", "HU_20")}, 1 / 5.33) - 1 AS cagr_20_25, {R.ieee("HU_25", "HU_24")} - 1 AS agr_25
FROM rounded JOIN names USING (state_code, sduni20) ORDER BY hg_20_25 DESC, state_code, sduni20"""

# What rounding down leaves of a state's total goes to the largest fractions.
_EXACT = ", ".join(f"round({c}, 6)::DECIMAL(24, 6) AS {c}" for c in _MEASURES)
_WHOLE = ", ".join(
    f"(floor({c}) + CASE WHEN row_number() OVER (PARTITION BY state_code ORDER BY {c} - floor({c}) DESC, sduni20 NULLS FIRST)"
    f" <= round(SUM({c} - floor({c})) OVER (PARTITION BY state_code)) THEN 1 ELSE 0 END)::BIGINT AS {c}" for c in _MEASURES)
DISTRICT_WHOLE_UNITS_SQL = f"SELECT state_code, sduni20, {_WHOLE} FROM (SELECT state_code, sduni20, {_EXACT} FROM ({DISTRICT_ROLLUP_SQL}))"

VINTAGE_OVERLAP_SQL = f"""WITH {_PARSED},
listed AS (SELECT DISTINCT s AS state_code, vintage, block_geoid_2020 AS id
  FROM (SELECT *, unnest([state_code, NULL]) AS s FROM parsed) WHERE block_geoid_2020 IS NOT NULL),
pairs AS (SELECT b.state_code, a.vintage AS from_vintage, b.vintage AS to_vintage
  FROM (SELECT DISTINCT state_code, vintage FROM listed) a JOIN (SELECT DISTINCT state_code, vintage FROM listed) b
    ON a.state_code IS NOT DISTINCT FROM b.state_code AND a.vintage < b.vintage),
found AS (SELECT p.*, l.id, bool_or(l.vintage = from_vintage) AS was, bool_or(l.vintage = to_vintage) AS is_now
  FROM pairs p JOIN listed l ON l.state_code IS NOT DISTINCT FROM p.state_code AND l.vintage IN (from_vintage, to_vintage) GROUP BY ALL)
SELECT state_code, from_vintage, to_vintage, COUNT(*) FILTER (WHERE was AND is_now)::BIGINT AS kept,
  COUNT(*) FILTER (WHERE NOT was)::BIGINT AS new, COUNT(*) FILTER (WHERE NOT is_now)::BIGINT AS gone
FROM found GROUP BY ALL"""
