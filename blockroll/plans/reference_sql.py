"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is one query over the input tables registered as views under their
names. They restate the rules of the jobs in plain SQL, one GROUP BY per level, so
tests can compare the distributed plans against an independent formulation.
"""

from __future__ import annotations

from blockroll.specs import NO_CBSA_LABEL, PERIODS, STATES, VINTAGES

_MEASURES = ", ".join(f"{v.hu}, {v.gq}" for v in VINTAGES)
_SUMS = ", ".join(f"COALESCE(SUM({c}), 0)::BIGINT AS {c}" for v in VINTAGES for c in (v.hu, v.gq))
_STAMPS = ", ".join(f"'{v.stamp}'" for v in VINTAGES)
_STAMP = r"regexp_extract(file_name, '_([0-9]{6})\.txt$', 1)"
_VINTAGE_CASE = "CASE " + " ".join(f"WHEN {_STAMP} = '{v.stamp}' THEN '{v.suffix}'" for v in VINTAGES) + " END"
_STATES_VALUES = ", ".join(f"('{c}', '{a}', '{n}')" for c, a, n in STATES)


def ieee(a: str, b: str) -> str:
    """a / b as doubles with IEEE results for a zero divisor (DuckDB orders NaN above
    every number, so NaN is tested first)."""
    return (f"(CASE WHEN ({b}) = 0 THEN (CASE WHEN isnan(({a})::DOUBLE) THEN ({a})::DOUBLE "
            f"WHEN ({a}) > 0 THEN 'Infinity'::DOUBLE WHEN ({a}) < 0 THEN '-Infinity'::DOUBLE "
            f"WHEN ({a}) = 0 THEN 'NaN'::DOUBLE END) ELSE ({a})::DOUBLE / ({b}) END)")


def growth_select() -> str:
    parts = []
    for p in PERIODS:
        s, e = f"HU_{p.start}", f"HU_{p.end}"
        ratio = ieee(e, s)
        parts.append(f"({e} - {s})::BIGINT AS {p.change}")
        parts.append(f"{ratio} AS {p.ratio}")
        rate = f"{ratio} - 1" if p.years is None else f"pow({ratio}, 1.0 / {p.years}) - 1"
        parts.append(f"{rate} AS {p.rate}")
    return ", ".join(parts)


GROWTH = growth_select()
TOTALS = f"{_MEASURES}, block_recs"

STATE_DIMENSION_CTE = f"states(state_code, state_code_alpha, state_name) AS (VALUES {_STATES_VALUES})"


def _one_per(table_sql: str, key: str, cols: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    return (f"SELECT {key}, {', '.join(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) "
            f"AS rn FROM ({table_sql}) WHERE {key} IS NOT NULL) WHERE rn = 1")


def _xw_rows(raw: str) -> str:
    return f"SELECT DISTINCT * FROM {raw} WHERE regexp_matches(county, '^[0-9]{{5}}$')"


def crosswalk_sql(raw: str, tag: str, code: str, name: str) -> str:
    return (f"SELECT NULLIF(regexp_extract(file_name, 'block-{tag}-(.*)\\.csv$', 1), '') AS state_tag, "
            f"county || replace(tract, '.', '') || block AS geoid, county, tract, block, {code}, {name}, countyname, "
            f"TRY_CAST(trunc(TRY_CAST(pop20 AS DOUBLE)) AS INTEGER) AS pop20, "
            f"TRY_CAST(intptlat AS DOUBLE) AS intptlat, TRY_CAST(intptlon AS DOUBLE) AS intptlon, "
            f"TRY_CAST(afact AS DOUBLE) AS afact, TRY_CAST(afact2 AS DOUBLE) AS afact2 FROM ({_xw_rows(raw)})")


PLACE_CROSSWALK_SQL = crosswalk_sql("block_place_raw", "place", "place", "placename")
COSUB_CROSSWALK_SQL = crosswalk_sql("block_cosub_raw", "cosub", "cousub20", "mcdname")
UA_CROSSWALK_SQL = crosswalk_sql("block_ua_raw", "ua", "ua", "uaname")

_LINES = (f"SELECT DISTINCT file_name, block_geoid, total_housing_units, total_group_quarters, fetched_at "
          f"FROM block_counts WHERE {_STAMP} IN ({_STAMPS}) "
          f"AND (block_geoid IS NULL OR NOT contains(block_geoid, 'TOTAL'))")

BLOCKS_CTE = f"""
lines AS ({_LINES}),
parsed AS (
  SELECT substr(file_name, 1, 2) AS state_code, {_VINTAGE_CASE} AS vintage, block_geoid AS raw_id,
         substr(block_geoid, 1, 15) AS block_geoid_2020,
         TRY_CAST(trunc(TRY_CAST(total_housing_units AS DOUBLE)) AS BIGINT) AS hu,
         TRY_CAST(trunc(TRY_CAST(total_group_quarters AS DOUBLE)) AS BIGINT) AS gq, file_name
  FROM lines),
collapsed AS (
  SELECT state_code, block_geoid_2020,
    {", ".join(f"COALESCE(SUM(hu) FILTER (WHERE vintage = '{v.suffix}'), 0)::BIGINT AS {v.hu}, "
               f"COALESCE(SUM(gq) FILTER (WHERE vintage = '{v.suffix}'), 0)::BIGINT AS {v.gq}" for v in VINTAGES)},
    (COUNT(DISTINCT raw_id) + MAX(CASE WHEN raw_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS block_part_recs
  FROM parsed GROUP BY state_code, block_geoid_2020),
zc AS ({_one_per("SELECT geoid_tabblock_20 AS geoid, geoid_zcta5_20 AS zcta_20 FROM zcta_blocks", "geoid", ["zcta_20"])}),
pl AS ({_one_per("SELECT county || replace(tract, '.', '') || block AS geoid, place, placename FROM (" + _xw_rows("block_place_raw") + ")", "geoid", ["place", "placename"])}),
cs AS ({_one_per("SELECT county || replace(tract, '.', '') || block AS geoid, cousub20 AS cousub, mcdname FROM (" + _xw_rows("block_cosub_raw") + ")", "geoid", ["cousub", "mcdname"])}),
ur AS ({_one_per("SELECT county || replace(tract, '.', '') || block AS geoid, ua, uaname FROM (" + _xw_rows("block_ua_raw") + ")", "geoid", ["ua", "uaname"])}),
rm AS ({_one_per("SELECT block_fips_2020 AS geoid, block_fips_2022 FROM ct_block_remap", "geoid", ["block_fips_2022"])}),
blocks AS (
  SELECT c.state_code, c.block_geoid_2020,
         CASE WHEN c.state_code = '09' THEN rm.block_fips_2022 ELSE c.block_geoid_2020 END AS block_geoid,
         {", ".join(f"c.{v.hu}, c.{v.gq}" for v in VINTAGES)}, c.block_part_recs,
         zc.zcta_20, pl.place, pl.placename, cs.cousub, cs.mcdname, ur.ua, ur.uaname
  FROM collapsed c LEFT JOIN zc ON zc.geoid = c.block_geoid_2020 LEFT JOIN pl ON pl.geoid = c.block_geoid_2020
  LEFT JOIN cs ON cs.geoid = c.block_geoid_2020 LEFT JOIN ur ON ur.geoid = c.block_geoid_2020
  LEFT JOIN rm ON rm.geoid = c.block_geoid_2020),
{STATE_DIMENSION_CTE},
bridge AS ({_one_per(
    "SELECT county, cbsa23, array_to_string(list_transform(range(0, octet_length(cbsaname23)), "
    "lambda i: chr(('0x' || substr(hex(cbsaname23), i * 2 + 1, 2))::INTEGER)), '') AS cbsa_name, cbsa_type "
    "FROM (SELECT DISTINCT * FROM county_cbsa)", "county", ["cbsa23", "cbsa_name", "cbsa_type"])}),
cnames AS (SELECT county_name, MAX(county_geoid) AS county_geoid FROM county_adjacency GROUP BY county_name),
cname_by_id AS (SELECT county_geoid AS co_fips, MIN(county_name) AS county_name FROM cnames GROUP BY county_geoid),
bg AS (SELECT state_code, substr(block_geoid, 1, 12) AS block_group, {_SUMS}, COUNT(*)::BIGINT AS block_recs
       FROM blocks GROUP BY ALL),
tr AS (SELECT state_code, substr(block_geoid, 1, 11) AS tract, {_SUMS}, COUNT(*)::BIGINT AS block_recs
       FROM blocks GROUP BY ALL),
co0 AS (SELECT state_code, substr(block_geoid, 1, 5) AS co_fips, {_SUMS}, COUNT(*)::BIGINT AS block_recs
        FROM blocks GROUP BY ALL),
co AS (SELECT co0.state_code, co0.co_fips, n.county_name, s.state_name, {", ".join("co0." + c for c in TOTALS.split(", "))}
       FROM co0 LEFT JOIN cname_by_id n ON n.co_fips = co0.co_fips LEFT JOIN states s ON s.state_code = co0.state_code),
zp AS (SELECT state_code, zcta_20, {_SUMS}, COUNT(*)::BIGINT AS block_recs FROM blocks GROUP BY ALL),
zt AS (SELECT zcta_20, COUNT(*)::BIGINT AS n_states, {", ".join(f"SUM({c})::BIGINT AS {c}" for c in TOTALS.split(", "))}
       FROM zp WHERE zcta_20 IS NOT NULL GROUP BY zcta_20),
cu AS (SELECT state_code, cousub, {_SUMS}, COUNT(*)::BIGINT AS block_recs FROM blocks GROUP BY ALL),
pc AS (SELECT state_code, place, {_SUMS}, COUNT(*)::BIGINT AS block_recs FROM blocks GROUP BY ALL),
ua AS (SELECT state_code, ua, {_SUMS}, COUNT(*)::BIGINT AS block_recs FROM blocks GROUP BY ALL),
st AS (SELECT b.state_code, s.state_name, {_SUMS}, COUNT(*)::BIGINT AS block_recs
       FROM blocks b LEFT JOIN states s ON s.state_code = b.state_code GROUP BY ALL),
us AS (SELECT {_SUMS}, COUNT(*)::BIGINT AS block_recs FROM blocks),
cb AS (SELECT br.cbsa23, {_SUMS}, COUNT(*)::BIGINT AS block_recs
       FROM blocks b LEFT JOIN bridge br ON br.county = substr(b.block_geoid, 1, 5) GROUP BY ALL),
bg_g AS (SELECT *, {GROWTH} FROM bg), tr_g AS (SELECT *, {GROWTH} FROM tr), co_g AS (SELECT *, {GROWTH} FROM co),
zt_g AS (SELECT *, {GROWTH} FROM zt), cu_g AS (SELECT *, {GROWTH} FROM cu), pc_g AS (SELECT *, {GROWTH} FROM pc),
ua_g AS (SELECT *, {GROWTH} FROM ua), st_g AS (SELECT *, {GROWTH} FROM st), us_g AS (SELECT *, {GROWTH} FROM us),
cb_g AS (SELECT *, {GROWTH} FROM cb)
"""


def with_blocks(body: str) -> str:
    return f"WITH {BLOCKS_CTE} {body}"


_G = "hg_20_24, hgi_20_24, cagr_20_24, hg_24_25, hgi_25, agr_25, hg_20_25, hgi_20_25, cagr_20_25"

BLOCK_TABLE_SQL = with_blocks("SELECT * FROM blocks")
BLOCK_GROWTH_SQL = with_blocks(f"SELECT state_code, block_geoid_2020, {_MEASURES}, {GROWTH} FROM blocks")
BLOCK_GROUP_ROLLUP_SQL = with_blocks(f"SELECT state_code, block_group, {TOTALS}, {_G} FROM bg_g")
TRACT_ROLLUP_SQL = with_blocks(f"SELECT state_code, tract, {TOTALS}, {_G} FROM tr_g")
COUNTY_ROLLUP_SQL = with_blocks(f"SELECT state_code, co_fips, county_name, state_name, {TOTALS}, {_G} FROM co_g")
ZCTA_ROLLUP_SQL = with_blocks(f"SELECT zcta_20, n_states, {TOTALS}, {_G} FROM zt_g")
COUSUB_ROLLUP_SQL = with_blocks(f"SELECT state_code, cousub, {TOTALS}, {_G} FROM cu_g")
PLACE_ROLLUP_SQL = with_blocks(f"SELECT state_code, place, {TOTALS}, {_G} FROM pc_g")
UA_ROLLUP_SQL = with_blocks(f"SELECT state_code, ua, {TOTALS}, {_G} FROM ua_g")
STATE_ROLLUP_SQL = with_blocks(f"SELECT state_code, state_name, {TOTALS}, {_G} FROM st_g")
NATIONAL_ROLLUP_SQL = with_blocks(f"SELECT {TOTALS}, {_G} FROM us_g")
CBSA_ROLLUP_SQL = with_blocks(f"SELECT cbsa23, {TOTALS}, {_G} FROM cb_g")
ZCTA_STATE_PARTS_SQL = with_blocks(f"SELECT state_code, zcta_20, {TOTALS} FROM zp")
URBAN_AREA_TOTALS_SQL = with_blocks(
    f"SELECT *, {GROWTH} FROM (SELECT ua, COUNT(*)::BIGINT AS n_states, "
    + ", ".join(f"SUM({c})::BIGINT AS {c}" for c in TOTALS.split(", "))
    + " FROM ua WHERE ua IS NOT NULL GROUP BY ua)")

# -- indexes -------------------------------------------------------------------------

_METRICS = (("20_24", "hgi_20_24", False), ("20_25", "hgi_20_25", False), ("25", "agr_25", True))


def _idx(child: str, parent: str, suffix: str) -> str:
    out = []
    for period, m, rate in _METRICS:
        if rate:
            out.append(f"{ieee(f'{child}.{m}', f'{parent}.{m}')} * 100 AS idx_{period}_{suffix}")
        else:
            out.append(f"{ieee(f'{child}.{m} - 1', f'{parent}.{m} - 1')} * 100 AS idx_{period}_{suffix}")
    return ", ".join(out)


def _pctl(m: str, name: str) -> str:
    missing = f"({m} IS NULL OR isnan({m}))"
    return (f"CASE WHEN {missing} THEN NULL ELSE CAST(ceil(rank() OVER (PARTITION BY {missing} ORDER BY {m}) "
            f"::DOUBLE / COUNT(*) OVER () * 100) AS INTEGER) END AS {name}")


_PCTLS = ", ".join(_pctl(f"c.{m}", f"pctl_{p}_us") for p, m, _ in _METRICS)


def _idx_cols(suffix: str) -> str:
    return ", ".join(f"idx_{p}_{suffix}" for p, _, _ in _METRICS)


def _small_area_indexes(level: str, child: str) -> str:
    key = level
    return with_blocks(f"""
SELECT {key}, COALESCE(cbsa23, '{NO_CBSA_LABEL}') AS cbsa23, {_idx_cols('cbsa')}, county_fips, {_idx_cols('county')},
       state_fips, {_idx_cols('state')}, {_idx_cols('us')}, pctl_20_24_us, pctl_20_25_us, pctl_25_us FROM (
  SELECT c.{key}, br.cbsa23, {_idx('c', 'pcb', 'cbsa')}, substr(c.{key}, 1, 5) AS county_fips, {_idx('c', 'pco', 'county')},
         substr(c.{key}, 1, 2) AS state_fips, {_idx('c', 'pst', 'state')}, {_idx('c', 'pus', 'us')}, {_PCTLS}
  FROM {child} c
  LEFT JOIN bridge br ON br.county = substr(c.{key}, 1, 5)
  LEFT JOIN cb_g pcb ON pcb.cbsa23 IS NOT DISTINCT FROM br.cbsa23
  LEFT JOIN co_g pco ON pco.co_fips = substr(c.{key}, 1, 5)
  LEFT JOIN st_g pst ON pst.state_code = substr(c.{key}, 1, 2)
  CROSS JOIN us_g pus) WHERE {key} IS NOT NULL""")


BLOCK_GROUP_INDEXES_SQL = _small_area_indexes("block_group", "bg_g")
TRACT_INDEXES_SQL = _small_area_indexes("tract", "tr_g")

COUNTY_INDEXES_SQL = with_blocks(f"""
SELECT co_fips, COALESCE(cbsa23, '{NO_CBSA_LABEL}') AS cbsa23, {_idx_cols('cbsa')}, state_fips, {_idx_cols('state')},
       {_idx_cols('us')}, pctl_20_24_us, pctl_20_25_us, pctl_25_us FROM (
  SELECT c.co_fips, br.cbsa23, {_idx('c', 'pcb', 'cbsa')}, substr(c.co_fips, 1, 2) AS state_fips,
         {_idx('c', 'pst', 'state')}, {_idx('c', 'pus', 'us')}, {_PCTLS}
  FROM co_g c
  LEFT JOIN bridge br ON br.county = c.co_fips
  LEFT JOIN cb_g pcb ON pcb.cbsa23 IS NOT DISTINCT FROM br.cbsa23
  LEFT JOIN st_g pst ON pst.state_code = substr(c.co_fips, 1, 2)
  CROSS JOIN us_g pus) WHERE co_fips IS NOT NULL""")

CBSA_INDEXES_SQL = with_blocks(f"""
SELECT c.cbsa23, {_idx('c', 'pus', 'us')}, {_PCTLS}
FROM (SELECT * FROM cb_g WHERE cbsa23 IS NOT NULL) c CROSS JOIN us_g pus""")


def _state_child_indexes(key: str, child: str) -> str:
    return with_blocks(f"""
SELECT {key}, state_code, {_idx_cols('state')}, {_idx_cols('us')}, pctl_20_24_us, pctl_20_25_us, pctl_25_us FROM (
  SELECT c.{key}, c.state_code, {_idx('c', 'pst', 'state')}, {_idx('c', 'pus', 'us')}, {_PCTLS}
  FROM {child} c LEFT JOIN st_g pst ON pst.state_code = c.state_code CROSS JOIN us_g pus) WHERE {key} IS NOT NULL""")


COUSUB_INDEXES_SQL = _state_child_indexes("cousub", "cu_g")
PLACE_INDEXES_SQL = _state_child_indexes("place", "pc_g")

# -- ZCTA assignment -----------------------------------------------------------------

SCORED_EDGES_CTE = f"""
edges AS (SELECT * FROM zcta_county_overlap WHERE geoid_zcta5_20 IS NOT NULL AND geoid_county_20 IS NOT NULL),
scored0 AS (SELECT e.*, {ieee('e.arealand_part', 't.total')} AS area_share
            FROM edges e JOIN (SELECT geoid_zcta5_20, SUM(arealand_part) AS total FROM edges GROUP BY 1) t
            USING (geoid_zcta5_20)),
scored AS (SELECT *, area_share * {ieee('arealand_part', 'arealand_county_20')} AS score,
           CASE WHEN score IS NULL OR isnan(score) THEN NULL ELSE score END AS sk FROM scored0)
"""

ZCTA_COUNTY_CANDIDATES_SQL = f"""WITH {SCORED_EDGES_CTE},
per AS (SELECT geoid_zcta5_20, sk, COUNT(*) AS n FROM scored GROUP BY ALL),
ranked AS (SELECT *, COALESCE(SUM(n) OVER (PARTITION BY geoid_zcta5_20 ORDER BY sk DESC NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + (n + 1) / 2.0 AS rank FROM per)
SELECT s.geoid_zcta5_20, s.geoid_county_20, s.arealand_part, s.area_share, s.score, r.rank::DOUBLE AS rank
FROM scored s JOIN ranked r ON r.geoid_zcta5_20 = s.geoid_zcta5_20 AND r.sk IS NOT DISTINCT FROM s.sk"""

ZCTA_TO_COUNTY_CTE = f"""{SCORED_EDGES_CTE},
top AS (SELECT geoid_zcta5_20, MAX(sk) AS best, BOOL_OR(sk IS NOT NULL) AS has_number FROM scored GROUP BY 1),
hits AS (SELECT s.* FROM scored s JOIN top t USING (geoid_zcta5_20)
         WHERE (t.has_number AND s.sk = t.best) OR (NOT t.has_number)),
winners AS (SELECT geoid_zcta5_20 AS zcta, MIN(geoid_county_20) AS county_fips_code FROM hits GROUP BY 1
            HAVING COUNT(*) = 1)
"""

ZCTA_TO_COUNTY_SQL = f"WITH {ZCTA_TO_COUNTY_CTE} SELECT zcta, county_fips_code FROM winners"

ZCTA_TO_STATE_SQL = f"""WITH {ZCTA_TO_COUNTY_CTE}, {STATE_DIMENSION_CTE}
SELECT p.state_fips, p.geoid_zcta5_20, s.state_name FROM
(SELECT DISTINCT substr(county_fips_code, 1, 2) AS state_fips, zcta AS geoid_zcta5_20 FROM winners) p
LEFT JOIN states s ON s.state_code = p.state_fips"""

ZCTA_INDEXES_SQL = f"""WITH {BLOCKS_CTE}, {ZCTA_TO_COUNTY_CTE},
z2s AS (SELECT DISTINCT substr(county_fips_code, 1, 2) AS state_fips, zcta FROM winners)
SELECT c.zcta_20, {_idx('c', 'pst', 'st')}, {_idx('c', 'pus', 'us')}, {_PCTLS}
FROM zt_g c LEFT JOIN z2s ON z2s.zcta = c.zcta_20 LEFT JOIN st_g pst ON pst.state_code = z2s.state_fips
CROSS JOIN us_g pus"""

# The merged table after an incremental vintage merge: the block table's key and measures.
INCREMENTAL_VINTAGE_MERGE_SQL = (f"SELECT state_code, block_geoid_2020, {_MEASURES}, block_part_recs "
                                 f"FROM ({BLOCK_TABLE_SQL})")
