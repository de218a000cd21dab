"""Reference SQL (DuckDB dialect) for the reports on what lies near what: every distance is measured."""

from __future__ import annotations

from blockroll.plans import reference_sql as R
from blockroll.plans.report_sql import CT_REMAP_GAPS_SQL


def _km(a: str, b: str) -> str:
    """The great-circle distance between rows with lat and lon."""
    return (f"2 * 6371 * asin(least(1, sqrt(sin(radians({b}.lat - {a}.lat) / 2) ** 2 + cos(radians({a}.lat)) "
            f"* cos(radians({b}.lat)) * sin(radians({b}.lon - {a}.lon) / 2) ** 2)))")


_POINTS = f"""points AS MATERIALIZED (SELECT geoid, p.lat AS lat, p.lon AS lon FROM (
  SELECT geoid, MIN({{'lat': intptlat, 'lon': intptlon}}) AS p FROM ({R.PLACE_CROSSWALK_SQL})
  WHERE abs(intptlat) <= 90 AND abs(intptlon) <= 180 GROUP BY geoid))"""

CT_REMAP_INFERENCE_SQL = f"""WITH {_POINTS}, gaps AS MATERIALIZED (SELECT block_geoid_2020 AS id FROM ({CT_REMAP_GAPS_SQL})),
mapped AS (SELECT block_fips_2020 AS geoid, substr(block_fips_2022, 1, 5) AS region FROM ct_block_remap),
votes AS (SELECT substr(geoid, 1, 11) AS tract, region, COUNT(*) AS n FROM mapped GROUP BY ALL),
tracts AS (SELECT tract, region FROM votes QUALIFY row_number() OVER (PARTITION BY tract ORDER BY n DESC, region) = 1),
near AS (SELECT id, m.region FROM gaps JOIN points p ON p.geoid = id CROSS JOIN (SELECT * FROM mapped JOIN points USING (geoid)) m
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_km("p", "m")}, m.region) = 1)
SELECT id AS block_geoid_2020, COALESCE(t.region, n.region) AS region,
  COALESCE(t.region, n.region) || substr(id, 6) AS proposed_block_geoid,
  CASE WHEN t.region IS NOT NULL THEN 'tract' WHEN n.region IS NOT NULL THEN 'nearest' END AS basis
FROM gaps LEFT JOIN tracts t ON tract = substr(id, 1, 11) LEFT JOIN near n USING (id)"""

NEW_DEVELOPMENT_CLUSTERS_SQL = f"""WITH RECURSIVE {R.BLOCKS_CTE}, {_POINTS},
fresh AS MATERIALIZED (SELECT state_code || block_geoid_2020 AS id, state_code, block_geoid_2020, HU_25, lat, lon
  FROM blocks JOIN points ON geoid = block_geoid_2020 WHERE HU_20 = 0 AND HU_25 > 0),
pairs AS MATERIALIZED (SELECT a.id AS a, b.id AS b, b.HU_25, {_km("a", "b")} AS km FROM fresh a CROSS JOIN fresh b WHERE {_km("a", "b")} <= 2),
dense AS MATERIALIZED (SELECT a AS id FROM pairs GROUP BY a HAVING SUM(HU_25) >= 100),
links AS MATERIALIZED (SELECT a, b FROM pairs WHERE a IN (FROM dense) AND b IN (FROM dense)),
reached AS (SELECT id, block_geoid_2020 AS r FROM dense JOIN fresh USING (id) UNION SELECT b, r FROM reached JOIN links ON a = id),
clusters AS MATERIALIZED (SELECT id, MIN(r) AS cluster_id FROM reached GROUP BY id),
members AS (SELECT id, TRUE AS is_dense, cluster_id FROM clusters UNION ALL
  SELECT a, FALSE, cluster_id FROM pairs JOIN clusters ON id = b WHERE a NOT IN (FROM dense)
  QUALIFY row_number() OVER (PARTITION BY a ORDER BY km, cluster_id) = 1)
SELECT state_code, block_geoid_2020, HU_25, is_dense, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_blocks,
  (SUM(HU_25) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_units FROM members JOIN fresh USING (id)"""

PLACE_MARKET_AREAS_SQL = f"""WITH {R.BLOCKS_CTE}, {_POINTS},
placed AS MATERIALIZED (SELECT * FROM blocks JOIN points ON geoid = block_geoid_2020),
centers AS MATERIALIZED (SELECT state_code, place, SUM(lat * HU_25) / SUM(HU_25) AS lat, SUM(lon * HU_25) / SUM(HU_25) AS lon
  FROM placed WHERE place IS NOT NULL GROUP BY ALL HAVING SUM(HU_25) > 0),
areas AS (SELECT c.state_code, c.place, COUNT(*) AS n, SUM(HU_20) AS n20, SUM(HU_24) AS n24, SUM(HU_25) AS n25
  FROM centers c JOIN placed p ON abs(p.lat - c.lat) < 0.1 AND {_km("c", "p")} <= 10 GROUP BY ALL)
SELECT state_code, place, lat AS center_lat, lon AS center_lon, COALESCE(n, 0)::BIGINT AS n_blocks, COALESCE(n20, 0)::BIGINT AS HU_20,
  COALESCE(n24, 0)::BIGINT AS HU_24, COALESCE(n25, 0)::BIGINT AS HU_25,
  {R.ieee("COALESCE(n25, 0)", "COALESCE(n20, 0)")} AS hgi_20_25, {R.ieee("COALESCE(n25, 0)", "COALESCE(n24, 0)")} AS hgi_25
FROM centers LEFT JOIN areas USING (state_code, place)"""
