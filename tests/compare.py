"""Compares a Spark DataFrame with a DuckDB query over the same input tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

INPUT_TABLES = ("block_counts", "prior_block_counts", "block_place_raw", "block_cosub_raw", "block_ua_raw",
                "block_district_raw", "zcta_blocks",
                "zcta_county_overlap", "ct_block_remap", "area_names", "county_adjacency", "county_cbsa")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", v)
    if v is None:
        return ("null",)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("val", v.isoformat())
    return ("val", str(v))


def _sort_key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "num":
            out.append((n[0], round(n[1], 6)))
        else:
            out.append((n[0], str(n[1:])))
    return tuple(out)


def _close(a, b) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "num" and nb[0] == "num":
        x, y = na[1], nb[1]
        return x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return na == nb


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal as multisets (or lists when ``ordered``), else a description."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    if scols != dcols:
        return f"columns differ: {scols} vs {dcols}"
    if len(srows) != len(drows):
        return f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    if not ordered:
        srows = sorted(srows, key=_sort_key)
        drows = sorted(drows, key=_sort_key)
    for a, b in zip(srows, drows):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"first differing row: spark {a} vs sql {b}"
    return None
