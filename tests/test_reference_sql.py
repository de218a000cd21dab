"""Every job against its reference SQL (DuckDB) on the sf0.01 and odd tables."""

import os

import pytest

import compare
from blockroll import jobs
from blockroll.plans import reference_sql, release_sql, report_sql, zone_sql

ORDERED = {"district_growth_report", "cbsa_report", "place_report", "fastest_growing_counties"}


def _cases():
    out = []
    for mod in (reference_sql, release_sql, report_sql, zone_sql):
        for const in dir(mod):
            if const.endswith("_SQL") and not const.endswith("_CTE"):
                name = const[:-4].lower()
                if hasattr(jobs, name):
                    out.append((name, getattr(mod, const)))
    return out


CASES = _cases()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    d = os.path.join(data_dir, request.param)
    return d, compare.duck(d)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, source, name, sql):
    d, con = source
    df = getattr(jobs, name)(spark, d)
    assert compare.diff(df, con, sql, ordered=name in ORDERED) is None
