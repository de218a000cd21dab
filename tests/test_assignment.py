from blockroll.operators.assignment import best_county, ranked_candidates
from inputs import table


def _overlap(spark):
    # Worked example: ZCTA 1 goes to the small county B despite A's larger overlap;
    # ZCTA 2 ties; ZCTA 3 has one edge with a NaN score; ZCTA 4 has two NaN edges.
    rows = [("1", "A", 0, 10000, 70), ("1", "B", 0, 100, 30), ("2", "C", 0, 500, 50), ("2", "D", 0, 500, 50),
            ("3", "A", 0, 10000, 0), ("4", "A", 0, 0, 0), ("4", "B", 0, 0, 0),
            (None, "A", None, 10000, 5), ("5", None, 0, None, 5)]
    return table(spark, "zcta_county_overlap", rows)


def test_best_county(spark):
    got = {r.zcta: r.county_fips_code for r in best_county(_overlap(spark)).collect()}
    assert got == {"1": "B", "3": "A"}
    lowest = {r.zcta: r.county_fips_code for r in best_county(_overlap(spark), ties="lowest_id").collect()}
    assert lowest["2"] == "C" and lowest["4"] == "A"


def test_candidates(spark):
    got = {(r.geoid_zcta5_20, r.geoid_county_20): (r.score, r.rank) for r in ranked_candidates(_overlap(spark)).collect()}
    assert abs(got[("1", "A")][0] - 0.0049) < 1e-12 and got[("1", "A")][1] == 2.0
    assert abs(got[("1", "B")][0] - 0.09) < 1e-12 and got[("1", "B")][1] == 1.0
    assert got[("2", "C")][1] == 1.5 and got[("2", "D")][1] == 1.5
    assert got[("3", "A")][1] == 1.0
    assert len(got) == 7
