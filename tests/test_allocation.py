"""Whole units for areas that share blocks, and the overlap of releases."""

import random

from blockroll.operators import overlap
from blockroll.operators.allocation import whole_units


def test_whole_units_of_a_worked_example(spark):
    # 10.6 + 5.6 + 2.8 = 19: two units are left, for the fractions 0.8 and (smaller code) 0.6.
    rows = [("20", "b", 5.6, 1.0), ("20", "a", 10.6, 0.0), ("20", "c", 2.8, 0.0),
            ("29", None, 0.5, 0.0), ("29", "a", 0.5, 0.0), ("30", "a", 0.9999999, 7.0)]
    sums = spark.createDataFrame(rows, "state_code string, code string, HU_20 double, gq_20 double")
    got = {(r.state_code, r.code): (r.HU_20, r.gq_20) for r in whole_units(sums, "state_code", "code", ("HU_20", "gq_20")).collect()}
    assert got == {("20", "a"): (11, 0), ("20", "b"): (5, 1), ("20", "c"): (3, 0),
                   ("29", None): (1, 0), ("29", "a"): (0, 0), ("30", "a"): (1, 7)}
    assert whole_units(sums.limit(0), "state_code", "code", ("HU_20",)).count() == 0


def test_whole_units_add_up_and_stay_near(spark):
    rng = random.Random(3)
    rows = []
    for state in range(20):
        cuts = sorted(rng.randint(0, 5000) for _ in range(40))  # in hundredths of a unit, adding up to 50 units
        rows += [(str(state), f"{i:02d}", (b - a) / 100) for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, 5000]))]
    sums = spark.createDataFrame(rows, "state_code string, code string, HU_20 double")
    got = {(r.state_code, r.code): r.HU_20 for r in whole_units(sums, "state_code", "code", ("HU_20",)).collect()}
    assert all(abs(got[s, c] - x) < 1 for s, c, x in rows)
    assert all(sum(n for (s, _), n in got.items() if s == str(state)) == 50 for state in range(20))


def test_overlap_of_large_releases_is_within_its_bound(spark):
    # 60,000 blocks in each release, 40,000 in both, sketched with 4,096 hashes: 0.8 of a state, the rest of another.
    lines = spark.sql("""SELECT IF(id % 5 = 0, '29', '20') AS state_code, v AS vintage, CAST(id AS string) AS block_geoid_2020
        FROM (SELECT id, '20' AS v FROM range(60000) UNION ALL SELECT id + 20000, '25' FROM range(60000)
              UNION ALL SELECT id, '25' FROM range(30000, 40000))""")
    sketches = overlap.release_sketches(lines, 12)
    got = {r.state_code: (r.kept, r.new, r.gone) for r in overlap.compare_releases(sketches, 12).collect()}
    assert set(got) == {None, "20", "29"}
    # Three standard deviations at this size are 4.7% of the 80,000 blocks of both.
    assert all(abs(a - b) < 0.047 * 80000 for a, b in zip(got[None], (40000, 20000, 20000)))
    exact = overlap.compare_releases(overlap.release_sketches(lines, 17), 17).where("state_code IS NULL").first()
    assert (exact.kept, exact.new, exact.gone) == (40000, 20000, 20000)
