"""Block history and the comparison of releases, on worked examples."""

import datetime

from blockroll.operators import history
from blockroll.plans.run import HousingRun
from inputs import count_line, inputs

A, B, C, D = "200010001001000", "200010001001001", "290010001001000", "200010002001000"


def day(n):
    return datetime.datetime(2024, 7, n, 12)


def test_history_keeps_each_state_of_a_block(spark, out_dir):
    # Made-up lines: the block splits into parts on day 5 and a re-sent line on day 7 changes nothing.
    lines = [count_line("20", "062022", A, "10", "1", 1), count_line("20", "072024", A + "A", "6", "0", 5),
             count_line("20", "072024", A + "B", "7", None, 5), count_line("20", "072024", A + "B", "7", None, 5),
             count_line("20", "072025", A + "A", "0", "NA", 7), count_line("20", "072025", None, "3", "0", 2),
             count_line("20", "072025", None, "2", "0", 4), count_line("29", "122024", C, "9", "0", 1), count_line("29", "072025", C, "0", "0", 9)]
    run = HousingRun(spark, inputs(spark, block_counts=lines), out_dir)
    spans = sorted(((r.block_geoid_2020 or "", r.valid_from, r.valid_to, r.HU_20, r.HU_24, r.HU_25, r.block_part_recs)
                    for r in run.history().collect()))
    assert spans == [("", day(2), day(4), 0, 0, 3, 1), ("", day(4), None, 0, 0, 5, 1),
                     (A, day(1), day(5), 10, 0, 0, 1), (A, day(5), None, 10, 13, 0, 3), (C, day(9), None, 0, 0, 0, 1)]
    for n in (0, 1, 3, 4, 5, 8, 9):
        time = day(n) if n else datetime.datetime(2020, 1, 1)
        then = HousingRun(spark, inputs(spark, block_counts=[x for x in lines if x[4] <= time]), f"{out_dir}/{n}").block_table()
        held = history.as_of(run.history(), time)
        assert sorted(map(str, held.collect())) == sorted(map(str, then.select(*held.columns).collect()))


def test_history_sums_lines_without_gathering_ids(spark, out_dir):
    # Two parts come with one fetch, one of them again later.
    lines = [count_line("20", "072024", A + "A", "6", "0", 5), count_line("20", "072024", A + "B", "7", "0", 5),
             count_line("20", "072025", A + "B", "7", "0", 6)]
    run = HousingRun(spark, inputs(spark, block_counts=lines), out_dir)
    spans = history.block_history(run.identified_lines(), run.lines_without_id())
    assert sorted((r.valid_from, r.HU_24, r.HU_25, r.block_part_recs) for r in spans.collect()) == [(day(5), 13, 0, 2), (day(6), 13, 7, 2)]
    assert "collect_set" not in spans._jdf.queryExecution().optimizedPlan().toString()
