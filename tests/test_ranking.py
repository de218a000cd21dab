import math
import random

from pyspark.sql import functions as F

from blockroll.operators.ranking import average_rank_desc, national_percentiles, value_ranks

INF = float("inf")


def _brute_pctl(values):
    n = len(values)
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append(None)
            continue
        smaller = sum(1 for w in values if w is not None and not math.isnan(w) and w < v)
        out.append(int(math.ceil((1 + smaller) / n * 100)))
    return out


def test_worked_example(spark):
    vals = [0.9, 1.0, 1.0, 1.2, INF, float("nan"), None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    got = national_percentiles(df, (("p", "v"),)).orderBy("id").collect()
    assert [r.p for r in got] == [15, 29, 29, 58, 72, None, None]


def test_bucketed_rank_equals_brute_force(spark):
    rnd = random.Random(7)
    # Many ties (a hot value), infinities, NaN and nulls.
    vals = [rnd.choice([0.0, 0.0, 0.0, 1.5, -2.0, INF, -INF, float("nan"), None, rnd.random()]) for _ in range(600)]
    df = spark.createDataFrame([(i, v, (v or 0.0) * 2) for i, v in enumerate(vals)], "id int, a double, b double")
    for per_bucket in (1_000_000, 7, 50):
        got = (national_percentiles(df, (("pa", "a"), ("pb", "b")), rows_per_bucket=per_bucket)
               .orderBy("id").collect())
        assert [r.pa for r in got] == _brute_pctl(vals)
        assert [r.pb for r in got] == _brute_pctl([(v or 0.0) * 2 if v is None or not math.isnan(v) else v * 2
                                                  for v in vals])


def test_average_rank(spark):
    rows = [("z1", "a", 0.0049), ("z1", "b", 0.09), ("z2", "c", 0.05), ("z2", "d", 0.05),
            ("z3", "a", float("nan")), ("z3", "b", 0.2), ("z3", "c", None)]
    df = spark.createDataFrame(rows, "g string, k string, s double")
    got = {(r.g, r.k): r.rank for r in average_rank_desc(df, "g", "s").collect()}
    assert got[("z1", "b")] == 1.0 and got[("z1", "a")] == 2.0
    assert got[("z2", "c")] == 1.5 and got[("z2", "d")] == 1.5
    assert got[("z3", "b")] == 1.0 and got[("z3", "a")] == 2.5 and got[("z3", "c")] == 2.5


def test_no_single_task_window_for_large_inputs(spark):
    df = spark.range(200).select(F.col("id").cast("double").alias("v"))
    plan = value_ranks(df, (("p", "v"),), rows_per_bucket=20)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_average_rank_in_buckets_equals_one_window(spark):
    rnd = random.Random(11)
    # One hot group holding most rows, ties, NaN and nulls, plus small groups.
    rows = [("hot" if i % 5 else f"g{i % 7}", f"k{i}",
             rnd.choice([0.5, 0.5, 2.0, INF, float("nan"), None, rnd.random(), rnd.random()]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k string, s double")
    one = {(r.g, r.k): r.rank for r in average_rank_desc(df, "g", "s").collect()}
    split = {(r.g, r.k): r.rank for r in average_rank_desc(df, "g", "s", rows_per_bucket=10).collect()}
    assert one == split
    for g in {r[0] for r in rows}:
        scores = [(-1e308 if s is None or math.isnan(s) else s) for gg, _, s in rows if gg == g]
        for gg, k, s in rows:
            if gg != g:
                continue
            key = -1e308 if s is None or math.isnan(s) else s
            higher = sum(1 for x in scores if x > key)
            equal = sum(1 for x in scores if x == key)
            assert one[(g, k)] == higher + (equal + 1) / 2


def test_large_input_with_few_values_broadcasts_the_ranks(spark):
    from blockroll.operators import ranking
    df = spark.range(300).select(F.col("id"), (F.col("id") % 3).cast("double").alias("v"))
    saved = ranking.BROADCAST_ROW_LIMIT
    ranking.BROADCAST_ROW_LIMIT = 100  # 300 rows count as large here
    try:
        out = national_percentiles(df, (("p", "v"),))
        plan = out._jdf.queryExecution().executedPlan().toString()
        got = {r.id: r.p for r in out.collect()}
    finally:
        ranking.BROADCAST_ROW_LIMIT = saved
    assert "BroadcastHashJoin" in plan
    assert got[0] == 1 and got[1] == 34 and got[2] == 67


def test_many_hot_groups_are_all_split(spark):
    rnd = random.Random(5)
    # 70 groups, each with more distinct scores than a bucket holds, rank as they do whole.
    rows = [(f"g{g}", f"k{g}_{i}", rnd.choice([1.0, 2.0, 3.0, 4.0, 5.0, None])) for g in range(70) for i in range(8)]
    df = spark.createDataFrame(rows, "g string, k string, s double")
    one = {(r.g, r.k): r.rank for r in average_rank_desc(df, "g", "s").collect()}
    split = {(r.g, r.k): r.rank for r in average_rank_desc(df, "g", "s", rows_per_bucket=2).collect()}
    assert one == split


def test_buckets_of_many_bounds(spark):
    from blockroll.operators import ranking
    bounds = sorted({i * 3 for i in range(1000)})
    df = spark.createDataFrame([(v, bounds) for v in (-1, 0, 1, 190, 191, 192, 1500, 2997, 9999)], "v long, b array<long>")
    got = [r[0] for r in df.select(ranking._bucket_of(F.col("v"), F.col("b"))).collect()]
    assert got == [sum(b <= v for b in bounds) for v in (-1, 0, 1, 190, 191, 192, 1500, 2997, 9999)]


def test_rows_tied_on_one_score_are_not_joined_in_one_task(spark):
    # Of 900 rows of a hot group, 800 share a score and 50 have none.
    rows = [("hot" if i < 900 else "cold", f"k{i}", 1.0 if i < 800 else None if i < 850 else float(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, k string, s double").repartition(8)
    whole = {r.k: r["rank"] for r in average_rank_desc(df, "g", "s").collect()}
    split = average_rank_desc(df, "g", "s", rows_per_bucket=40)
    assert {r.k: r["rank"] for r in split.collect()} == whole and len(whole) == 1000
    tied = split.where("s = 1.0").groupBy(F.spark_partition_id()).count().collect()
    assert len(tied) == 8 and max(r["count"] for r in tied) < 200
