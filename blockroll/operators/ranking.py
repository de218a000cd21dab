"""Exact ranks without single-task windows: national percentiles and within-group
average ranks.

Both rankings need, for every distinct value of a group, the number of the group's
rows ordered before it. A window partitioned by the group sorts a whole group in one
task, which breaks when one group (one metric nationally, or one hot ZCTA) holds a
large share of the rows. Instead, rows are first reduced to (group, value, rows with
that value), which collapses any hot value (many areas tie at zero growth) on the
map side. Groups with more distinct values than one task should sort are cut into
buckets at approximate quantile boundaries; each (group, bucket) is ranked by its own
window task, and the rows of lower buckets are added from a small table of bucket
sizes. Equal values always share a bucket, so the ranks are exact; the quantiles only
balance the buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockroll.functions.growth import nan_to_null
from blockroll.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from blockroll.sources.sinks import checkpoint_root, stored
from blockroll.specs import PERCENTILE_METRICS

# Distinct values one window task ranks; a group with more is cut into buckets.
ROWS_PER_BUCKET = 1_000_000
# Bounds compared at once when a value's bucket is looked up.
BOUND_STEP = 64


def _bucket_of(value: Column, bounds: Column) -> Column:
    """Number of ``bounds`` (ascending) <= value: first among every BOUND_STEP-th bound, then
    among those up to the next one."""
    coarse = F.filter(bounds, lambda b, i: ((i + 1) % BOUND_STEP == 0) & (b <= value))
    passed = F.size(coarse) * BOUND_STEP
    return passed + F.size(F.filter(F.slice(bounds, passed + 1, F.lit(BOUND_STEP)), lambda b: b <= value))


def rows_before(counts: DataFrame, group: str, value: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                known_small: bool = False) -> DataFrame:
    """Adds ``before``: rows of the same group with a smaller ``value`` (nulls last).

    ``counts`` holds one row per (group, value) with its number of rows ``n``; the
    group is never null, a null value is one tie after every number. ``known_small``
    skips the search for hot groups when no group can exceed ``rows_per_bucket``.

    Every group with more distinct values than that is split. The bounds of its buckets
    stay in a table with a row per such group, of which there are at most (distinct
    values / rows_per_bucket); only the largest group's size comes to the driver.
    """
    bucketed = counts.withColumn("_bucket", F.lit(0))
    hot = counts.groupBy(group).agg(F.count("*").alias("_d")).where(F.col("_d") > rows_per_bucket)
    largest = None if known_small else hot.agg(F.max("_d")).first()[0]
    if largest:
        buckets = -(-largest // rows_per_bucket)
        probs = [i / buckets for i in range(1, buckets)]
        bounds = (counts.where(F.col(value).isNotNull()).join(broadcast_if_small(hot.select(group)), group, "left_semi")
                  .groupBy(group).agg(F.array_sort(F.array_distinct(
                      F.percentile_approx(value, probs, max(10000, 10 * buckets)))).alias("_bounds")))
        # Nulls form the last bucket; a group without bounds has only that and bucket 0.
        bucket = (F.when(F.col(value).isNull(), F.lit(2**31 - 1))
                  .when(F.col("_bounds").isNull(), F.lit(0)).otherwise(_bucket_of(F.col(value), F.col("_bounds"))))
        bucketed = (counts.join(broadcast_if_small(bounds, BROADCAST_ROW_LIMIT // buckets + 1), group, "left")
                    .withColumn("_bucket", bucket).drop("_bounds"))
    sizes = bucketed.groupBy(group, "_bucket").agg(F.sum("n").alias("_bucket_rows"))
    lower = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_bucket_rows").over(lower), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(group, "_bucket").orderBy(F.col(value).asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    return (bucketed.join(offsets, [group, "_bucket"])
            .withColumn("before", F.col("_offset") + F.coalesce(F.sum("n").over(within), F.lit(0)))
            .drop("_bucket", "_offset"))


def value_ranks(df: DataFrame, metrics: tuple[tuple[str, str], ...],
                rows_per_bucket: int = ROWS_PER_BUCKET, rows: int | None = None) -> DataFrame:
    """(metric, value, rank) for every distinct non-null, non-NaN value of each metric
    column, where rank = 1 + number of rows with a smaller value of that metric."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), nan_to_null(F.col(col).cast("double")).alias("value"))
        for name, col in metrics])).alias("s")).select("s.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("metric", "value").agg(F.count("*").alias("n"))
    small = rows is not None and rows <= rows_per_bucket
    return rows_before(counts, "metric", "value", rows_per_bucket, known_small=small).select(
        "metric", "value", (F.col("before") + F.lit(1)).alias("rank"))


def national_percentiles(df: DataFrame, metrics: tuple[tuple[str, str], ...] = PERCENTILE_METRICS,
                         rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds one percentile column per (output, metric): ceil(rank / N * 100) as int.

    rank = 1 + rows with a smaller value (ties share the lowest rank); N = all rows of
    ``df``, including rows whose metric is null or NaN, which get a null percentile.
    ``df`` should be a stored table or cheap to recompute: it is counted once, ranked once
    for all metrics together, and then read for the result.
    """
    n = df.count()
    checkpoint_root(df.sparkSession)
    # Every metric reads its own part of the ranks, so they are stored.
    ranks = value_ranks(df, metrics, rows_per_bucket, rows=n).checkpoint()
    if n <= BROADCAST_ROW_LIMIT:
        # At most n distinct values per metric: small enough to broadcast.
        ranks = F.broadcast(ranks)
    else:
        # Many rows often share few values (areas tied at zero growth): the rank table
        # has one row per distinct value, so it is checked and broadcast when it fits,
        # and a tied value never gathers its rows into one join task.
        ranks = broadcast_if_small(ranks, BROADCAST_ROW_LIMIT * len(metrics))
    out = df.withColumn("_N", F.lit(n))
    for name, col in metrics:
        r = ranks.where(F.col("metric") == name).select(F.col("value").alias(f"_v_{name}"),
                                                         F.col("rank").alias(f"_r_{name}"))
        out = out.join(r, nan_to_null(out[col].cast("double")) == r[f"_v_{name}"], "left")
        out = out.withColumn(name, F.ceil(F.col(f"_r_{name}") / F.col("_N") * F.lit(100)).cast("int"))
        out = out.drop(f"_v_{name}", f"_r_{name}")
    return out.drop("_N")


def average_rank_desc(df: DataFrame, group: str, score: str, out: str = "rank",
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Descending rank of ``score`` within ``group``; ties share the mean of their
    positions and missing scores (null or NaN) come after every number, tied together.

    Rows are first counted per (group, score), and a group with many distinct scores
    is ranked in buckets (see :func:`rows_before`), so no task sorts a whole hot group.
    """
    keyed = df.withColumn("_sk", nan_to_null(F.col(score).cast("double")))
    # Descending order of the score is ascending order of its negation (nulls last).
    per_score = (keyed.groupBy(group, "_sk").agg(F.count("*").alias("n"))
                 .withColumn("_neg", -F.col("_sk")))
    ranked = stored(rows_before(per_score, group, "_neg", rows_per_bucket).select(
        F.col(group).alias("_g"), F.col("_sk").alias("_rk"), "n",
        (F.col("before") + (F.col("n") + F.lit(1)) / F.lit(2.0)).alias(out)))
    same = (keyed[group] == F.col("_g")) & keyed["_sk"].eqNullSafe(F.col("_rk"))
    # Rows tied on one score would all meet in one join task. Scores with that many rows are
    # few (at most rows / rows_per_bucket), so theirs are joined apart, without a shuffle.
    crowded = ranked.where(F.col("n") > rows_per_bucket)
    if crowded.isEmpty():
        joined = keyed.join(ranked, same, "left")
    else:
        crowded = broadcast_if_small(crowded)
        joined = (keyed.join(crowded, same, "left_anti").join(ranked.where(F.col("n") <= rows_per_bucket), same, "left")
                  .unionByName(keyed.join(crowded, same)))
    return joined.drop("_g", "_rk", "_sk", "n")
