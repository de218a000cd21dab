"""Alerts for count files whose lines keep arriving long after the first.

Lines may arrive in any order, and one that turns out to be its file's earliest changes which
lines are late. So each batch stores its lines counted by file and fetch time, and the first
fetch of every file seen so far, carried on from the batch before. A batch reads nothing else;
the late lines themselves are worked out when asked for. A batch that runs again after a
failure rewrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockroll.operators.joins import broadcast_if_small
from blockroll.sources.sinks import path_exists
from blockroll.streaming.ingest import count_line_stream

TIMES = "file_name string, fetched_at timestamp, n long"
FIRSTS = "file_name string, first_fetched_at timestamp"
ALERTS = "batch long, n_files long"


def _is_late() -> Column:
    return F.col("fetched_at") > F.col("first_fetched_at") + F.expr("INTERVAL 24 HOURS")


class LateLines:
    """The stored state of the alerts under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _path(self, part: str, batch_id: int) -> str:
        return f"{self.location}/{part}/batch={batch_id}"

    def _write(self, df: DataFrame, part: str, batch_id: int, schema: str) -> DataFrame:
        path = self._path(part, batch_id)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Takes in the lines of one batch and stores how many of its files have late ones."""
        times = self._write(lines.groupBy("file_name", "fetched_at").agg(F.count("*").alias("n")), "times", batch_id, TIMES)
        seen = times.select("file_name", F.col("fetched_at").alias("first_fetched_at"))
        if batch_id:
            seen = seen.union(self.spark.read.schema(FIRSTS).parquet(self._path("firsts", batch_id - 1)))
        firsts = self._write(seen.groupBy("file_name").agg(F.min("first_fetched_at").alias("first_fetched_at")),
                             "firsts", batch_id, FIRSTS)
        late = times.join(broadcast_if_small(firsts), "file_name").where(_is_late())
        self._write(late.agg(F.count_distinct("file_name").alias("n_files")), "alerts", batch_id, "n_files long")

    def alerts(self) -> DataFrame:
        """For each batch, the number of files with late lines in it, judged when it arrived."""
        if not path_exists(self.spark, f"{self.location}/alerts"):
            return self.spark.createDataFrame([], ALERTS)
        return self.spark.read.schema(ALERTS).parquet(f"{self.location}/alerts").select("batch", "n_files")

    def late_files(self) -> DataFrame:
        """One row per file with late lines, judged by all lines so far."""
        if not path_exists(self.spark, f"{self.location}/times"):
            return self.spark.createDataFrame([], f"{FIRSTS}, first_late_at timestamp, n_late long")
        times = self.spark.read.schema(TIMES).parquet(f"{self.location}/times")
        firsts = times.groupBy("file_name").agg(F.min("fetched_at").alias("first_fetched_at"))
        return (times.join(broadcast_if_small(firsts), "file_name").where(_is_late())
                .groupBy("file_name", "first_fetched_at")
                .agg(F.min("fetched_at").alias("first_late_at"), F.sum("n").cast("long").alias("n_late")))


def run_late_line_alerts(spark: SparkSession, source: str, store: LateLines, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Processes every file available under ``source`` and stops (restartable)."""
    q = (count_line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(store.add)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
