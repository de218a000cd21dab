"""Writers for the published tables.

Tables are written as Parquet under an explicit location (a shared folder on a
cluster) and registered in the session catalog under their name, so a rerun
overwrites the previous output and readers find it by name.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Rows of a partition in shuffles whose size is set by the rows.
ROWS_PER_PARTITION = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a cluster, intermediate tables must go to shared storage, never to a
    machine-local folder, so an unset folder is an error. Only a session with a
    ``local[...]`` master, where every task runs on this machine, gets a private
    scratch folder when none is set.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    d = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor re-reads the stored rows instead of repeating the
    work behind them, and several readers share one computation.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, location: str) -> bool:
    """True when ``location`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def files_state(spark: SparkSession, location: str) -> tuple[int, int, int] | None:
    """Time of change, bytes and number of files at ``location``; None if it is absent."""
    if not path_exists(spark, location):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = files.getContentSummary(hpath)
    return files.getFileStatus(hpath).getModificationTime(), size.getLength(), size.getFileCount()


def own_database(spark: SparkSession, location: str, name: str | None = None) -> str:
    """The catalog database of the tables under ``location``, made if absent. Its default name
    follows from the location, so tables stored elsewhere never take its tables' names."""
    name = name or f"housing_{hashlib.sha1(location.rstrip('/').encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location.rstrip('/')}/{name}'")
    return name


def register_table(spark: SparkSession, name: str, location: str, schema: StructType,
                   partition_by: tuple[str, ...] = ()) -> None:
    """Points catalog table ``name`` at the Parquet files under ``location``.

    The schema is stated, so that a partitioned table without rows has one too.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def write_table(df: DataFrame, name: str, location: str, partition_by: tuple[str, ...] = (),
                mode: str = "overwrite") -> DataFrame:
    """Writes ``df`` as Parquet at ``location``, registers it as table ``name``
    and returns the stored table (with the input's column order)."""
    spark = df.sparkSession
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    register_table(spark, name, location, df.schema, partition_by)
    # Read back with the declared schema: partition values such as state code "01"
    # must stay text, not be inferred as numbers.
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for ``rows`` rows of short ids and counts.

    Such rows take far less room in files and shuffles than in memory. Spark goes by the former
    and would merge them into tasks that don't fit, so their number is set by the rows.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION))


def write_bucketed(df: DataFrame, name: str, location: str, key: str, parts: int) -> DataFrame:
    """Writes table ``name`` in ``parts`` buckets by ``key`` and returns it. Tables with the same
    buckets are joined and grouped by the key without a shuffle. ``df`` should be dealt that way."""
    (df.write.mode("overwrite").format("parquet").bucketBy(parts, key).option("path", location).saveAsTable(name))
    return df.sparkSession.table(name)


def write_by_state(df: DataFrame, location: str, *more: str, state_column: str = "state_code") -> None:
    """Replaces only the slices present in ``df`` (dynamic partition overwrite). A slice is a
    state, or a part of one by the columns ``more``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(state_column, *more).format("parquet").save(location))


def write_parquet(df: DataFrame, path: str) -> None:
    """Snapshot of a table as Parquet files."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV export, for consumers outside Spark."""
    df.write.mode("overwrite").option("header", True).csv(path)
