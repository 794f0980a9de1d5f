"""Versioned lake folders: every write lands in a new folder, readers take the newest.

Jobs never overwrite or delete what an earlier run wrote.  Each write goes to
``<table>/v=<run id>`` (run ids sort by time), and a table reads as its
newest complete version -- one whose ``_SUCCESS`` marker exists, so a write
cut short by a lost executor or driver is simply ignored.  Replacing a table
is writing a new version; old versions stay until retention removes them.
`publish` gives the newest version a lasting name in the catalog.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="


def run_id() -> str:
    """A new, time-ordered run id."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def complete_versions(spark: SparkSession, table: str) -> list[str]:
    """Complete version folders of ``table``, oldest first."""
    root, fs = _fs(spark, table)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and exists(spark, f"{table}/{name}/_SUCCESS"):
            names.append(name)
    return [f"{table}/{n}" for n in sorted(names)]


def latest_version(spark: SparkSession, table: str) -> str | None:
    versions = complete_versions(spark, table)
    return versions[-1] if versions else None


def latest_of_each(spark: SparkSession, folder: str) -> list[str]:
    """The newest complete version of every table that lies in ``folder``."""
    root, fs = _fs(spark, folder)
    tables = sorted(status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory())
    return [path for path in (latest_version(spark, f"{folder}/{name}") for name in tables) if path]


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of ``table``; return the version folder."""
    path = f"{table}/{VERSION_PREFIX}{run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_latest(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest complete version of ``table``, or None before any write."""
    path = latest_version(spark, table)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def written(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return that version read back."""
    path = write_version(df, table, partition_by)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Let the catalog table ``database.table`` hold the rows under ``path`` from now on.

    A new database keeps its folder beside the tables.  Queries that already
    read the table finish on the version they began with.
    """
    name, home = f"`{database}`.`{table}`", path.rsplit("/", 2)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{home}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage: the rows go to the checkpoint folder that all executors share."""
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
