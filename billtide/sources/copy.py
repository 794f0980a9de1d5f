"""Copying the billing tables from their source into the lake.

The operational database is read over JDBC, each table split into parallel
range reads on its key so no single connection streams a whole table.  Raw
extract folders (Parquet files as unloaded from the database) are read with
the fixed raw schemas.  Either way every row is written unchanged -- repeated
payments, NULLs, empty strings and zero-date text included -- and a rerun
replaces the previous copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.sources import lake as versions
from billtide.sources.tables import BILLING_TABLES, read_table

TABLE_KEYS = {
    "customers": "customer_id",
    "customer_settings": "setting_id",
    "invoices": "invoice_id",
    "payments": "payment_id",
}


def jdbc_reader(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                partitions: int = 8) -> Callable[[str], DataFrame]:
    """A reader of whole tables over JDBC, range-partitioned on each table's key."""
    props = dict(properties or {})

    def read(table: str) -> DataFrame:
        key = TABLE_KEYS[table]
        bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                                 properties=props).first()
        if bounds is None or bounds[0] is None:
            return spark.read.jdbc(url, table, properties=props)
        return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds[0]),
                               upperBound=int(bounds[1]) + 1, numPartitions=max(1, int(partitions)),
                               properties=props)

    return read


def extract_reader(spark: SparkSession, folder: str) -> Callable[[str], DataFrame]:
    """A reader of raw Parquet extracts stored as ``<folder>/<table>.parquet``."""
    return lambda table: read_table(spark, folder, table)


def copy_billing(spark: SparkSession, read: Callable[[str], DataFrame], lake: str, database: str,
                 tables: tuple[str, ...] = BILLING_TABLES) -> DataFrame:
    """Copy each table in full as a new version of ``<lake>/<table>``; one row per table with its count.

    The catalog table ``<database>.<table>`` always holds the newest copy alone,
    so a rerun replaces the previous copy rather than adding to it.  The count is
    taken from the written copy, so it is the number of rows that landed.
    """
    counts = []
    for table in tables:
        path = versions.write_version(read(table), f"{lake}/{table}")
        versions.publish(spark, database, table, path)
        written = spark.read.parquet(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), F.col("row_count").cast("bigint")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL: the row count of each copied table.
READ_BILLING_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in BILLING_TABLES)
