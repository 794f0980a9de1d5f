"""Stored classified invoices: built once per load, read by every report.

Reports over a load differ only in filters and aggregates over the same
classified invoices, so a load builds them once -- the payment shuffle, the
skew-safe customer join and the classification -- and stores them in the lake
partitioned by issue month.  A report over a date range then reads only that
range's month folders, in parallel, and starts from already-classified rows.

A stored table is tied to the exact input files of the load (names, sizes and
modification times); a changed load gets a new table instead of a stale one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.config import dataset_dir
from billtide.operators.invoices import build_classified_invoices
from billtide.sources import lake
from billtide.sources.tables import BillingTables, load_billing

FACTS_LAYOUT = 3  # bumped whenever the stored columns change

FACTS_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("issued_on", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("total", T.DecimalType(12, 2)),
    T.StructField("customer_status", T.StringType()),
    T.StructField("has_settings", T.BooleanType()),
    T.StructField("cutoff_days", T.IntegerType()),
    T.StructField("zone", T.IntegerType()),
    T.StructField("first_paid_at", T.TimestampNTZType()),
    T.StructField("first_paid_on", T.DateType()),
    T.StructField("days_to_pay", T.IntegerType()),
    T.StructField("cutoff_date", T.DateType()),
    T.StructField("amount_paid", T.DecimalType(22, 2)),
    T.StructField("operator_id", T.LongType()),
    T.StructField("first_operator_id", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("paid_on", T.DateType()),
    T.StructField("issue_month", T.StringType()),
])


def write_classified_invoices(tables: BillingTables, out: str) -> str:
    """Store the classified invoices under ``out``, partitioned by issue month.

    Rows are range-partitioned on issue date first, so each task writes a few
    contiguous months and files come out evenly sized and date-sorted.
    """
    facts = build_classified_invoices(tables).withColumn("issue_month", F.date_format("issued_on", "yyyy-MM"))
    # No fixed partition count: adaptive execution sizes the ranges, and so the files.
    ordered = facts.repartitionByRange("issued_on", "invoice_id").sortWithinPartitions("issued_on", "invoice_id")
    return lake.write_version(ordered, out, partition_by=["issue_month"])


def with_stored_facts(tables: BillingTables, root: str) -> BillingTables:
    """Attach the load's stored classified invoices, building them when missing."""
    if tables.facts is not None:
        return tables
    spark = tables.spark
    signature = tables.signature or "unsigned"
    out = f"{root}/classified_invoices/layout={FACTS_LAYOUT}/source={signature}"
    path = lake.latest_version(spark, out) or write_classified_invoices(tables, out)
    tables.facts = spark.read.schema(FACTS_SCHEMA).parquet(path)
    return tables


def load_with_facts(spark: SparkSession, path: str) -> BillingTables:
    """The raw tables of the load at ``path`` with its stored classified invoices."""
    return with_stored_facts(load_billing(spark, path), f"{dataset_dir(spark, path)}/facts")


def classified_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored classified invoices of a load (built on first use)."""
    return load_with_facts(spark, path).facts

