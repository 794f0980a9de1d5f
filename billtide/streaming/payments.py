"""Streaming payment rollup and invoice period upserts.

Payment extracts land as files in a folder, in any order.  Every micro-batch
adds its positive payments to a stored payments table, partitioned by blocks of
invoice ids, and computes the invoices it touches anew from all their stored
payments, one per payment_id.  So there is no lateness cutoff, copies count
once however far apart they arrive, and a batch that is replayed, after a
failure or with a new checkpoint, gives the same rows again.

Results are appended to a plain Parquet table, stamped with the time of the
batch, and an invoice's current row is its latest.  Older rows stay as a history of
how an invoice looked before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.config import DEFAULT_POLICY, Policy, hot_share
from billtide.operators.invoices import INVOICE_PERIODS_SQL, classify
from billtide.operators.joins import find_hot_keys, join_on_key
from billtide.operators.payments import payment_rollup
from billtide.sources import lake
from billtide.sources.conform import conform_settings
from billtide.sources.tables import PAYMENTS_SCHEMA

def payment_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw payment extracts arriving as Parquet files under ``landing``."""
    reader = spark.readStream.schema(PAYMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


INVOICE_BLOCK = 1_000_000  # invoice ids per folder of the stored payments and invoice attributes
BROADCAST_CHANGES = 1_000_000  # changed invoices per micro-batch up to which they are broadcast


def _block(c):
    return F.floor(c / F.lit(INVOICE_BLOCK)).cast("bigint")


def _append(rows: DataFrame, table: str, *folders: str) -> None:
    rows.write.mode("append").partitionBy(*folders).parquet(table)


def stored_payments(spark: SparkSession, table: str) -> DataFrame | None:
    """All positive payments that micro-batches have stored, copies included."""
    return spark.read.parquet(f"{table}/payments") if lake.exists(spark, f"{table}/payments/_SUCCESS") else None


def _changed_rollup(batch: DataFrame, table: str) -> DataFrame:
    """Store a batch's payments; the complete new rollup of every invoice that it touches."""
    positive = batch.filter(F.col("amount") > 0).select(
        "invoice_id", "payment_id", "paid_at", "operator_id", "amount", _block(F.col("invoice_id")).alias("invoice_block"))
    if positive.isEmpty():
        return payment_rollup(batch)
    _append(positive.repartition("invoice_block", F.pmod("payment_id", F.lit(8))), f"{table}/payments", "invoice_block")
    touched = positive.select("invoice_block", "invoice_id").distinct()
    if touched.count() <= BROADCAST_CHANGES:
        touched = F.broadcast(touched)
    return payment_rollup(stored_payments(batch.sparkSession, table).join(touched, ["invoice_block", "invoice_id"], "left_semi"))


def _write_changes(changes: DataFrame, table: str) -> None:
    _append(changes.withColumn("written", F.lit(lake.run_id())), f"{table}/rows")


def current_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest row of every invoice, or None before the first run."""
    if not lake.exists(spark, f"{table}/rows/_SUCCESS"):
        return None
    rows = spark.read.parquet(f"{table}/rows")
    columns = [c for c in rows.columns if c != "written"]
    return rows.groupBy("invoice_id").agg(F.max_by(F.struct(*columns), "written").alias("latest")).select("latest.*")


def _run_batches(payments: DataFrame, checkpoint: str, apply) -> None:
    query = (payments.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, _: apply(batch)).trigger(availableNow=True).start())
    query.awaitTermination()


def run_payment_rollup(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every extract now in ``landing`` (resuming from ``checkpoint``); return the table."""
    def upsert(batch: DataFrame) -> None:
        _write_changes(_changed_rollup(batch, table), table)

    _run_batches(payment_stream(spark, landing, max_files_per_trigger), checkpoint, upsert)
    rows = current_rows(spark, table)
    return payment_rollup(spark.createDataFrame([], PAYMENTS_SCHEMA)) if rows is None else rows


def invoice_attributes(spark: SparkSession, invoices: DataFrame, raw_settings: DataFrame, table: str) -> DataFrame:
    """Each invoice's customer, issue date, status and cutoff as they are now, stored anew for each run.

    The table is partitioned by blocks of invoice ids, so a micro-batch that
    touches a few invoices reads only their blocks (dynamic partition pruning).
    Accounts with a large share of the invoices are joined apart from the rest.
    """
    settings = conform_settings(raw_settings).select("customer_id", "cutoff_days")
    rows = invoices.select("invoice_id", "customer_id", "issued_on", "status")
    hot = find_hot_keys(rows.select("customer_id"), "customer_id", hot_share(spark))
    attributes = join_on_key(rows, settings, "customer_id", "left", hot).withColumn("invoice_block", _block(F.col("invoice_id")))
    return lake.written(attributes.repartition("invoice_block", F.pmod("invoice_id", F.lit(8))), f"{table}/invoice_attributes", ["invoice_block"])


def _classified(rows: DataFrame, policy: Policy) -> DataFrame:
    return classify(rows, policy).select(
        "invoice_id", "customer_id", "first_paid_on", F.col("days_to_pay").cast("int"),
        F.col("amount_paid").cast("decimal(22,2)"), "period")


def _all_periods(spark: SparkSession, attributes: DataFrame, table: str, policy: Policy) -> DataFrame:
    """Periods of all invoices from the payments stored so far; without any, PENDING or NO_PAYMENT."""
    payments = stored_payments(spark, table)
    if payments is None:
        rows = attributes.withColumns({"first_paid_at": F.lit(None).cast("timestamp_ntz"), "amount_paid": F.lit(None).cast("decimal(22,2)")})
    else:
        rows = attributes.join(payment_rollup(payments), "invoice_id", "left")
    return _classified(rows, policy)


def _period_changes(changed: DataFrame, attributes: DataFrame, policy: Policy) -> DataFrame:
    """Periods of the invoices whose rollup changed; only their blocks of the attributes are read."""
    changed = changed.withColumn("invoice_block", _block(F.col("invoice_id")))
    return _classified(attributes.join(changed, ["invoice_block", "invoice_id"]), policy)


def run_period_upsert(spark: SparkSession, invoices: DataFrame, raw_settings: DataFrame, landing: str,
                      table: str, checkpoint: str, max_files_per_trigger: int | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keep each invoice's payment period current as payment extracts stream in.

    A run first follows the invoices and settings: it writes every invoice whose
    row is new or has changed since the last run, so invoices without payments
    are present from the start.  Each micro-batch then rewrites the invoices that its payments touch.
    """
    attributes = invoice_attributes(spark, invoices, raw_settings, table)
    rows, known = _all_periods(spark, attributes, table, policy), current_rows(spark, table)
    if known is not None:
        rows = rows.subtract(known.select(rows.columns))
    _write_changes(rows, table)

    def upsert(batch: DataFrame) -> None:
        _write_changes(_period_changes(_changed_rollup(batch, table), attributes, policy), table)

    _run_batches(payment_stream(spark, landing, max_files_per_trigger), checkpoint, upsert)
    return current_rows(spark, table)


# Reference SQL: once every extract has arrived, the period table equals the
# batch classification of every invoice.
INVOICE_PERIOD_UPSERT_SQL = "SELECT invoice_id, customer_id, first_paid_on, days_to_pay, amount_paid, period " \
    "FROM (" + INVOICE_PERIODS_SQL + ")"
