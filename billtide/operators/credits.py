"""Settle open invoices with money that customers have paid too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billtide.sources.conform import unique_payments
from billtide.sources.tables import BillingTables

MONEY = "decimal(22,2)"
#: Running sums are taken within blocks of so many invoice ids, and over the blocks.
BLOCK_IDS = 100_000


def customer_credits(tables: BillingTables) -> DataFrame:
    """Money received beyond what was billed, per invoice and customer; the customer is null if no record names one."""
    paid = unique_payments(tables.payments.select("payment_id", "invoice_id", "customer_id", "amount"))
    invoices = tables.invoices.select("invoice_id", F.col("customer_id").alias("owner"), "status", "total")
    of_invoice = paid.groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    billed = F.when((F.col("status") == "VOID") | (F.col("total") < 0), 0).otherwise(F.col("total"))
    known = of_invoice.join(invoices, "invoice_id").select(F.col("owner").alias("customer_id"), "invoice_id", (F.col("paid") - billed).alias("credit"))
    deleted = (paid.join(invoices, "invoice_id", "left_anti").groupBy("customer_id", "invoice_id").agg(F.sum("amount").alias("credit")))
    return known.unionByName(deleted).where("credit > 0").select("customer_id", "invoice_id", F.col("credit").cast(MONEY).alias("credit"))


def open_invoices(tables: BillingTables) -> DataFrame:
    """Unpaid invoices and what each still lacks, refunds netted."""
    paid = unique_payments(tables.payments.select("payment_id", "invoice_id", "amount")).groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    return (tables.invoices.where("status = 'UNPAID' and total > 0").select("invoice_id", "customer_id", "issued_on", "total").join(paid, "invoice_id", "left")
            .select("customer_id", "invoice_id", "issued_on", (F.col("total") - F.coalesce("paid", F.lit(0))).cast(MONEY).alias("balance")).where("balance > 0"))


def _on_a_line(rows: DataFrame, block: Column, order: tuple[str, ...], amount: str) -> DataFrame:
    """Lay a customer's amounts end to end: ``low`` and ``high`` of each, and those of its block.

    Summing blocks first keeps an account with a large share of rows from being sorted in one task.
    """
    rows = rows.withColumn("block", block)
    sums = rows.groupBy("customer_id", "block").agg(F.sum(amount).alias("block sum"))
    blocks = sums.withColumn("block high", F.sum("block sum").over(Window.partitionBy("customer_id").orderBy("block")))
    placed = rows.join(blocks, ["customer_id", "block"])
    inside = F.sum(amount).over(Window.partitionBy("customer_id", "block").orderBy(*order))
    low = F.col("block high") - F.col("block sum")
    return placed.withColumns({"high": (low + inside).cast(MONEY), "block low": low.cast(MONEY)}).withColumns(
        {"low": (F.col("high") - F.col(amount)).cast(MONEY), "block high": F.col("block high").cast(MONEY)})


def apply_credits(credits: DataFrame, debts: DataFrame) -> DataFrame:
    """Let each customer's credits, lowest invoice first, settle its open invoices, oldest first, as far as they go.

    Credits and debts are laid end to end on one line of money for each customer: where a credit and a debt overlap, the one
    pays the other.  The line is cut at the months of the debts, and within a month at all ends of credits and debts, so no pairs that
    don't meet are formed.
    """
    paying = _on_a_line(credits.where("customer_id is not null"), F.expr(f"invoice_id div {BLOCK_IDS}"), ("invoice_id",), "credit")
    owing = _on_a_line(debts, F.trunc("issued_on", "month"), ("issued_on", "invoice_id"), "balance")
    months = owing.select("customer_id", "block", "block low", "block high").distinct()
    pieces = (paying.select("customer_id", "invoice_id", "low", "high").join(months, "customer_id").where("low < `block high` and high > `block low`")
              .select("customer_id", "block", "block low", F.least("high", "block high").alias("at"), F.col("invoice_id").alias("from_invoice_id"),
                      F.lit(None).cast("struct<invoice_id: bigint, high: decimal(22,2)>").alias("debt")))
    ends = pieces.unionByName(owing.select("customer_id", "block", "block low", F.col("high").alias("at"), F.lit(None).cast("long").alias("from_invoice_id"),
                                           F.struct("invoice_id", "high").alias("debt")))
    cuts = ends.groupBy("customer_id", "block", "block low", "at").agg(F.max("from_invoice_id").alias("from_invoice_id"), F.max("debt").alias("debt"))
    line = Window.partitionBy("customer_id", "block").orderBy("at")
    ahead = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    met = cuts.select("customer_id", F.first("from_invoice_id", ignorenulls=True).over(ahead).alias("from_invoice_id"), F.first("debt", ignorenulls=True).over(ahead).alias("debt"),
                      "at", (F.col("at") - F.coalesce(F.lag("at").over(line), "block low")).cast(MONEY).alias("amount"))
    return met.where("from_invoice_id is not null and debt is not null").select(
        "customer_id", "from_invoice_id", F.col("debt.invoice_id").alias("to_invoice_id"), "amount", (F.col("debt.high") - F.col("at")).cast(MONEY).alias("still_owed"))


APPLY_CREDITS_SQL = """
WITH paid AS (SELECT DISTINCT payment_id, invoice_id, customer_id, amount FROM payments),
sums AS (SELECT invoice_id, sum(amount) AS paid FROM paid GROUP BY 1),
credits AS (
  SELECT customer_id, invoice_id, paid - CASE WHEN status = 'VOID' OR total < 0 THEN 0 ELSE total END AS credit FROM invoices JOIN sums USING (invoice_id)
  UNION ALL
  SELECT customer_id, invoice_id, sum(amount) FROM paid WHERE invoice_id NOT IN (SELECT invoice_id FROM invoices) AND customer_id IS NOT NULL GROUP BY ALL),
debts AS (
  SELECT customer_id, invoice_id, issued_on, total - coalesce(paid, 0) AS balance FROM invoices LEFT JOIN sums USING (invoice_id)
  WHERE status = 'UNPAID' AND total > 0),
c AS (SELECT *, sum(credit) OVER (PARTITION BY customer_id ORDER BY invoice_id) AS high FROM credits WHERE credit > 0),
d AS (SELECT *, sum(balance) OVER (PARTITION BY customer_id ORDER BY issued_on, invoice_id) AS high FROM debts WHERE balance > 0)
SELECT c.customer_id, c.invoice_id AS from_invoice_id, d.invoice_id AS to_invoice_id,
  least(c.high, d.high) - greatest(c.high - credit, d.high - balance) AS amount, d.high - least(c.high, d.high) AS still_owed
FROM c JOIN d ON c.customer_id = d.customer_id AND c.high > d.high - balance AND d.high > c.high - credit
"""
