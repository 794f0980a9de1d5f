"""What customers owe, and where collected amounts disagree with the payments on record.

Both reports net refunds against payments, each payment_id once, and aggregate
payments per invoice before the join, so the join carries one row per invoice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.sources.conform import unique_payments
from billtide.sources.tables import BillingTables

MONEY = "decimal(22,2)"

#: Column of the report, and the days overdue from which and to which it counts.
AGES = (("not_due", None, 0), ("days_1_30", 1, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90), ("days_over_90", 91, None))


def receivables_aging(tables: BillingTables, as_of: dt.date) -> DataFrame:
    """Open balances of each customer at ``as_of``, by days past the due date."""
    due = tables.payments.filter(F.to_date("paid_at") <= F.lit(as_of)).select("payment_id", "invoice_id", "amount")
    paid = unique_payments(due).groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    balance = (F.col("total") - F.coalesce("paid", F.lit(0))).cast(MONEY)
    open_ = (tables.invoices.filter((F.col("status") == "UNPAID") & (F.col("issued_on") <= F.lit(as_of)))
             .select("invoice_id", "customer_id", "due_on", "total").join(paid, "invoice_id", "left")
             .select("customer_id", "due_on", balance.alias("balance"), F.datediff(F.lit(as_of), "due_on").alias("age")).filter("balance > 0"))

    def total(where):
        return F.coalesce(F.sum(F.when(where, F.col("balance"))), F.lit(0)).cast(MONEY)

    def within(low: int | None, high: int | None):
        return (F.lit(True) if low is None else F.col("age") >= low) & (F.lit(True) if high is None else F.col("age") <= high)

    return open_.groupBy("customer_id").agg(
        F.count("*").alias("open_invoices"), F.sum("balance").cast(MONEY).alias("owed"),
        *[total(within(low, high)).alias(name) for name, low, high in AGES],
        total(F.col("due_on").isNull()).alias("no_due_date"), F.min("due_on").alias("oldest_due_on"))


def reconcile_collections(tables: BillingTables) -> DataFrame:
    """Invoices whose collected amount differs from their payments and refunds."""
    amount = F.col("amount")
    known = (unique_payments(tables.payments.select("payment_id", "invoice_id", "amount")).groupBy("invoice_id")
             .agg(F.sum(F.when(amount > 0, amount)).alias("received"), F.sum(F.when(amount < 0, amount)).alias("refunded")))
    rows = tables.invoices.select("invoice_id", "customer_id", "status", "total", "collected").join(known, "invoice_id", "full_outer")
    money = {c: F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("received", "refunded")}
    difference = F.coalesce("collected", F.lit(0)) - F.col("received") - F.col("refunded")
    return rows.withColumns(money).withColumn("difference", difference.cast(MONEY)).filter("difference != 0")


RECEIVABLES_AGING_SQL = """
WITH paid AS (
  SELECT invoice_id, sum(amount) AS paid FROM (SELECT DISTINCT payment_id, invoice_id, amount, paid_at FROM payments)
  WHERE paid_at < DATE '2025-11-16' GROUP BY invoice_id),
open AS (
  SELECT customer_id, due_on, total - coalesce(paid, 0) AS balance, DATE '2025-11-15' - due_on AS age
  FROM invoices LEFT JOIN paid USING (invoice_id) WHERE status = 'UNPAID' AND issued_on <= DATE '2025-11-15')
SELECT customer_id, count(*) AS open_invoices, sum(balance) AS owed,
  coalesce(sum(balance) FILTER (age <= 0), 0) AS not_due,
  coalesce(sum(balance) FILTER (age BETWEEN 1 AND 30), 0) AS days_1_30,
  coalesce(sum(balance) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
  coalesce(sum(balance) FILTER (age BETWEEN 61 AND 90), 0) AS days_61_90,
  coalesce(sum(balance) FILTER (age > 90), 0) AS days_over_90,
  coalesce(sum(balance) FILTER (due_on IS NULL), 0) AS no_due_date, min(due_on) AS oldest_due_on
FROM open WHERE balance > 0 GROUP BY customer_id
"""

RECONCILE_COLLECTIONS_SQL = """
WITH known AS (
  SELECT invoice_id, coalesce(sum(amount) FILTER (amount > 0), 0) AS received, coalesce(sum(amount) FILTER (amount < 0), 0) AS refunded
  FROM (SELECT DISTINCT payment_id, invoice_id, amount FROM payments) GROUP BY invoice_id),
rows AS (
  SELECT invoice_id, customer_id, status, total, collected, coalesce(received, 0) AS received, coalesce(refunded, 0) AS refunded
  FROM invoices FULL JOIN known USING (invoice_id))
SELECT *, coalesce(collected, 0) - received - refunded AS difference FROM rows WHERE coalesce(collected, 0) - received - refunded != 0
"""
