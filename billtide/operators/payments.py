"""Per-invoice payment rollup.

Only positive payments count: refunds and zero amounts are ignored, not
netted.  Repeated extract rows share a payment_id and count once.  The rollup
keeps the earliest payment time, the exact decimal sum and the lowest
operator id (not necessarily the first payment's operator).

Plan: copies are removed after a shuffle on payment_id, whose values are
unique, so its tasks are balanced whatever the invoices look like; the
per-invoice aggregate then runs partially before its own shuffle, so even an
invoice with a very large number of payments sends one partial row per task.
The second shuffle carries about one row per invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.sources.conform import unique_payments
from billtide.sources.tables import BillingTables

ROLLUP_COLUMNS = ("invoice_id", "first_paid_at", "amount_paid", "operator_id")


def payment_rollup(payments: DataFrame, first_operator: bool = False) -> DataFrame:
    """One row per invoice with at least one positive payment.

    ``first_operator`` adds ``first_operator_id``, who took the earliest payment
    (of payments at the same time, the one with the lowest payment_id).
    """
    earliest = F.min(F.struct("paid_at", "payment_id", "operator_id")).getField("operator_id")
    positive = (payments
                .filter(F.col("amount") > 0)
                .select("invoice_id", "payment_id", "paid_at", "operator_id", "amount"))
    return (unique_payments(positive)
            .groupBy("invoice_id")
            .agg(F.min("paid_at").alias("first_paid_at"),
                 F.sum("amount").alias("amount_paid"),
                 F.min("operator_id").alias("operator_id"),
                 *([earliest.alias("first_operator_id")] if first_operator else [])))


def rollup_of(tables: BillingTables) -> DataFrame:
    """Payment rollup of a bundle, built once."""
    return tables.memo("rollup", lambda: payment_rollup(tables.payments))


# Reference SQL of the rollup over the raw payments table.
ROLLUP_CTE = """rollup AS (
  SELECT invoice_id, min(paid_at) AS first_paid_at, sum(amount) AS amount_paid,
         min(operator_id) AS operator_id
  FROM (SELECT DISTINCT payment_id, invoice_id, paid_at, operator_id, amount
        FROM payments WHERE amount > 0)
  GROUP BY invoice_id
)"""

PAYMENT_ROLLUP_SQL = f"WITH {ROLLUP_CTE} SELECT * FROM rollup"
