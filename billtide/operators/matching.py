"""Find the open invoice that a payment was probably meant for, when the invoice it names doesn't exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.operators.credits import open_invoices
from billtide.sources.conform import orphan_payments, unique_payments
from billtide.sources.tables import BillingTables

#: An invoice issued longer before the payment isn't taken for its purpose.
WITHIN_DAYS = 90


def take_latest_invoice(payments: DataFrame, debts: DataFrame, owner: str | None = None) -> DataFrame:
    """``payments`` with ``match``: the latest invoice of the same balance, issued by that day, that no earlier payment took.

    With ``owner``, that column must be equal too.  On a time line, an invoice opens a bracket and a payment closes the last
    one that is open.  Brackets belong together when they lie at the same depth with none of that depth between, so two running
    orders find all pairs.  Depth is summed by month first, as one price can stand on a large share of all invoices.
    """
    same = ["amount", *([owner] if owner else [])]
    closing = payments.select(*same, F.to_date("paid_at").alias("day"), F.lit(-1).alias("step"), F.col("paid_at").alias("time"), F.col("payment_id").alias("id"),
                              F.struct(*payments.columns).alias("payment"))
    opening = (debts.withColumnRenamed("balance", "amount").join(payments.select(*same).distinct(), same, "left_semi")
               .select(*same, F.col("issued_on").alias("day"), F.lit(1).alias("step"), F.lit(None).cast("timestamp_ntz").alias("time"), F.col("invoice_id").alias("id"),
                       F.struct("invoice_id", "customer_id", "issued_on").alias("invoice")))
    line = opening.unionByName(closing, allowMissingColumns=True).withColumn("month", F.trunc("day", "month"))
    order = ["day", F.desc("step"), "time", "id"]
    months = line.groupBy(*same, "month").agg(F.sum("step").alias("steps")).withColumn(
        "earlier", F.sum("steps").over(Window.partitionBy(*same).orderBy("month")) - F.col("steps"))
    inside = F.sum("step").over(Window.partitionBy(*same, "month").orderBy(*order))
    depth = F.col("earlier") + inside + F.when(F.col("step") < 0, 1).otherwise(0)
    placed = line.join(months, [*same, "month"]).withColumn("depth", depth)
    before = F.lag("invoice").over(Window.partitionBy(*same, "depth").orderBy(*order))
    return placed.withColumn("match", before).where("step < 0").select("payment.*", "match")


def match_orphan_payments(tables: BillingTables, within_days: int = WITHIN_DAYS) -> DataFrame:
    """Every payment whose invoice doesn't exist, with the open invoice it probably belongs to, if there is one.

    The amount must equal what the invoice still lacks.  Payments that name a customer choose first, among that
    customer's invoices; those that name none choose among all that are left.  No invoice is given twice.
    """
    lost = orphan_payments(unique_payments(tables.payments.where("amount > 0")), tables.invoices).select(
        "payment_id", F.col("invoice_id").alias("missing_invoice_id"), F.col("customer_id").alias("payer_id"), "paid_at", F.col("amount").cast("decimal(22,2)").alias("amount"))
    debts = open_invoices(tables).withColumn("payer_id", F.col("customer_id"))
    days = F.datediff("paid_at", "match.issued_on")
    in_time = lambda rows: rows.withColumn("match", F.when(days <= within_days, F.col("match")))
    named = in_time(take_latest_invoice(lost.where("payer_id is not null"), debts, "payer_id"))
    left = debts.join(named.select("match.invoice_id"), "invoice_id", "left_anti")
    nameless = in_time(take_latest_invoice(lost.where("payer_id is null"), left))
    return named.unionByName(nameless).select("payment_id", "missing_invoice_id", "paid_at", "amount", "match.invoice_id", F.coalesce("payer_id", "match.customer_id").alias("customer_id"),
                                              "match.issued_on", days.alias("days_after_issue"))
