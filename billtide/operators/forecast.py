"""Monthly snapshots for forecasting which customers will lose their service.

A snapshot shows a customer's payment record as it was known on the first day
of a month, and whether service was lost in the days that followed.  Unlike
the churn label, which is a rule on the features, the outcome here is what
really happened, so forecasts can be tested against it.

Plan: payments are reduced to one date per invoice and month, invoices meet
them once, and every invoice is counted into the twelve snapshots that see it.
That aggregate is partially combined before its shuffle, so an account with
very many invoices sends one row per task and snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.operators.invoices import billable
from billtide.sources.conform import CURRENT_SETTINGS_CTE, current_settings, unique_payments
from billtide.sources.tables import BillingTables

HORIZON_DAYS = 90
FIRST_SNAPSHOT, LAST_SNAPSHOT = dt.date(2023, 1, 1), dt.date(2025, 8, 1)
MIN_INVOICES = 3

RECORD_COLUMNS = ("invoice_count", "unpaid_count", "unpaid_total", "recent_unpaid_count", "mean_days_to_pay",
                  "days_since_payment")


def _payment_dates(payments: DataFrame) -> DataFrame:
    """Per invoice: its first payment date, and the last payment date of each month that has one."""
    paid = payments.filter(F.col("amount") > 0).select("payment_id", "invoice_id", F.to_date("paid_at").alias("day"))
    months = unique_payments(paid).groupBy("invoice_id", F.trunc("day", "month").alias("month")) \
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return months.groupBy("invoice_id").agg(F.min("first").alias("first_paid"), F.collect_list("last").alias("paid_days"))


def forecast_samples(tables: BillingTables, first: dt.date = FIRST_SNAPSHOT, last: dt.date = LAST_SNAPSHOT,
                     horizon: int = HORIZON_DAYS) -> DataFrame:
    """Payment record of each customer on each month's first day, and whether service was lost within ``horizon`` days.

    ``first`` and ``last`` are first days of months.  A snapshot counts the
    billable invoices of the twelve months before it and the payments made by
    then; it leaves out customers with fewer than three such invoices and those
    whose service was already lost, or lost at an unknown time.
    """
    snapshot = F.col("snapshot")
    month = F.trunc("issued_on", "month")
    seen_by = F.sequence(F.greatest(F.add_months(month, 1), F.lit(first)), F.least(F.add_months(month, 12), F.lit(last)),
                         F.expr("interval 1 month"))
    window = (F.col("issued_on") < F.lit(last)) & (F.col("issued_on") >= F.add_months(F.lit(first), -12))
    rows = tables.invoices.filter(billable() & window).select("invoice_id", "customer_id", "issued_on", "total") \
        .join(_payment_dates(tables.payments), "invoice_id", "left") \
        .select("customer_id", "issued_on", "total", "first_paid", "paid_days", F.explode(seen_by).alias("snapshot"))
    paid = F.coalesce(F.col("first_paid") < snapshot, F.lit(False))
    record = rows.groupBy("snapshot", "customer_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.count_if(~paid).alias("unpaid_count"),
        F.coalesce(F.sum(F.when(~paid, F.col("total"))), F.lit(0)).cast("decimal(22,2)").alias("unpaid_total"),
        F.count_if(~paid & (F.col("issued_on") >= F.add_months(snapshot, -3))).alias("recent_unpaid_count"),
        F.avg(F.when(paid, F.datediff("first_paid", "issued_on"))).alias("mean_days_to_pay"),
        F.max(F.array_max(F.filter("paid_days", lambda day: day < snapshot))).alias("last_paid"),
    ).filter(F.col("invoice_count") >= MIN_INVOICES)

    customers = tables.customers.select("customer_id", "status").join(
        current_settings(tables).select("customer_id", "retired_on", F.to_date("suspended_at").alias("suspended_on")),
        "customer_id", "left")
    status, retired, suspended = F.col("status"), F.col("retired_on"), F.col("suspended_on")
    gone = ((retired < snapshot) | ((status == "SUSPENDED") & (suspended.isNull() | (suspended < snapshot)))
            | ((status == "RETIRED") & retired.isNull()))
    within = lambda day: F.coalesce((day >= snapshot) & (day < F.date_add(snapshot, horizon)), F.lit(False))
    return record.join(customers, "customer_id").filter(~F.coalesce(gone, F.lit(False))).select(
        "snapshot", "customer_id", *RECORD_COLUMNS[:-1], F.datediff(snapshot, "last_paid").alias("days_since_payment"),
        (within(retired) | within(suspended)).cast("int").alias("lost"))


# Reference SQL of the samples with their default snapshots and horizon.
FORECAST_SAMPLES_SQL = f"""WITH {CURRENT_SETTINGS_CTE},
snapshots AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-08-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot),
paid AS (
  SELECT DISTINCT payment_id, invoice_id, CAST(paid_at AS DATE) AS day FROM payments WHERE amount > 0),
seen AS (
  SELECT t.snapshot, i.invoice_id, i.customer_id, i.issued_on, i.total, min(p.day) AS first_paid, max(p.day) AS last_paid
  FROM snapshots t
  JOIN invoices i ON i.issued_on < t.snapshot AND i.issued_on >= t.snapshot - INTERVAL 12 MONTH
    AND i.total > 0 AND i.status <> 'VOID'
  LEFT JOIN paid p ON p.invoice_id = i.invoice_id AND p.day < t.snapshot
  GROUP BY ALL),
record AS (
  SELECT snapshot, customer_id, count(*) AS invoice_count, count(*) FILTER (first_paid IS NULL) AS unpaid_count,
         coalesce(sum(total) FILTER (first_paid IS NULL), 0) AS unpaid_total,
         count(*) FILTER (first_paid IS NULL AND issued_on >= snapshot - INTERVAL 3 MONTH) AS recent_unpaid_count,
         avg(first_paid - issued_on) AS mean_days_to_pay, snapshot - max(last_paid) AS days_since_payment
  FROM seen GROUP BY snapshot, customer_id HAVING count(*) >= 3)
SELECT r.*, CASE WHEN s.retired_on >= snapshot AND s.retired_on < snapshot + 90
                   OR CAST(s.suspended_at AS DATE) >= snapshot AND CAST(s.suspended_at AS DATE) < snapshot + 90
                 THEN 1 ELSE 0 END AS lost
FROM record r JOIN customers c USING (customer_id) LEFT JOIN current_settings s USING (customer_id)
WHERE NOT coalesce(s.retired_on < snapshot, false)
  AND NOT (coalesce(c.status, '') = 'SUSPENDED' AND coalesce(s.suspended_at < snapshot, true))
  AND NOT (coalesce(c.status, '') = 'RETIRED' AND s.retired_on IS NULL)"""
