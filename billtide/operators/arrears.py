"""Unbroken spells in which customers were in arrears."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.operators.customers import LIFETIME_FACTS_CTE, lifetime_facts
from billtide.sources.tables import BillingTables

MONEY = "decimal(22,2)"


def arrears_episodes(tables: BillingTables, as_of: dt.date) -> DataFrame:
    """Every run of days on which a customer had at least one invoice in arrears, with its highest debt.

    An invoice is in arrears from the day after its cutoff to the day before its first payment, or to ``as_of`` while it is
    unpaid.  Only the days on which a customer's arrears change are kept, all invoices of a day in one row, so an account with
    a large share of invoices has no more rows than days.
    """
    paid = F.col("first_paid_on")
    last = F.when(paid.isNotNull(), F.least(F.date_sub(paid, 1), F.lit(as_of))).when(F.col("status") == "UNPAID", F.lit(as_of))
    late = (lifetime_facts(tables).where(F.col("issued_on") <= F.lit(as_of))
            .select("customer_id", "total", F.date_add("cutoff_date", 1).alias("first"), last.alias("last")).where("first <= last"))
    step = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("open"), (F.col("total") * sign).cast(MONEY).alias("debt"))
    changes = (late.select("customer_id", F.inline(F.array(step(F.col("first"), 1), step(F.date_add("last", 1), -1))))
               .groupBy("customer_id", "day").agg(F.sum("open").alias("change"), F.count_if(F.col("open") == 1).alias("begun"), F.sum("debt").alias("debt")))
    days = Window.partitionBy("customer_id").orderBy("day")
    running = changes.withColumns({"before": F.sum("change").over(days) - F.col("change"), "debt": F.sum("debt").over(days)})
    episodes = running.withColumn("episode", F.count_if(F.col("before") == 0).over(days)).groupBy("customer_id", "episode").agg(
        F.min("day").alias("started_on"), F.date_sub(F.max("day"), 1).alias("last"), F.sum("begun").alias("invoice_count"), F.max("debt").cast(MONEY).alias("peak_debt"))
    return episodes.select("customer_id", "started_on", F.nullif("last", F.lit(as_of)).alias("ended_on"),
                           (F.datediff("last", "started_on") + 1).alias("days"), "invoice_count", "peak_debt")


ARREARS_EPISODES_SQL = f"""
WITH {LIFETIME_FACTS_CTE},
late AS (
  SELECT invoice_id, customer_id, total, issued_on + cutoff_days + 1 AS a,
         CASE WHEN first_paid_on IS NOT NULL THEN least(first_paid_on - 1, DATE '2025-11-15') WHEN status = 'UNPAID' THEN DATE '2025-11-15' END AS b
  FROM lifetime WHERE issued_on <= DATE '2025-11-15'),
days AS (
  SELECT customer_id, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day, invoice_id, total FROM late WHERE a <= b),
debts AS (SELECT customer_id, day, sum(total) AS debt FROM days GROUP BY ALL),
runs AS (SELECT *, day - (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INT AS run FROM debts),
episodes AS (SELECT customer_id, min(day) AS started_on, max(day) AS ended_on, max(debt) AS peak_debt FROM runs GROUP BY customer_id, run)
SELECT e.customer_id, started_on, nullif(ended_on, DATE '2025-11-15') AS ended_on, ended_on - started_on + 1 AS days, count(*) AS invoice_count, peak_debt
FROM episodes e JOIN late l ON l.customer_id = e.customer_id AND a <= b AND a BETWEEN started_on AND ended_on GROUP BY ALL
"""
