"""Monthly change of billed revenue, explained by what customers did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.operators.invoices import billable, billable_sql
from billtide.sources.tables import BillingTables

MONEY = "decimal(22,2)"
CHANGES = ("new_revenue", "returned_revenue", "grown_revenue", "shrunk_revenue", "lost_revenue")


def revenue_bridge(tables: BillingTables) -> DataFrame:
    """Opening revenue, the changes by kind of customer, and closing revenue, for every month from first to last.

    Invoices are summed per customer and month first, so an account with many invoices is one row a month.  Each customer's
    months are then compared with the month before.
    """
    month = F.year("issued_on") * 12 + F.month("issued_on") - 1
    monthly = (tables.invoices.where(billable()).groupBy("customer_id", month.alias("month")).agg(F.sum("total").alias("revenue")))
    history = Window.partitionBy("customer_id").orderBy("month")
    steps = monthly.withColumns({"before": F.lag(F.struct("month", "revenue")).over(history), "next": F.lead("month").over(history)})
    revenue, before = F.col("revenue"), F.col("before")
    first, follows = before.isNull(), before["month"] == F.col("month") - 1
    change = revenue - before["revenue"]
    kind = (F.when(first, "new_revenue").when(~follows, "returned_revenue").when(change > 0, "grown_revenue").when(change < 0, "shrunk_revenue"))
    now = F.struct("month", kind.alias("kind"), F.when(~first & follows, change).otherwise(revenue).cast(MONEY).alias("change"), revenue.cast(MONEY).alias("closing"))
    lost = F.struct((F.col("month") + 1).alias("month"), F.lit("lost_revenue").alias("kind"), (-revenue).cast(MONEY).alias("change"), F.lit(0).cast(MONEY).alias("closing"))
    left = F.coalesce(F.col("next") != F.col("month") + 1, F.lit(True))
    changes = steps.select(F.inline(F.when(left, F.array(now, lost)).otherwise(F.array(now))))

    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)
    sums = changes.groupBy("month").agg(total("closing").alias("closing_revenue"),
                                        *(total(F.when(F.col("kind") == c, F.col("change"))).alias(c) for c in CHANGES),
                                        *(F.count_if(F.col("kind") == f"{c}_revenue").alias(f"{c}_customers") for c in ("new", "returned", "lost")))
    # Nobody can have left in the month after the last, which the calendar leaves out.
    calendar = monthly.agg(F.min("month").alias("low"), F.max("month").alias("high")).select(F.explode(F.sequence("low", "high")).alias("month"))
    rows = calendar.join(sums, "month", "left").fillna(0)
    opening = F.col("closing_revenue") - sum(F.col(c) for c in CHANGES)
    return rows.select(F.format_string("%04d-%02d", F.expr("month div 12").cast("int"), F.col("month") % 12 + 1).alias("month"), opening.cast(MONEY).alias("opening_revenue"),
                       *CHANGES, "closing_revenue", "new_customers", "returned_customers", "lost_customers").orderBy("month")


REVENUE_BRIDGE_SQL = f"""
WITH monthly AS (
  SELECT customer_id, date_trunc('month', issued_on)::DATE AS m, sum(total) AS r FROM invoices WHERE {billable_sql()} GROUP BY ALL),
firsts AS (SELECT customer_id, min(m) AS first FROM monthly GROUP BY customer_id),
calendar AS (SELECT unnest(generate_series((SELECT min(m) FROM monthly), (SELECT max(m) FROM monthly), INTERVAL 1 MONTH))::DATE AS m),
pairs AS (
  SELECT a.m, customer_id, a.r AS now, b.r AS before FROM monthly a JOIN monthly b USING (customer_id) WHERE a.m = b.m + INTERVAL 1 MONTH
  UNION ALL
  SELECT m, customer_id, r, 0 FROM monthly a WHERE NOT EXISTS (FROM monthly b WHERE b.customer_id = a.customer_id AND b.m = a.m - INTERVAL 1 MONTH)
  UNION ALL
  SELECT (m + INTERVAL 1 MONTH)::DATE, customer_id, 0, r FROM monthly a
  WHERE NOT EXISTS (FROM monthly b WHERE b.customer_id = a.customer_id AND b.m = a.m + INTERVAL 1 MONTH))
SELECT strftime(c.m, '%Y-%m') AS month, coalesce(sum(before), 0) AS opening_revenue,
  coalesce(sum(now) FILTER (before = 0 AND first = c.m), 0) AS new_revenue,
  coalesce(sum(now) FILTER (before = 0 AND first < c.m), 0) AS returned_revenue,
  coalesce(sum(now - before) FILTER (before > 0 AND now > before), 0) AS grown_revenue,
  coalesce(sum(now - before) FILTER (now > 0 AND now < before), 0) AS shrunk_revenue,
  coalesce(-sum(before) FILTER (now = 0), 0) AS lost_revenue, coalesce(sum(now), 0) AS closing_revenue,
  count(*) FILTER (before = 0 AND first = c.m) AS new_customers, count(*) FILTER (before = 0 AND first < c.m) AS returned_customers,
  count(*) FILTER (now = 0 AND before > 0) AS lost_customers
FROM calendar c LEFT JOIN (pairs JOIN firsts USING (customer_id)) p ON p.m = c.m GROUP BY c.m ORDER BY 1
"""
