"""How long customers take to pay: quantiles per zone, for each month and the year up to it.

Invoices are first counted per zone, month and number of days.  That table is small however many invoices there are, and months
merge by adding counts, so quantiles over any span come from it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.operators.invoices import FACTS_CTE, billable, billable_sql

SPAN_MONTHS = 12


def count_delays(facts: DataFrame) -> DataFrame:
    """Paid invoices by ``zone`` (null: unknown), issue ``month`` and days from issue to first payment."""
    return (facts.where(billable() & F.col("days_to_pay").isNotNull())
            .groupBy("zone", F.trunc("issued_on", "month").alias("month"), "days_to_pay").agg(F.count("*").alias("invoices")))


def delay_quantiles(counts: DataFrame, span: int = SPAN_MONTHS) -> DataFrame:
    """Median and 90th percentile of the days to pay, of each month's invoices and of those of ``span`` months up to it.

    A month without paid invoices has a row if the span before it has some.  Quantiles lie between neighbouring values where they must.
    """
    last = counts.agg(F.max("month").alias("last"))
    reach = F.sequence(F.lit(0), F.lit(span - 1))
    spread = (counts.select("*", F.explode(reach).alias("ago")).withColumn("month", F.add_months("month", F.col("ago")).cast("date"))
              .join(F.broadcast(last), F.col("month") <= F.col("last")))
    now = F.when(F.col("ago") == 0, F.col("invoices")).otherwise(0)
    levels = F.array(F.lit(0.5), F.lit(0.9))
    rows = spread.groupBy("zone", "month").agg(F.sum(now).alias("invoices"), F.percentile("days_to_pay", levels, now).alias("of month"),
                                               F.sum("invoices").alias("span_invoices"), F.percentile("days_to_pay", levels, F.col("invoices")).alias("of span"))
    at = lambda column, k: F.get(column, F.lit(k))
    return rows.select("zone", "month", "invoices", at("of month", 0).alias("median_days"), at("of month", 1).alias("p90_days"),
                       "span_invoices", at("of span", 0).alias("span_median_days"), at("of span", 1).alias("span_p90_days"))


DELAY_QUANTILES_SQL = f"""WITH {FACTS_CTE},
paid AS (SELECT zone, date_trunc('month', issued_on)::DATE AS issued, d FROM facts WHERE {billable_sql()} AND d IS NOT NULL),
months AS (SELECT DISTINCT unnest(generate_series(min(issued), max(issued), INTERVAL 1 MONTH))::DATE AS month FROM paid)
SELECT zone, month, count(*) FILTER (issued = month) AS invoices, quantile_cont(d, 0.5) FILTER (issued = month) AS median_days,
  quantile_cont(d, 0.9) FILTER (issued = month) AS p90_days, count(*) AS span_invoices,
  quantile_cont(d, 0.5) AS span_median_days, quantile_cont(d, 0.9) AS span_p90_days
FROM months JOIN paid ON issued BETWEEN month - INTERVAL 11 MONTH AND month GROUP BY zone, month
"""
