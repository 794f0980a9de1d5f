"""Weekly collections to expect from open invoices, and what came of past forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.operators.invoices import FACTS_CTE, billable, billable_sql, classified_invoices
from billtide.sources.tables import BillingTables

MONEY = "decimal(22,2)"
WEEKS = 8
FIRST_FORECAST, LAST_FORECAST = dt.date(2024, 1, 1), dt.date(2025, 12, 1)


def cash_forecast(tables: BillingTables, first: dt.date = FIRST_FORECAST, last: dt.date = LAST_FORECAST) -> DataFrame:
    """For every month's first day, what open invoices should bring in each of the next weeks, beside what they brought.

    The chance that an invoice is paid at an age is taken from all invoices known at the date, with those still open
    counted as long as they have been open, so a forecast never uses a later payment.  Invoices are summed by issue and payment day before they
    are repeated for each forecast; what remains has a row for each pair of days, however many invoices there are.
    """
    paid_on, forecast_on = F.col("first_paid_on"), F.col("forecast_on")
    days = classified_invoices(tables).where(billable()).groupBy("issued_on", "first_paid_on").agg(F.count("*").alias("n"), F.sum("total").alias("total"))
    dates = tables.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("forecast_on"))
    known = days.join(F.broadcast(dates), F.col("issued_on") < forecast_on)  # one row for each month of the report
    open_ = paid_on.isNull() | (paid_on >= forecast_on)
    age = F.when(open_, F.datediff(forecast_on, "issued_on") - 1).otherwise(F.greatest(F.datediff("first_paid_on", "issued_on"), F.lit(0)))
    week = F.when(open_ & paid_on.isNotNull(), F.expr("datediff(first_paid_on, forecast_on) div 7 + 1"))

    ages = known.groupBy("forecast_on", age.alias("age")).agg(
        F.sum("n").alias("n"), F.sum(F.when(~open_, F.col("n"))).alias("paid"), F.sum(F.when(open_, F.col("total"))).alias("open_total"))
    every = ages.groupBy("forecast_on").agg(F.max("age").alias("oldest")).select(
        "forecast_on", F.explode(F.sequence(F.lit(0), F.col("oldest") + 7 * WEEKS)).alias("age"))
    ages = every.join(ages, ["forecast_on", "age"], "left").fillna(0, ["n", "paid"])
    one = Window.partitionBy("forecast_on")
    ages = ages.withColumn("at_risk", F.sum("n").over(one.orderBy(F.desc("age"))))
    unpaid = F.product(F.when(F.col("at_risk") > 0, 1 - F.col("paid") / F.col("at_risk")).otherwise(F.lit(1.0))).over(one.orderBy("age"))
    ages = ages.withColumn("unpaid", unpaid)
    later = ages.select("forecast_on", "open_total", "unpaid", *[F.lead("unpaid", 7 * w).over(one.orderBy("age")).alias(f"after {w}") for w in range(1, WEEKS + 1)])
    left = [F.col("unpaid"), *(F.col(f"after {w}") for w in range(1, WEEKS + 1))]
    shares = F.array(*[F.struct(F.lit(w).alias("week"), F.try_divide(left[w - 1] - left[w], left[0]).alias("share")) for w in range(1, WEEKS + 1)])
    expected = (later.where("open_total > 0").select("forecast_on", "open_total", F.inline(shares)).groupBy("forecast_on", "week")
                .agg(F.sum(F.col("open_total").cast("double") * F.col("share")).alias("expected"), F.sum("open_total").alias("open_total")))
    collected = known.where(week <= WEEKS).groupBy("forecast_on", week.cast("int").alias("week")).agg(F.sum("total").alias("collected"))

    grid = dates.select("forecast_on", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("week"))
    latest = tables.payments.agg(F.to_date(F.max("paid_at")).alias("latest"))
    starts = F.date_add("forecast_on", 7 * (F.col("week") - 1))
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY)
    return (grid.join(expected, ["forecast_on", "week"], "left").join(collected, ["forecast_on", "week"], "left").crossJoin(latest)  # a single row
            .select("forecast_on", "week", starts.alias("week_start"), money("open_total").alias("open_total"), F.coalesce("expected", F.lit(0.0)).alias("expected"),
                    F.when(F.date_add(starts, 6) <= F.col("latest"), money("collected")).alias("collected")).orderBy("forecast_on", "week"))


CASH_FORECAST_SQL = f"""
WITH {FACTS_CTE},
dates AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS t),
known AS (
  SELECT t, total, first_paid_on AS p, coalesce(first_paid_on < t, false) AS paid,
         CASE WHEN first_paid_on < t THEN greatest(first_paid_on - issued_on, 0) ELSE t - 1 - issued_on END AS age
  FROM facts JOIN dates ON issued_on < t WHERE {billable_sql()}),
counts AS (SELECT t, age, count(*) AS n, count(*) FILTER (paid) AS paid FROM known GROUP BY ALL),
hazards AS (SELECT t, age, 1 - paid / sum(n) OVER (PARTITION BY t ORDER BY age DESC) AS stay FROM counts),
curve AS (
  SELECT t, age, product(stay) OVER (PARTITION BY t ORDER BY age) AS s FROM hazards),
aged AS (SELECT t, age, sum(total) AS total FROM known WHERE NOT paid GROUP BY ALL),
weeks AS (SELECT t, w::INT AS week, t + 7 * (w::INT - 1) AS week_start FROM dates, range(1, 9) r(w)),
points AS (
  SELECT a.t, a.age, total, o::INT AS o, (SELECT arg_max(s, c.age) FROM curve c WHERE c.t = a.t AND c.age <= a.age + 7 * o) AS s
  FROM aged a, range(0, 9) r(o)),
expected AS (
  SELECT b.t, b.o AS week, sum(b.total * (a.s - b.s) / z.s) AS expected FROM points b JOIN points a ON a.t = b.t AND a.age = b.age AND a.o = b.o - 1
  JOIN points z ON z.t = b.t AND z.age = b.age AND z.o = 0 GROUP BY ALL)
SELECT t AS forecast_on, week, week_start, coalesce((SELECT sum(total) FROM known k WHERE k.t = w.t AND NOT paid), 0) AS open_total,
  coalesce(expected, 0) AS expected,
  CASE WHEN week_start + 6 <= (SELECT max(paid_at)::DATE FROM payments)
       THEN coalesce((SELECT sum(total) FROM known k WHERE k.t = w.t AND NOT paid AND p >= week_start AND p < week_start + 7), 0) END AS collected
FROM weeks w LEFT JOIN expected USING (t, week)
"""
