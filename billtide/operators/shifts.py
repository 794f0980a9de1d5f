"""The month in which an operator's collections changed level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.sources.conform import unique_payments
from billtide.sources.tables import BillingTables

#: Fewest months on either side of a change.
MIN_MONTHS = 3
#: Least ratio of explained to remaining variance, by degree of freedom.  In a series without a change,
#: the best month reaches it about once in a hundred times.
MIN_RATIO = 12.0


def collector_shifts(tables: BillingTables, before: dt.date, min_months: int = MIN_MONTHS, min_ratio: float = MIN_RATIO) -> DataFrame:
    """For each operator, the month that best parts its monthly collections into two levels, if the parting is clear.

    Only whole months before the one of ``before`` count; months without collections count as zero from the operator's first to its last.
    ``explained`` is the share of the variance that the two levels account for.  The sum of deviations from the overall mean
    up to a month gives that month's share directly, so one running sum tests them all.
    """
    end = F.trunc(F.lit(before), "month")
    month = F.trunc("paid_at", "month")
    sums = (unique_payments(tables.payments.where((F.col("amount") > 0) & F.col("operator_id").isNotNull() & (F.to_date("paid_at") < end))
                            .select("payment_id", "operator_id", "paid_at", "amount"))
            .groupBy("operator_id", month.alias("month")).agg(F.sum("amount").alias("collected")))
    calendar = sums.groupBy("operator_id").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    series = calendar.join(sums, ["operator_id", "month"], "left").withColumn("collected", F.coalesce("collected", F.lit(0)).cast("double"))

    whole = Window.partitionBy("operator_id")
    so_far = whole.orderBy("month")
    apart = series.withColumns({"n": F.count("*").over(whole), "away": F.col("collected") - F.avg("collected").over(whole), "k": F.row_number().over(so_far) - 1})
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    tested = apart.withColumns({"variance": F.sum(F.col("away") * F.col("away")).over(whole), "drift": F.sum("away").over(earlier), "level before": F.avg("collected").over(earlier),
                                "level after": F.avg("collected").over(so_far.rowsBetween(0, Window.unboundedFollowing))})
    k, n = F.col("k"), F.col("n")
    # Amounts have cents, so a smaller variance is rounding.
    possible = (k >= min_months) & (n - k >= min_months) & (F.col("variance") > 1e-5)
    share = F.when(possible, F.round(F.col("drift") * F.col("drift") * n / (k * (n - k)) / F.col("variance"), 9))
    best = tested.withColumn("explained", share).groupBy("operator_id").agg(
        F.count("*").alias("months"), F.max(F.when(F.col("explained").isNotNull(), F.struct("explained", (-k).alias("first"), "month", "level before", "level after"))).alias("best"))
    clear = F.col("best.explained") * (F.col("months") - 2) >= min_ratio * (1 - F.col("best.explained"))
    told = lambda field: F.when(clear, F.col("best")[field])
    return best.select("operator_id", "months", told("month").alias("changed_in"), told("level before").alias("monthly_before"),
                       told("level after").alias("monthly_after"), F.col("best.explained").alias("explained"))


COLLECTOR_SHIFTS_SQL = """
WITH sums AS (
  SELECT operator_id, date_trunc('month', paid_at)::DATE AS month, sum(amount) AS collected
  FROM (SELECT DISTINCT payment_id, operator_id, paid_at, amount FROM payments WHERE amount > 0 AND operator_id IS NOT NULL AND paid_at < DATE '2025-11-01') GROUP BY ALL),
calendar AS (SELECT operator_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM sums GROUP BY operator_id),
series AS (SELECT operator_id, month, coalesce(collected, 0)::DOUBLE AS x FROM calendar LEFT JOIN sums USING (operator_id, month)),
whole AS (SELECT operator_id, count(*) AS months, var_pop(x) * count(*) AS variance FROM series GROUP BY operator_id),
splits AS (
  SELECT s.operator_id, s.month, avg(o.x) FILTER (o.month < s.month) AS low, avg(o.x) FILTER (o.month >= s.month) AS high,
    var_pop(o.x) FILTER (o.month < s.month) * count(*) FILTER (o.month < s.month) + var_pop(o.x) FILTER (o.month >= s.month) * count(*) FILTER (o.month >= s.month) AS remaining
  FROM series s JOIN series o USING (operator_id) GROUP BY ALL
  HAVING count(*) FILTER (o.month < s.month) >= 3 AND count(*) FILTER (o.month >= s.month) >= 3),
ranked AS (
  SELECT *, round(1 - remaining / variance, 9) AS explained FROM splits JOIN whole USING (operator_id) WHERE variance > 1e-5
  QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY explained DESC, month) = 1)
SELECT w.operator_id, w.months, CASE WHEN clear THEN month END AS changed_in, CASE WHEN clear THEN low END AS monthly_before,
  CASE WHEN clear THEN high END AS monthly_after, explained
FROM whole w LEFT JOIN (SELECT *, explained * (months - 2) >= 12 * (1 - explained) AS clear FROM ranked) r USING (operator_id)
"""
