"""How long customers keep their service, counting those who still have it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.sources.conform import CURRENT_SETTINGS_CTE, current_settings
from billtide.sources.tables import BillingTables

DAYS_A_MONTH = 30


def service_survival(tables: BillingTables, as_of: dt.date) -> DataFrame:
    """Share of customers still served after each month since installation, by zone.

    Customers who haven't left by ``as_of`` count as long as they have been observed (the product-limit estimate), so a zone
    with many new customers isn't taken for one that keeps them briefly.
    """
    billed = tables.invoices.groupBy("customer_id").agg(F.min("issued_on").alias("first_issued_on"))
    known = (tables.customers.select("customer_id", "status", "installed_on")
             .join(current_settings(tables).select("customer_id", "zone", "retired_on"), "customer_id", "left").join(billed, "customer_id", "left"))
    left = F.coalesce(F.col("retired_on") <= F.lit(as_of), F.lit(False))
    served = known.where(~F.col("status").eqNullSafe("RETIRED") | F.col("retired_on").isNotNull()).select(
        "zone", left.alias("left"), F.datediff(F.when(left, F.col("retired_on")).otherwise(F.lit(as_of)),
                                               F.coalesce("installed_on", "first_issued_on")).alias("days")).where("days >= 0")
    counts = (served.groupBy("zone", F.expr(f"days div {DAYS_A_MONTH}").cast("int").alias("month"))
              .agg(F.count("*").alias("ended"), F.count_if("left").alias("left_count")))
    # Months in which nobody's time ended, up to the zone's longest.
    calendar = counts.groupBy("zone").agg(F.max("month").alias("last")).select(
        "zone", F.explode(F.sequence(F.lit(0), "last")).alias("month"), F.lit(0).alias("ended"), F.lit(0).alias("left_count"))
    rows = counts.unionAll(calendar).groupBy("zone", "month").agg(F.sum("ended").alias("ended"), F.sum("left_count").alias("left_count"))
    zone = Window.partitionBy("zone")
    rows = rows.withColumn("at_risk", F.sum("ended").over(zone.orderBy(F.desc("month"))))
    survival = F.product(1 - F.col("left_count") / F.col("at_risk")).over(zone.orderBy("month"))
    return rows.select("zone", "month", "at_risk", "left_count", survival.alias("survival")).orderBy("zone", "month")


SERVICE_SURVIVAL_SQL = f"""
WITH {CURRENT_SETTINGS_CTE},
known AS (
  SELECT c.customer_id, zone, coalesce(installed_on, (SELECT min(issued_on) FROM invoices i WHERE i.customer_id = c.customer_id)) AS started,
         retired_on <= DATE '2025-11-15' AS gone, retired_on
  FROM customers c LEFT JOIN current_settings s USING (customer_id) WHERE status IS DISTINCT FROM 'RETIRED' OR retired_on IS NOT NULL),
served AS (
  SELECT zone, coalesce(gone, false) AS gone, (CASE WHEN gone THEN retired_on ELSE DATE '2025-11-15' END - started) AS days FROM known),
months AS (SELECT zone, gone, days // 30 AS served FROM served WHERE days >= 0),
grid AS (SELECT zone, unnest(range(max(served) + 1)) AS month FROM months GROUP BY zone),
counted AS (
  SELECT g.zone, month, count(*) FILTER (served >= month) AS at_risk, count(*) FILTER (served = month AND gone) AS left_count
  FROM grid g JOIN months m ON g.zone IS NOT DISTINCT FROM m.zone GROUP BY ALL)
SELECT *, product(1 - left_count / at_risk) OVER (PARTITION BY zone ORDER BY month) AS survival FROM counted
"""
