"""Payment behaviour reports: by date range, zone, month and year.

Every report counts classified invoices per payment period and always lists
all five periods, zero-filled.  The plan is the same for each grouping:

1. one aggregate over the invoice facts, grouped by the report's key (zone,
   month, year or nothing), with a conditional count, amount and day sum per
   period -- partial aggregation runs before the shuffle, so a hot customer or
   a busy month never lands in one task;
2. the wide row is turned into five period rows with ``inline`` (no join);
3. when the keys must be complete, missing ones are added to the aggregate: zones
   and operators by a join with their small tables, months and years from the
   first and last aggregated rows.

No window, cross join or per-group collection touches invoice-sized data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtide.config import DEFAULT_POLICY, Policy
from billtide.functions.periods import PERIODS, WEIGHTS
from billtide.functions.rounding import half_even_sql, pct_half_even, ratio_half_even
from billtide.operators.invoices import FACTS_CTE, billable_sql, invoice_facts
from billtide.sources.conform import current_settings
from billtide.sources.tables import BillingTables


def active_facts(tables: BillingTables, issued: tuple[dt.date, dt.date] | None, zone: int | None = None,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Billable invoices of active customers with a settings row, classified."""
    return invoice_facts(tables, statuses=("ACTIVE",), require_settings=True, zone=zone, billable_only=True,
                         issued=issued, policy=policy)


def _key(p: str) -> str:
    return p.lower()


def period_profile(facts: DataFrame, keys: list[Column | str]) -> DataFrame:
    """One wide row per key: counts, amounts and day sums per period, and totals."""
    period, days = F.col("period"), F.col("days_to_pay")
    aggs = [F.count(F.lit(1)).alias("total_count"),
            F.sum("amount_paid").alias("total_amount")]
    for p in PERIODS:
        hit = period == F.lit(p)
        aggs += [
            F.count_if(hit).alias(f"n_{_key(p)}"),
            F.sum(F.when(hit, F.col("amount_paid"))).alias(f"amt_{_key(p)}"),
            F.sum(F.when(hit, days)).alias(f"dsum_{_key(p)}"),
            F.count(F.when(hit, days)).alias(f"dn_{_key(p)}"),
        ]
    if keys:
        return facts.groupBy(*keys).agg(*aggs)
    return facts.agg(*aggs)


def _period_structs() -> Column:
    rows = []
    for p in PERIODS:
        k = _key(p)
        rows.append(F.struct(
            F.lit(p).alias("period"),
            F.coalesce(F.col(f"n_{k}"), F.lit(0)).cast("bigint").alias("invoice_count"),
            F.coalesce(F.col(f"amt_{k}"), F.lit(0)).cast("double").alias("amount_paid"),
            F.coalesce(F.col(f"dsum_{k}"), F.lit(0)).cast("bigint").alias("day_sum"),
            F.coalesce(F.col(f"dn_{k}"), F.lit(0)).cast("bigint").alias("day_count"),
            F.lit(WEIGHTS[p]).cast("int").alias("weight"),
        ))
    return F.array(*rows)


def period_rows(profile: DataFrame, keys: list[str]) -> DataFrame:
    """Five rows per key from a wide profile; missing counts read as zero."""
    total = F.coalesce(F.col("total_count"), F.lit(0)).cast("bigint")
    amount = F.coalesce(F.col("total_amount"), F.lit(0)).cast("double")
    return profile.select(*keys, total.alias("group_total"), amount.alias("group_amount"),
                          F.inline(_period_structs()))


def mean_days(day_sum: Column, day_count: Column) -> Column:
    """Mean days to pay at 1 dp; NULL without days or when the mean is exactly 0."""
    return F.when((day_count > 0) & (day_sum != 0), ratio_half_even("day_sum", "day_count", 1, None))


def behavior_columns(total_name: str) -> list[Column]:
    return [
        F.col("period"),
        F.col("invoice_count"),
        F.col("amount_paid"),
        pct_half_even("invoice_count", "group_total").alias("share_pct"),
        mean_days(F.col("day_sum"), F.col("day_count")).alias("mean_days_to_pay"),
        F.col("weight"),
        F.col("group_total").alias(total_name),
    ]


def payment_behavior(tables: BillingTables, start: dt.date, end: dt.date, zone: int | None = None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Five rows for [start, end): invoices, amount paid, share and mean days per period."""
    facts = active_facts(tables, (start, end), zone, policy)
    rows = period_rows(period_profile(facts, []), [])
    cols = behavior_columns("invoice_total")
    return rows.select(*cols[:-1], F.lit(start.strftime("%Y-%m")).alias("start_month"), cols[-1])


def payment_behavior_by_zone(tables: BillingTables, start: dt.date, end: dt.date,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The payment behaviour report of every zone of active customers, NULL zone included."""
    facts = active_facts(tables, (start, end), None, policy)
    profile = period_profile(facts, ["zone"])
    active = tables.customers.filter(F.col("status") == F.lit("ACTIVE")).select("customer_id")
    zones = current_settings(tables).join(active, "customer_id", "left_semi").select("zone").distinct()
    full = zones.join(profile.withColumnRenamed("zone", "_zone"),
                      zones["zone"].eqNullSafe(F.col("_zone")), "left").drop("_zone")
    return period_rows(full, ["zone"]).select("zone", *behavior_columns("zone_total"))


def payment_behavior_by_operator(tables: BillingTables, operators: DataFrame, start: dt.date, end: dt.date,
                                 zone: int | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The payment behaviour report of every operator that took an invoice's first payment.

    Every row of ``operators`` has its group, inactive ones too, and so have
    unknown operator ids.  The NULL group holds invoices without a payment or
    without a known taker of the first one.
    """
    facts = active_facts(tables, (start, end), zone, policy)
    profile = period_profile(facts, [F.col("first_operator_id").alias("_taker")])
    names = operators.select("operator_id", F.col("name").alias("operator_name"))
    nobody = tables.spark.range(1).select(F.lit(None).cast("long").alias("operator_id"), F.lit(None).cast("string").alias("operator_name"))
    full = names.unionByName(nobody).join(profile, F.col("operator_id").eqNullSafe(F.col("_taker")), "full_outer") \
        .withColumn("operator_id", F.coalesce("operator_id", "_taker"))
    keys = ["operator_id", "operator_name"]
    return period_rows(full, keys).select(*keys, *behavior_columns("operator_total"))


def _without_gaps(profile: DataFrame, key: str, step: Column | None = None) -> DataFrame:
    """Add rows, NULL but for ``key``, for missing keys between the first and the last.

    ``profile`` has one row per month or year, so all its rows fit in one; a
    join with the list of keys would compute it twice.
    """
    values = F.struct(*[c for c in profile.columns if c != key])
    known = profile.agg(F.min(key).alias("lo"), F.max(key).alias("hi"),
                        F.map_from_entries(F.collect_list(F.struct(F.col(key), values))).alias("known"))
    return known.filter(F.col("lo").isNotNull()).select("known", F.explode(F.sequence("lo", "hi", step)).alias(key)) \
        .select(key, F.col("known")[F.col(key)].alias("_row")).select(key, "_row.*")


def _month_key(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def payment_behavior_by_month(tables: BillingTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The payment behaviour report of every issue month, first to last, gaps zero-filled."""
    facts = active_facts(tables, None, None, policy) \
        .withColumn("month_start", F.trunc(F.col("issued_on"), "month"))
    profile = period_profile(facts, ["month_start"])
    full = _without_gaps(profile, "month_start", F.expr("interval 1 month"))
    return period_rows(full, ["month_start"]).select(
        _month_key(F.col("month_start")).alias("month"), *behavior_columns("month_total"))


def _year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def annual_months(tables: BillingTables, year: int, zone: int | None = None,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Months of one year that have invoices, five period rows each."""
    start, end = _year_bounds(year)
    facts = active_facts(tables, (start, end), zone, policy) \
        .withColumn("month", _month_key(F.col("issued_on")))
    rows = period_rows(period_profile(facts, ["month"]), ["month"])
    return rows.select(
        "month", "period", "invoice_count", F.col("group_total").alias("month_total"),
        pct_half_even("invoice_count", "group_total").alias("share_pct"),
        F.col("group_amount").alias("month_amount_paid"),
    )


def annual_summary(tables: BillingTables, year: int, zone: int | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Five rows for one year: invoice count and share per period."""
    start, end = _year_bounds(year)
    facts = active_facts(tables, (start, end), zone, policy)
    rows = period_rows(period_profile(facts, []), [])
    return rows.select(
        "period", "invoice_count", F.col("group_total").alias("year_total"),
        pct_half_even("invoice_count", "group_total").alias("share_pct"),
    )


def annual_summary_all_years(tables: BillingTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The annual summary of every year from the first to the last, gaps zero-filled."""
    facts = active_facts(tables, None, None, policy).withColumn("year", F.year("issued_on"))
    profile = period_profile(facts, ["year"])
    rows = period_rows(_without_gaps(profile, "year"), ["year"])
    return rows.select(
        F.col("year").cast("int").alias("year"), "period", "invoice_count",
        F.col("group_total").alias("year_total"),
        pct_half_even("invoice_count", "group_total").alias("share_pct"),
    )


# Reference SQL.  `active_facts` holds the billable invoices of active
# customers with settings; each report groups it by its key.
ACTIVE_FACTS_CTE = f"""{FACTS_CTE},
active_facts AS (
  SELECT f.* FROM facts f JOIN customers c ON c.customer_id = f.customer_id
  WHERE c.status = 'ACTIVE' AND f.has_settings AND {billable_sql('f.')}
),
period_list(position, period, weight) AS (
  VALUES (1, 'OPTIMAL', 100), (2, 'ACCEPTABLE', 75), (3, 'CRITICAL', 40), (4, 'PENDING', 0),
         (5, 'NO_PAYMENT', 0)
)"""


def _behavior_sql(where: str, key: str | None, keys_sql: str | None, total_name: str,
                  extra: str = "") -> str:
    """Five zero-filled period rows per key of `active_facts` filtered by ``where``."""
    k = f"{key}, " if key else ""
    on = f"a.{key} IS NOT DISTINCT FROM g.{key} AND " if key else ""
    tot_on = f"t.{key} IS NOT DISTINCT FROM g.{key}" if key else "true"
    groups = keys_sql if key else "SELECT 1 AS one"
    share = half_even_sql("100 * coalesce(a.n, 0)", "coalesce(t.total, 0)", 2)
    mean = half_even_sql("a.dsum", "a.dn", 1, "NULL")
    return f"""WITH {ACTIVE_FACTS_CTE},
sel AS (SELECT * FROM active_facts WHERE {where}),
groups AS ({groups}),
agg AS (SELECT {k}period, count(*) AS n, sum(amount_paid) AS amt, sum(d) AS dsum, count(d) AS dn
        FROM sel GROUP BY {k}period),
totals AS (SELECT {k}count(*) AS total FROM sel {"GROUP BY " + key if key else ""})
SELECT {"g." + key + ", " if key else ""}p.period, coalesce(a.n, 0) AS invoice_count,
       CAST(coalesce(a.amt, 0) AS DOUBLE) AS amount_paid, {share} AS share_pct,
       CASE WHEN coalesce(a.dn, 0) > 0 AND a.dsum <> 0 THEN {mean} END AS mean_days_to_pay,
       p.weight, {extra}coalesce(t.total, 0) AS {total_name}
FROM groups g CROSS JOIN period_list p
LEFT JOIN agg a ON {on}a.period = p.period
LEFT JOIN totals t ON {tot_on}"""


PAYMENT_BEHAVIOR_SQL = _behavior_sql(
    "issued_on >= DATE '2024-10-01' AND issued_on < DATE '2024-11-01'", None, None, "invoice_total",
    "'2024-10' AS start_month, ")

PAYMENT_BEHAVIOR_BY_ZONE_SQL = _behavior_sql(
    "issued_on >= DATE '2024-10-01' AND issued_on < DATE '2024-11-01'", "zone",
    "SELECT DISTINCT s.zone FROM current_settings s JOIN customers c ON c.customer_id = s.customer_id "
    "WHERE c.status = 'ACTIVE'", "zone_total")

PAYMENT_BEHAVIOR_BY_MONTH_SQL = _behavior_sql(
    "true", "month",
    "SELECT strftime(m, '%Y-%m') AS month FROM (SELECT unnest(generate_series("
    "CAST(date_trunc('month', min(issued_on)) AS DATE), CAST(date_trunc('month', max(issued_on)) AS DATE), "
    "INTERVAL 1 MONTH)) AS m FROM active_facts) WHERE m IS NOT NULL", "month_total"
).replace("sel AS (SELECT * FROM active_facts WHERE true)",
          "sel AS (SELECT *, strftime(issued_on, '%Y-%m') AS month FROM active_facts)")

PAYMENT_BEHAVIOR_BY_OPERATOR_SQL = _behavior_sql(
    "true", "operator_id", "SELECT operator_id FROM operators UNION SELECT operator_id FROM sel UNION SELECT NULL",
    "operator_total", "(SELECT o.name FROM operators o WHERE o.operator_id = g.operator_id) AS operator_name, "
).replace("sel AS (SELECT * FROM active_facts WHERE true)", """sel AS (
  SELECT f.* REPLACE (p.taker AS operator_id) FROM active_facts f
  LEFT JOIN (SELECT DISTINCT ON (invoice_id) invoice_id, operator_id AS taker FROM payments WHERE amount > 0
             ORDER BY invoice_id, paid_at, payment_id) p ON p.invoice_id = f.invoice_id
  WHERE issued_on >= DATE '2024-10-01' AND issued_on < DATE '2024-11-01')""")

ANNUAL_MONTHS_SQL = f"""WITH {ACTIVE_FACTS_CTE},
sel AS (SELECT *, strftime(issued_on, '%Y-%m') AS month FROM active_facts
        WHERE issued_on >= DATE '2024-01-01' AND issued_on < DATE '2025-01-01'),
months AS (SELECT month, count(*) AS total, sum(amount_paid) AS amt FROM sel GROUP BY month),
agg AS (SELECT month, period, count(*) AS n FROM sel GROUP BY month, period)
SELECT m.month, p.period, coalesce(a.n, 0) AS invoice_count, m.total AS month_total,
       {half_even_sql("100 * coalesce(a.n, 0)", "m.total", 2)} AS share_pct,
       CAST(m.amt AS DOUBLE) AS month_amount_paid
FROM months m CROSS JOIN period_list p
LEFT JOIN agg a ON a.month = m.month AND a.period = p.period"""

ANNUAL_SUMMARY_SQL = f"""WITH {ACTIVE_FACTS_CTE},
sel AS (SELECT * FROM active_facts WHERE issued_on >= DATE '2024-01-01' AND issued_on < DATE '2025-01-01'),
agg AS (SELECT period, count(*) AS n FROM sel GROUP BY period),
tot AS (SELECT count(*) AS total FROM sel)
SELECT p.period, coalesce(a.n, 0) AS invoice_count, t.total AS year_total,
       {half_even_sql("100 * coalesce(a.n, 0)", "t.total", 2)} AS share_pct
FROM period_list p CROSS JOIN tot t LEFT JOIN agg a ON a.period = p.period"""

ANNUAL_SUMMARY_ALL_YEARS_SQL = f"""WITH {ACTIVE_FACTS_CTE},
sel AS (SELECT *, year(issued_on) AS year FROM active_facts),
years AS (SELECT unnest(generate_series(min(year), max(year))) AS year FROM sel),
agg AS (SELECT year, period, count(*) AS n FROM sel GROUP BY year, period),
tot AS (SELECT year, count(*) AS total FROM sel GROUP BY year)
SELECT CAST(y.year AS INTEGER) AS year, p.period, coalesce(a.n, 0) AS invoice_count,
       coalesce(t.total, 0) AS year_total,
       {half_even_sql("100 * coalesce(a.n, 0)", "coalesce(t.total, 0)", 2)} AS share_pct
FROM years y CROSS JOIN period_list p
LEFT JOIN agg a ON a.year = y.year AND a.period = p.period
LEFT JOIN tot t ON t.year = y.year
WHERE y.year IS NOT NULL"""
