"""Churn features: cohort, 25 base features, 15 derived features and the label.

A customer's features summarise its invoices over a lookback window ending
at an explicit as-of date (never the wall clock, so reruns agree).  Payment
lag here comes from the invoice's own paid_on date, and VOID invoices count
as open debt: the feature set describes what the billing system shows, not
the payment-period classification used by the reports.

Plan: the window's invoices are aggregated per customer first -- one
partially combined aggregate, so a hot account costs one row per task -- and
only then joined to the customer's status and settings (one row per customer
on both sides).  Derived features are column arithmetic on that row.  There
is no skewed join and no per-customer collection.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtide.config import DEFAULT_POLICY
from billtide.sources.conform import CURRENT_SETTINGS_CTE, current_settings
from billtide.sources.tables import BillingTables

# Feature order of the model vector.
BASE_FEATURES = (
    "invoice_count", "open_count", "debt", "avg_lag", "max_lag", "std_lag",
    "oldest_invoice_days", "days_since_payment", "tenure_months", "cutoff_days", "zone",
    "late_fee_on", "reconnection_on", "recently_suspended", "suspension_days", "recent_lag",
    "prior_lag", "on_time_count", "very_late_count", "std_amount", "avg_amount", "max_amount",
    "min_amount", "recent_count", "recent_paid_count",
)
DERIVED_FEATURES = (
    "lag_trend", "on_time_pct", "debt_ratio", "amount_cv", "oldest_invoice_months", "open_ratio",
    "arrears_severity", "economic_risk", "very_late_pct", "recent_ratio", "recent_paid_rate",
    "days_past_cutoff", "past_cutoff_ratio", "lag_volatility", "lag_acceleration",
)
FEATURE_NAMES = BASE_FEATURES + DERIVED_FEATURES
FEATURES_LAYOUT = 1  # bumped whenever stored feature tables change meaning

NO_PAYMENT_DAYS = 999.0  # days_since_payment of a customer without any paid invoice


@dataclass(frozen=True)
class Cohort:
    """Who gets churn features: as-of date, lookback window, minimum invoices, statuses.

    ``statuses`` None means any status (NULL included).
    """

    as_of: dt.date = DEFAULT_POLICY.as_of
    months: int = DEFAULT_POLICY.lookback_months
    min_invoices: int = DEFAULT_POLICY.min_invoices
    statuses: tuple[str, ...] | None = DEFAULT_POLICY.churn_statuses
    min_tenure_months: float = 3.0
    recent_months: int = DEFAULT_POLICY.recent_months


TRAINING = Cohort()
SCORING = Cohort(statuses=("ACTIVE",), months=12, min_invoices=3)
ANY_CUSTOMER = Cohort(statuses=None, months=12, min_invoices=1)


def _double(c: Column) -> Column:
    return c.cast("double")


def _window_aggregates(tables: BillingTables, cohort: Cohort) -> DataFrame:
    T = F.lit(cohort.as_of)
    start = F.add_months(T, -cohort.months)
    recent_from = F.add_months(T, -cohort.recent_months)
    prior_from = F.add_months(T, -2 * cohort.recent_months)
    # The load's stored classified invoices, when present, carry the same
    # invoice columns partitioned by issue month, so the window reads only
    # its own months.
    source = tables.facts if tables.facts is not None else tables.invoices
    inv = source.filter(F.col("issued_on") >= start)
    if "issue_month" in source.columns:
        inv = inv.filter(F.col("issue_month") >= F.date_format(start, "yyyy-MM"))
    inv = inv.select("customer_id", "issued_on", "paid_on", "total", "status")
    status, issued, paid_on, total = F.col("status"), F.col("issued_on"), F.col("paid_on"), F.col("total")
    is_paid = status == F.lit("PAID")
    is_open = status.isNotNull() & (status != F.lit("PAID"))
    lag = F.when(is_paid & paid_on.isNotNull(), F.datediff(paid_on, issued))
    recent = issued >= recent_from
    prior = (issued >= prior_from) & (issued <= recent_from)
    return inv.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_open).alias("open_count"),
        F.sum(F.when(is_open, total)).alias("debt"),
        F.avg(lag).alias("avg_lag"),
        F.max(lag).alias("max_lag"),
        F.stddev_pop(lag).alias("std_lag"),
        F.max(F.datediff(T, issued)).alias("oldest_invoice_days"),
        F.max(F.when(is_paid, paid_on)).alias("last_paid_on"),
        F.min(issued).alias("first_issued_on"),
        F.avg(F.when(recent, lag)).alias("recent_lag"),
        F.avg(F.when(prior, lag)).alias("prior_lag"),
        F.count_if(lag <= 10).alias("on_time_count"),
        F.count_if(lag > 30).alias("very_late_count"),
        F.stddev_pop(total.cast("double")).alias("std_amount"),
        F.sum(total).alias("amount_sum"),
        F.max(total).alias("max_amount"),
        F.min(total).alias("min_amount"),
        F.count_if(recent).alias("recent_count"),
        F.count_if(recent & is_paid).alias("recent_paid_count"),
    )


def _customers(tables: BillingTables, cohort: Cohort) -> DataFrame:
    cust = tables.customers.select("customer_id", "status")
    if cohort.statuses is not None:
        cust = cust.filter(F.col("status").isin(list(cohort.statuses)))
    settings = current_settings(tables).select(
        "customer_id", "cutoff_days", "zone", "late_fee_on", "reconnection_on", "suspended_at",
        "retired_is_zero")
    return cust.join(settings, "customer_id", "left") \
        .filter(~F.coalesce(F.col("retired_is_zero"), F.lit(False)))


def churn_base(tables: BillingTables, cohort: Cohort = TRAINING) -> DataFrame:
    """Cohort customers with status and the 25 base features (unrounded doubles).

    ``cutoff_days`` stays NULL without settings; every other feature has its
    documented default.
    """
    key = ("churn_base", cohort)
    return tables.memo(key, lambda: _churn_base(tables, cohort))


def _churn_base(tables: BillingTables, cohort: Cohort) -> DataFrame:
    T = F.lit(cohort.as_of)
    agg = _window_aggregates(tables, cohort)
    avg_amount = F.col("amount_sum").cast("double") / F.col("n")
    tenure = F.datediff(T, F.col("first_issued_on")) / F.lit(30.0)
    eligible = agg.filter((F.col("n") >= cohort.min_invoices)
                          & (F.col("amount_sum") > 0)
                          & (tenure >= F.lit(cohort.min_tenure_months)))
    rows = eligible.join(_customers(tables, cohort), "customer_id", "inner")
    susp_days = F.datediff(T, F.to_date(F.col("suspended_at")))
    recently = F.coalesce(susp_days < 30, F.lit(False))
    return rows.select(
        "customer_id", "status",
        _double(F.col("n")).alias("invoice_count"),
        _double(F.col("open_count")).alias("open_count"),
        _double(F.coalesce(F.col("debt"), F.lit(0))).alias("debt"),
        _double(F.coalesce(F.col("avg_lag"), F.lit(0.0))).alias("avg_lag"),
        _double(F.coalesce(F.col("max_lag"), F.lit(0))).alias("max_lag"),
        _double(F.coalesce(F.col("std_lag"), F.lit(0.0))).alias("std_lag"),
        _double(F.col("oldest_invoice_days")).alias("oldest_invoice_days"),
        _double(F.coalesce(F.datediff(T, F.col("last_paid_on")), F.lit(NO_PAYMENT_DAYS))).alias("days_since_payment"),
        _double(tenure).alias("tenure_months"),
        _double(F.col("cutoff_days")).alias("cutoff_days"),
        _double(F.coalesce(F.col("zone"), F.lit(1))).alias("zone"),
        _flag(F.col("late_fee_on")).alias("late_fee_on"),
        _flag(F.col("reconnection_on")).alias("reconnection_on"),
        _flag(recently).alias("recently_suspended"),
        _double(F.when(recently, susp_days).otherwise(F.lit(0))).alias("suspension_days"),
        _double(F.coalesce(F.col("recent_lag"), F.lit(0.0))).alias("recent_lag"),
        _double(F.coalesce(F.col("prior_lag"), F.lit(0.0))).alias("prior_lag"),
        _double(F.col("on_time_count")).alias("on_time_count"),
        _double(F.col("very_late_count")).alias("very_late_count"),
        _double(F.coalesce(F.col("std_amount"), F.lit(0.01))).alias("std_amount"),
        _double(F.coalesce(avg_amount, F.lit(0.01))).alias("avg_amount"),
        _double(F.coalesce(F.col("max_amount"), F.lit(0))).alias("max_amount"),
        _double(F.coalesce(F.col("min_amount"), F.lit(0))).alias("min_amount"),
        _double(F.col("recent_count")).alias("recent_count"),
        _double(F.col("recent_paid_count")).alias("recent_paid_count"),
    )


def _flag(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))


def churn_cohort(tables: BillingTables, cohort: Cohort = TRAINING) -> DataFrame:
    """Customers eligible for churn features, with status and window invoice count."""
    return churn_base(tables, cohort).select(
        "customer_id", "status", F.col("invoice_count").cast("bigint").alias("invoice_count"))


def _clean_sql(e: str) -> str:
    """SQL text: NULL, NaN and infinite values become 0."""
    return (f"(CASE WHEN ({e}) IS NULL OR isnan({e}) OR abs({e}) = CAST('Infinity' AS DOUBLE) "
            f"THEN 0.0D ELSE ({e}) END)")


_N = "(CASE WHEN invoice_count = 0 THEN 1.0D ELSE invoice_count END)"
_A = "(CASE WHEN avg_amount = 0 THEN 1.0D ELSE avg_amount END)"

# The 15 derived features as SQL over the base feature columns (before cleaning).
DERIVED_SQL = {
    "lag_trend": "recent_lag - prior_lag",
    "on_time_pct": f"100.0D * on_time_count / {_N}",
    "debt_ratio": f"debt / {_A}",
    "amount_cv": f"std_amount / {_A}",
    "oldest_invoice_months": "oldest_invoice_days / 30.0D",
    "open_ratio": f"open_count / {_N}",
    "arrears_severity": "avg_lag * open_count",
    "economic_risk": f"(debt / {_A}) * (open_count / {_N})",
    "very_late_pct": f"100.0D * very_late_count / {_N}",
    "recent_ratio": f"recent_count / {_N}",
    "recent_paid_rate": "recent_paid_count / greatest(recent_count, 1.0D)",
    "days_past_cutoff": "CASE WHEN cutoff_days IS NULL THEN 0.0D ELSE greatest(avg_lag - cutoff_days, 0.0D) END",
    "past_cutoff_ratio": ("CASE WHEN cutoff_days IS NULL THEN 0.0D "
                          "WHEN cutoff_days = 0 THEN CASE WHEN avg_lag > 0 THEN 10.0D ELSE 0.0D END "
                          "ELSE least(greatest((avg_lag - cutoff_days) / cutoff_days, 0.0D), 10.0D) END"),
    "lag_volatility": "try_divide(std_lag, avg_lag + 1)",
    "lag_acceleration": "try_divide(recent_lag - prior_lag, prior_lag + 1)",
}


def derived_columns() -> list[Column]:
    """The 15 derived features from base feature columns, cleaned (one SQL expression each)."""
    return [F.expr(f"CAST({_clean_sql(DERIVED_SQL[name])} AS DOUBLE) AS {name}") for name in DERIVED_FEATURES]


def churn_base_features(tables: BillingTables, cohort: Cohort = TRAINING) -> DataFrame:
    return churn_base(tables, cohort).select("customer_id", *BASE_FEATURES)


def churn_derived_features(tables: BillingTables, cohort: Cohort = TRAINING) -> DataFrame:
    return churn_base(tables, cohort).select("customer_id", *derived_columns())


def label_columns() -> list[Column]:
    """first_rule (0 when none) and label from base feature columns and status."""
    col = F.col
    r1 = (col("open_count") >= 3) & (col("days_since_payment") > 60)
    r2 = (col("open_count") >= 2) & (col("days_since_payment") > 45) & (col("debt") > col("avg_amount"))
    r3 = (col("recent_lag") > 25) & (col("open_count") >= 1)
    r4 = F.coalesce(col("status").isin("RETIRED", "SUSPENDED"), F.lit(False))
    first = F.when(r1, 1).when(r2, 2).when(r3, 3).when(r4, 4).otherwise(0).cast("int")
    return [first.alias("first_rule"), F.when(first > 0, 1).otherwise(0).cast("int").alias("label")]


def churn_label_rules(tables: BillingTables, cohort: Cohort = TRAINING) -> DataFrame:
    return churn_base(tables, cohort).select("customer_id", "status", *label_columns())


def churn_features(tables: BillingTables, cohort: Cohort = TRAINING, ids=None) -> DataFrame:
    """Cleaned 40 features and the label per cohort customer (unordered)."""
    base = churn_base(tables, cohort)
    if ids is not None:
        base = base.filter(F.col("customer_id").isin(list(ids))) if not isinstance(ids, DataFrame) \
            else base.join(ids.select("customer_id").distinct(), "customer_id", "left_semi")
    cleaned_base = [F.expr(f"{_clean_sql(n)} AS {n}") for n in BASE_FEATURES]
    with_derived = base.select("customer_id", "status", *BASE_FEATURES, *derived_columns(),
                               label_columns()[1])
    return with_derived.select("customer_id", "status", *cleaned_base, *DERIVED_FEATURES, "label")


def churn_training_set(tables: BillingTables, cohort: Cohort = TRAINING) -> DataFrame:
    """Training samples ordered by status, then customer_id."""
    return churn_features(tables, cohort).orderBy("status", "customer_id")


def class_balance(samples: DataFrame) -> DataFrame:
    """Sample count, positives, negatives and positive percentage; one row."""
    agg = samples.agg(F.count(F.lit(1)).alias("samples"),
                      F.coalesce(F.sum("label"), F.lit(0)).alias("positives"))
    return agg.select(
        F.col("samples").cast("bigint"),
        F.col("positives").cast("bigint"),
        (F.col("samples") - F.col("positives")).cast("bigint").alias("negatives"),
        F.when(F.col("samples") > 0, F.lit(100.0) * F.col("positives") / F.col("samples"))
        .otherwise(F.lit(0.0)).alias("positive_pct"),
    )


def feature_array(names=FEATURE_NAMES) -> Column:
    return F.array(*[F.col(n).cast("double") for n in names])


def feature_vectors(samples: DataFrame) -> DataFrame:
    """customer_id, label and the 40 features as one ordered array."""
    return samples.select("customer_id", "label", feature_array().alias("features"))


def _whole(c: Column) -> Column:
    """Half-even rounding to a whole number, as text without separators."""
    return F.format_string("%d", F.bround(c, 0).cast("bigint"))


def risk_factor_texts() -> Column:
    """Up to five readable risk factors in rule order; 'no risk factors' when none."""
    col = F.col
    oc = col("open_count")
    rules = [
        F.when(oc >= 3, F.concat(F.lit("many open invoices: "), _whole(oc)))
        .when(oc >= 1, F.concat(F.lit("open invoices: "), _whole(oc))),
        F.when(col("debt") > 100000, F.concat(F.lit("high debt: "), F.format_number(F.bround(col("debt"), 0), 0))),
        F.when(col("avg_lag") > 20, F.concat(F.lit("slow payer: "), _whole(col("avg_lag")), F.lit(" days"))),
        F.when(col("lag_trend") > 5, F.lit("payment trend worsening")),
        F.when(col("recent_ratio") < 0.3, F.lit("low recent activity")),
        F.when(col("on_time_pct") < 30, F.concat(F.lit("few on-time payments: "), _whole(col("on_time_pct")), F.lit("%"))),
    ]
    fired = F.slice(F.array_compact(F.array(*rules)), 1, 5)
    return F.when(F.size(fired) == 0, F.array(F.lit("no risk factors"))).otherwise(fired)


def risk_factors(features: DataFrame) -> DataFrame:
    """customer_id and its ordered risk factors from cleaned feature columns."""
    return features.select("customer_id", risk_factor_texts().alias("factors"))



# Reference SQL of the features of a cohort.  `base` holds the 25 base
# features (cutoff_days may be NULL), `derived` adds the 15 derived ones and
# the label rules.
def features_sql(cohort: Cohort) -> str:
    t = f"DATE '{cohort.as_of.isoformat()}'"
    window_from = f"CAST({t} - INTERVAL {cohort.months} MONTH AS DATE)"
    recent_from = f"CAST({t} - INTERVAL {cohort.recent_months} MONTH AS DATE)"
    prior_from = f"CAST({t} - INTERVAL {2 * cohort.recent_months} MONTH AS DATE)"
    statuses = "true" if cohort.statuses is None else \
        "c.status IN (" + ", ".join(f"'{s}'" for s in cohort.statuses) + ")"
    return f"""{CURRENT_SETTINGS_CTE},
win AS (
  SELECT *, CASE WHEN status = 'PAID' AND paid_on IS NOT NULL THEN date_diff('day', issued_on, paid_on) END AS lag,
         status IS NOT NULL AND status <> 'PAID' AS is_open
  FROM invoices WHERE issued_on >= {window_from}
),
agg AS (
  SELECT customer_id, count(*) AS n,
         count(*) FILTER (WHERE is_open) AS open_count,
         sum(total) FILTER (WHERE is_open) AS debt,
         avg(lag) AS avg_lag, max(lag) AS max_lag, stddev_pop(lag) AS std_lag,
         max(date_diff('day', issued_on, {t})) AS oldest_invoice_days,
         max(paid_on) FILTER (WHERE status = 'PAID') AS last_paid_on,
         min(issued_on) AS first_issued_on,
         avg(lag) FILTER (WHERE issued_on >= {recent_from}) AS recent_lag,
         avg(lag) FILTER (WHERE issued_on >= {prior_from} AND issued_on <= {recent_from}) AS prior_lag,
         count(*) FILTER (WHERE lag <= 10) AS on_time_count,
         count(*) FILTER (WHERE lag > 30) AS very_late_count,
         stddev_pop(CAST(total AS DOUBLE)) AS std_amount,
         sum(total) AS amount_sum, max(total) AS max_amount, min(total) AS min_amount,
         count(*) FILTER (WHERE issued_on >= {recent_from}) AS recent_count,
         count(*) FILTER (WHERE issued_on >= {recent_from} AND status = 'PAID') AS recent_paid_count
  FROM win GROUP BY customer_id
),
cust AS (
  SELECT c.customer_id, c.status, s.cutoff_days, s.zone, s.late_fee_on, s.reconnection_on, s.suspended_at
  FROM customers c LEFT JOIN current_settings s ON s.customer_id = c.customer_id
  WHERE {statuses} AND NOT coalesce(s.retired_is_zero, false)
),
base AS (
  SELECT a.customer_id, c.status,
         CAST(a.n AS DOUBLE) AS invoice_count, CAST(a.open_count AS DOUBLE) AS open_count,
         CAST(coalesce(a.debt, 0) AS DOUBLE) AS debt, coalesce(a.avg_lag, 0.0) AS avg_lag,
         CAST(coalesce(a.max_lag, 0) AS DOUBLE) AS max_lag, coalesce(a.std_lag, 0.0) AS std_lag,
         CAST(a.oldest_invoice_days AS DOUBLE) AS oldest_invoice_days,
         CAST(coalesce(date_diff('day', a.last_paid_on, {t}), 999) AS DOUBLE) AS days_since_payment,
         date_diff('day', a.first_issued_on, {t}) / 30.0 AS tenure_months,
         CAST(c.cutoff_days AS DOUBLE) AS cutoff_days, CAST(coalesce(c.zone, 1) AS DOUBLE) AS zone,
         CASE WHEN coalesce(c.late_fee_on, false) THEN 1.0 ELSE 0.0 END AS late_fee_on,
         CASE WHEN coalesce(c.reconnection_on, false) THEN 1.0 ELSE 0.0 END AS reconnection_on,
         CASE WHEN coalesce(date_diff('day', CAST(c.suspended_at AS DATE), {t}) < 30, false)
              THEN 1.0 ELSE 0.0 END AS recently_suspended,
         CASE WHEN coalesce(date_diff('day', CAST(c.suspended_at AS DATE), {t}) < 30, false)
              THEN CAST(date_diff('day', CAST(c.suspended_at AS DATE), {t}) AS DOUBLE) ELSE 0.0 END
           AS suspension_days,
         coalesce(a.recent_lag, 0.0) AS recent_lag, coalesce(a.prior_lag, 0.0) AS prior_lag,
         CAST(a.on_time_count AS DOUBLE) AS on_time_count, CAST(a.very_late_count AS DOUBLE) AS very_late_count,
         coalesce(a.std_amount, 0.01) AS std_amount, CAST(a.amount_sum AS DOUBLE) / a.n AS avg_amount,
         CAST(coalesce(a.max_amount, 0) AS DOUBLE) AS max_amount,
         CAST(coalesce(a.min_amount, 0) AS DOUBLE) AS min_amount,
         CAST(a.recent_count AS DOUBLE) AS recent_count, CAST(a.recent_paid_count AS DOUBLE) AS recent_paid_count
  FROM agg a JOIN cust c ON c.customer_id = a.customer_id
  WHERE a.n >= {cohort.min_invoices} AND a.amount_sum > 0
    AND date_diff('day', a.first_issued_on, {t}) / 30.0 >= {cohort.min_tenure_months}
),
derived AS (
  SELECT *,
         recent_lag - prior_lag AS lag_trend,
         100.0 * on_time_count / (CASE WHEN invoice_count = 0 THEN 1 ELSE invoice_count END) AS on_time_pct,
         debt / (CASE WHEN avg_amount = 0 THEN 1 ELSE avg_amount END) AS debt_ratio,
         std_amount / (CASE WHEN avg_amount = 0 THEN 1 ELSE avg_amount END) AS amount_cv,
         oldest_invoice_days / 30.0 AS oldest_invoice_months,
         open_count / (CASE WHEN invoice_count = 0 THEN 1 ELSE invoice_count END) AS open_ratio,
         avg_lag * open_count AS arrears_severity,
         (debt / (CASE WHEN avg_amount = 0 THEN 1 ELSE avg_amount END))
           * (open_count / (CASE WHEN invoice_count = 0 THEN 1 ELSE invoice_count END)) AS economic_risk,
         100.0 * very_late_count / (CASE WHEN invoice_count = 0 THEN 1 ELSE invoice_count END) AS very_late_pct,
         recent_count / (CASE WHEN invoice_count = 0 THEN 1 ELSE invoice_count END) AS recent_ratio,
         recent_paid_count / greatest(recent_count, 1.0) AS recent_paid_rate,
         CASE WHEN cutoff_days IS NULL THEN 0.0 ELSE greatest(avg_lag - cutoff_days, 0.0) END AS days_past_cutoff,
         CASE WHEN cutoff_days IS NULL THEN 0.0
              WHEN cutoff_days = 0 THEN CASE WHEN avg_lag > 0 THEN 10.0 ELSE 0.0 END
              ELSE least(greatest((avg_lag - cutoff_days) / cutoff_days, 0.0), 10.0) END AS past_cutoff_ratio,
         CASE WHEN avg_lag + 1 = 0 THEN 0.0 ELSE std_lag / (avg_lag + 1) END AS lag_volatility,
         CASE WHEN prior_lag + 1 = 0 THEN 0.0 ELSE (recent_lag - prior_lag) / (prior_lag + 1) END
           AS lag_acceleration,
         CASE WHEN open_count >= 3 AND days_since_payment > 60 THEN 1
              WHEN open_count >= 2 AND days_since_payment > 45 AND debt > avg_amount THEN 2
              WHEN recent_lag > 25 AND open_count >= 1 THEN 3
              WHEN status IN ('RETIRED', 'SUSPENDED') THEN 4 ELSE 0 END AS first_rule
  FROM base
)"""


def _features_query(cohort: Cohort) -> str:
    names = ", ".join(n if n != "cutoff_days" else "coalesce(cutoff_days, 0.0) AS cutoff_days"
                      for n in FEATURE_NAMES)
    return (f"WITH {features_sql(cohort)}\nSELECT customer_id, status, {names}, "
            "CASE WHEN first_rule > 0 THEN 1 ELSE 0 END AS label FROM derived")


CHURN_COHORT_SQL = f"""WITH {features_sql(TRAINING)}
SELECT customer_id, status, CAST(invoice_count AS BIGINT) AS invoice_count FROM base"""
CHURN_BASE_FEATURES_SQL = f"WITH {features_sql(TRAINING)}\nSELECT customer_id, {', '.join(BASE_FEATURES)} FROM base"
CHURN_DERIVED_FEATURES_SQL = f"WITH {features_sql(TRAINING)}\nSELECT customer_id, {', '.join(DERIVED_FEATURES)} FROM derived"
CHURN_LABEL_RULES_SQL = f"""WITH {features_sql(TRAINING)}
SELECT customer_id, status, first_rule, CASE WHEN first_rule > 0 THEN 1 ELSE 0 END AS label FROM derived"""
CHURN_TRAINING_SET_SQL = _features_query(TRAINING)
CHURN_SCORING_SET_SQL = _features_query(SCORING)
CHURN_CUSTOMER_FEATURES_SQL = _features_query(ANY_CUSTOMER)
CLASS_BALANCE_SQL = f"""WITH t AS ({CHURN_TRAINING_SET_SQL})
SELECT count(*) AS samples, CAST(coalesce(sum(label), 0) AS BIGINT) AS positives,
       count(*) - CAST(coalesce(sum(label), 0) AS BIGINT) AS negatives,
       CASE WHEN count(*) > 0 THEN 100.0 * coalesce(sum(label), 0) / count(*) ELSE 0.0 END AS positive_pct
FROM t"""
