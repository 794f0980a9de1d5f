"""Payment periods: how soon an invoice was first paid.

An invoice is classified from its status, the days ``d`` between issue and
the first positive payment, and the customer's cutoff ``c`` (days after issue
before disconnection).  First match wins:

1. no payment and status UNPAID  -> PENDING
2. no payment, any other status  -> NO_PAYMENT
3. 0 <= d <= 10                  -> OPTIMAL
4. 11 <= d <= c                  -> ACCEPTABLE
5. c < d <= 30                   -> CRITICAL
6. anything else (d < 0 too)     -> PENDING

Comparisons with a NULL cutoff are false, so such invoices paid on day 11..30
fall through to PENDING.  The ranking uses a different, overlapping set of
tests (`ranking_flags`), where each condition is counted on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.config import DEFAULT_POLICY, Policy

OPTIMAL, ACCEPTABLE, CRITICAL, PENDING, NO_PAYMENT = (
    "OPTIMAL", "ACCEPTABLE", "CRITICAL", "PENDING", "NO_PAYMENT")

# The five payment periods in report order: (position, period, score weight, description).
PERIOD_CATALOG = (
    (1, "OPTIMAL", 100, "paid 0 to 10 days after issue"),
    (2, "ACCEPTABLE", 75, "paid from day 11 up to the cutoff"),
    (3, "CRITICAL", 40, "paid after the cutoff, by day 30"),
    (4, "PENDING", 0, "unpaid, or paid after day 30 or before issue"),
    (5, "NO_PAYMENT", 0, "closed without any recorded payment"),
)
PERIODS = tuple(p for _, p, _, _ in PERIOD_CATALOG)
WEIGHTS = {p: w for _, p, w, _ in PERIOD_CATALOG}

CATALOG_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("period", T.StringType(), False),
    T.StructField("weight", T.IntegerType(), False),
    T.StructField("description", T.StringType(), False),
])


def period_catalog(spark: SparkSession) -> DataFrame:
    """The five periods with position, weight and description (a fixed 5-row table)."""
    return spark.createDataFrame(list(PERIOD_CATALOG), CATALOG_SCHEMA)


def days_to_pay(issued_on: Column, first_paid_on: Column) -> Column:
    """Calendar days from issue to first payment; NULL without payment."""
    return F.datediff(first_paid_on, issued_on)


def payment_period(status: Column, d: Column, cutoff: Column,
                   policy: Policy = DEFAULT_POLICY) -> Column:
    """The period of an invoice (first matching rule wins)."""
    return (
        F.when(d.isNull() & (status == F.lit("UNPAID")), F.lit(PENDING))
        .when(d.isNull(), F.lit(NO_PAYMENT))
        .when((d >= 0) & (d <= policy.optimal_days), F.lit(OPTIMAL))
        .when((d >= policy.optimal_days + 1) & (d <= cutoff), F.lit(ACCEPTABLE))
        .when((d > cutoff) & (d <= policy.critical_days), F.lit(CRITICAL))
        .otherwise(F.lit(PENDING))
    )


def period_weight(period: Column) -> Column:
    """Score weight of a period."""
    expr = F.lit(0)
    for p in reversed(PERIODS):
        expr = F.when(period == F.lit(p), F.lit(WEIGHTS[p])).otherwise(expr)
    return expr.cast("int")


def ranking_flags(d: Column, cutoff: Column, policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Independent ranking conditions: an invoice may meet two, one or none.

    With a cutoff under 10 an invoice can be both optimal and critical; with
    a cutoff over 30 both acceptable and pending; a negative ``d`` (payment
    recorded before issue), or a NULL cutoff with ``d`` in 11..30, meets none.
    """
    paid = d.isNotNull()
    return {
        "optimal": F.coalesce(paid & (d >= 0) & (d <= policy.optimal_days), F.lit(False)),
        "acceptable": F.coalesce(paid & (d >= policy.optimal_days + 1) & (d <= cutoff), F.lit(False)),
        "critical": F.coalesce(paid & (d > cutoff) & (d <= policy.critical_days), F.lit(False)),
        "pending": F.coalesce(~paid | (d > policy.critical_days), F.lit(False)),
    }


PERIOD_CATALOG_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({pos}, '{p}', {w}, '{d}')" for pos, p, w, d in PERIOD_CATALOG) + ") AS t(position, period, weight, description)"
