"""Lifetime ranking of active customers.

The ranking counts each payment condition on its own (an invoice can be both
optimal and critical when the cutoff is under 10 days), so its scores can
exceed 100; it is deliberately not the mutually exclusive period count of
`customers`.  Settings are optional here: without a cutoff, the cutoff tests
are simply false.

Plan: one per-customer aggregate over the billable invoices of active
customers (counts and the overdue sum together), filtered by the invoice
threshold, then joined to names and contacts -- a join of one row per
customer on each side.  Pages use a distributed sort with offset and limit;
totals and portfolio statistics are single global aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtide.config import DEFAULT_POLICY, Policy
from billtide.functions.contacts import contains_folded, ranking_contacts
from billtide.functions.periods import ranking_flags
from billtide.functions.rounding import half_even_sql, ratio_half_even
from billtide.functions.scores import HIGH, LOW, MEDIUM, CRITICAL, payment_score, risk_tier
from billtide.operators.customers import score_sql, tier_sql
from billtide.operators.invoices import FACTS_CTE, billable_sql, invoice_facts
from billtide.sources.tables import BillingTables


def ranking_base(tables: BillingTables, threshold: int | None = None,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per active customer with at least ``threshold`` billable invoices: independent counts and overdue sum."""
    threshold = policy.min_rated_invoices if threshold is None else int(threshold)
    facts = invoice_facts(tables, statuses=("ACTIVE",), billable_only=True, policy=policy)
    d, c = F.col("days_to_pay"), F.col("cutoff_days")
    flags = ranking_flags(d, c, policy)
    overdue = F.when(d.isNotNull() & c.isNotNull() & (d > c), d - c).otherwise(F.lit(0))
    return facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.count_if(flags["optimal"]).alias("optimal_count"),
        F.count_if(flags["acceptable"]).alias("acceptable_count"),
        F.count_if(flags["critical"]).alias("critical_count"),
        F.count_if(flags["pending"]).alias("pending_count"),
        F.sum(overdue).cast("bigint").alias("overdue_days"),
    ).filter(F.col("invoice_count") >= threshold)


def ranking_counts(tables: BillingTables, threshold: int | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Lifetime independent condition counts per active customer."""
    return ranking_base(tables, threshold, policy).select(
        "customer_id", "invoice_count", "optimal_count", "acceptable_count", "critical_count",
        "pending_count")


def _avg_overdue() -> Column:
    return ratio_half_even("overdue_days", "invoice_count", 1, 0.0)


def avg_days_overdue(tables: BillingTables, threshold: int | None = None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Mean days paid past the cutoff per active customer (0 for invoices not late)."""
    return ranking_base(tables, threshold, policy).select(
        "customer_id", _avg_overdue().alias("avg_days_overdue"))


def _scored(tables: BillingTables, policy: Policy) -> DataFrame:
    base = ranking_base(tables, policy.min_rated_invoices, policy)
    score = payment_score("invoice_count", "optimal_count", "acceptable_count", "critical_count")
    return base.select(
        "*",
        score.alias("score"),
        risk_tier(score, F.col("invoice_count"), policy).alias("tier"),
        F.col("optimal_count").alias("on_time"),
        (F.col("acceptable_count") + F.col("critical_count") + F.col("pending_count")).alias("late"),
        _avg_overdue().alias("avg_days_overdue"),
    )


def _filtered(tables: BillingTables, search: str | None, tier: str | None,
              policy: Policy) -> DataFrame:
    scored = _scored(tables, policy)
    c = tables.customers
    cust = c.select("customer_id", "name", "status", c["national_id"].alias("_raw_id"),
                    *ranking_contacts(c))
    rows = scored.join(cust, "customer_id", "inner")
    if search:
        rows = rows.filter(contains_folded(F.col("name"), search) | contains_folded(F.col("_raw_id"), search))
    if tier:
        rows = rows.filter(F.col("tier") == F.lit(tier.upper()))
    return rows.select("customer_id", "name", "national_id", "phone", "email", "address", "status",
                       "score", "tier", "invoice_count", "on_time", "late", "avg_days_overdue")


def clamp_paging(page: int | None, size: int | None, unlimited: bool) -> tuple[int, int | None]:
    """Page at least 1; size within 1..100 unless unlimited (then no size)."""
    page = max(1, int(page or 1))
    if unlimited:
        return page, None
    size = 50 if size is None else int(size)
    return page, min(100, max(1, size))


def global_ranking(tables: BillingTables, page: int = 1, size: int = 50, order: str = "worst",
                   search: str | None = None, tier: str | None = None, unlimited: bool = False,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One page of the lifetime ranking, worst or best scores first, ties by customer_id."""
    if order not in ("best", "worst"):
        raise ValueError("order must be 'best' or 'worst'")
    page, size = clamp_paging(page, size, unlimited)
    rows = _filtered(tables, search, tier, policy)
    sort = F.col("score").asc() if order == "worst" else F.col("score").desc()
    ordered = rows.orderBy(sort, F.col("customer_id").asc())
    if size is None:
        return ordered
    return ordered.offset((page - 1) * size).limit(size)


def global_ranking_totals(tables: BillingTables, page: int = 1, size: int = 50,
                          search: str | None = None, tier: str | None = None, unlimited: bool = False,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Matching customers and page count of the ranking after filters."""
    page, size = clamp_paging(page, size, unlimited)
    total = _filtered(tables, search, tier, policy).agg(F.count(F.lit(1)).alias("total_customers"))
    size_col = F.col("total_customers") if size is None else F.lit(size).cast("bigint")
    pages = F.when(size_col > 0, F.ceil(F.col("total_customers") / size_col)).otherwise(F.lit(0))
    return total.select(
        F.lit(page).cast("int").alias("page"),
        size_col.cast("int").alias("size"),
        F.col("total_customers").cast("bigint").alias("total_customers"),
        pages.cast("bigint").alias("total_pages"),
    )


def global_stats(tables: BillingTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Portfolio statistics over the whole ranking: tiers, mean score and invoice sums."""
    scored = _scored(tables, policy)
    t = F.col("tier")
    cents = F.round(F.col("score") * 100).cast("bigint")  # scores carry exactly 2 decimals
    agg = scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(t == F.lit(LOW)).alias("low"),
        F.count_if(t == F.lit(MEDIUM)).alias("medium"),
        F.count_if(t == F.lit(HIGH)).alias("high"),
        F.count_if(t == F.lit(CRITICAL)).alias("critical"),
        F.coalesce(F.sum(cents), F.lit(0)).alias("_cents"),
        F.coalesce(F.sum("invoice_count"), F.lit(0)).alias("invoice_total"),
        F.coalesce(F.sum("on_time"), F.lit(0)).alias("on_time_total"),
        F.coalesce(F.sum("late"), F.lit(0)).alias("late_total"),
    )
    # mean of scores = cents / (100 * customers), rounded at 1 decimal
    mean = ratio_half_even("_cents", "customers * 100", 1, 0.0)
    return agg.select(
        F.col("customers").cast("bigint"), F.col("low").cast("bigint"), F.col("medium").cast("bigint"),
        F.col("high").cast("bigint"), F.col("critical").cast("bigint"), mean.alias("mean_score"),
        F.col("invoice_total").cast("bigint"), F.col("on_time_total").cast("bigint"),
        F.col("late_total").cast("bigint"),
    )



# Reference SQL: independent condition counts of active customers (settings optional).
RANKING_BASE_CTE = f"""{FACTS_CTE},
ranked_facts AS (
  SELECT f.* FROM facts f JOIN customers c ON c.customer_id = f.customer_id
  WHERE c.status = 'ACTIVE' AND {billable_sql('f.')}
),
ranking AS (
  SELECT customer_id, count(*) AS invoice_count,
         count(*) FILTER (WHERE d BETWEEN 0 AND 10) AS optimal_count,
         count(*) FILTER (WHERE d >= 11 AND d <= cutoff_days) AS acceptable_count,
         count(*) FILTER (WHERE d > cutoff_days AND d <= 30) AS critical_count,
         count(*) FILTER (WHERE d IS NULL OR d > 30) AS pending_count,
         sum(CASE WHEN d IS NOT NULL AND cutoff_days IS NOT NULL AND d > cutoff_days THEN d - cutoff_days
                  ELSE 0 END) AS overdue_days
  FROM ranked_facts GROUP BY customer_id HAVING count(*) >= 2
),
scored AS (
  SELECT *, {score_sql("invoice_count", "optimal_count", "acceptable_count", "critical_count")} AS score,
         optimal_count AS on_time, acceptable_count + critical_count + pending_count AS late,
         {half_even_sql("overdue_days", "invoice_count", 1)} AS avg_days_overdue
  FROM ranking
)"""

RANKING_COUNTS_SQL = f"""WITH {RANKING_BASE_CTE}
SELECT customer_id, invoice_count, optimal_count, acceptable_count, critical_count, pending_count FROM ranking"""

AVG_DAYS_OVERDUE_SQL = f"WITH {RANKING_BASE_CTE}\nSELECT customer_id, avg_days_overdue FROM scored"

GLOBAL_RANKING_SQL = f"""WITH {RANKING_BASE_CTE}
SELECT s.customer_id, c.name, coalesce(c.national_id, 'no id') AS national_id,
       CASE WHEN c.mobile IS NOT NULL AND c.mobile <> '' THEN c.mobile
            WHEN c.phone IS NOT NULL AND c.phone <> '' THEN c.phone ELSE 'no phone' END AS phone,
       coalesce(c.email, 'no email') AS email, coalesce(c.address, 'no address') AS address, c.status,
       s.score, {tier_sql("s.score", "s.invoice_count")} AS tier, s.invoice_count, s.on_time, s.late,
       s.avg_days_overdue
FROM scored s JOIN customers c ON c.customer_id = s.customer_id
ORDER BY s.score ASC, s.customer_id ASC LIMIT 50"""

GLOBAL_RANKING_TOTALS_SQL = f"""WITH {RANKING_BASE_CTE}
SELECT 1 AS page, 50 AS size, count(*) AS total_customers, CAST(ceil(count(*) / 50.0) AS BIGINT) AS total_pages
FROM scored"""

GLOBAL_STATS_SQL = f"""WITH {RANKING_BASE_CTE},
tiers AS (SELECT *, {tier_sql("score", "invoice_count")} AS tier,
                 CAST(round(score * 100) AS BIGINT) AS cents FROM scored)
SELECT count(*) AS customers,
       count(*) FILTER (WHERE tier = 'LOW') AS low, count(*) FILTER (WHERE tier = 'MEDIUM') AS medium,
       count(*) FILTER (WHERE tier = 'HIGH') AS high, count(*) FILTER (WHERE tier = 'CRITICAL') AS critical,
       {half_even_sql("coalesce(sum(cents), 0)", "count(*) * 100", 1)} AS mean_score,
       CAST(coalesce(sum(invoice_count), 0) AS BIGINT) AS invoice_total,
       CAST(coalesce(sum(on_time), 0) AS BIGINT) AS on_time_total,
       CAST(coalesce(sum(late), 0) AS BIGINT) AS late_total
FROM tiers"""
