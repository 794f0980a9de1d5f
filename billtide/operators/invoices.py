"""Classified invoice facts.

Every report starts from the same fact: an invoice joined to its customer's
attributes (status, cutoff, zone, whether a settings row exists) and to its
payment rollup, with the payment date, days to pay, cutoff date and payment
period derived from them.  Reports differ only in which invoices and
customers they admit, so each is a filter over the classified invoices
(`invoice_facts`) followed by its own aggregate.

Plan: the classified invoices are built once per load -- customer attributes
(customers fully joined to current settings, one row per customer) meet the
invoices through a skew-safe join (see `joins`), the payment rollup joins on
invoice_id -- and a load job stores them partitioned by issue month, so a
report over a date range reads only that range's folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtide.config import DEFAULT_POLICY, Policy
from billtide.functions.periods import CRITICAL, PENDING, days_to_pay, payment_period, period_catalog
from billtide.operators.joins import hot_customers, join_on_key
from billtide.operators.payments import ROLLUP_CTE, payment_rollup
from billtide.sources.conform import CURRENT_SETTINGS_CTE, current_settings
from billtide.sources.tables import BillingTables


def billable(status: Column | None = None, total: Column | None = None) -> Column:
    """Invoices that count in reports: a status other than VOID and a positive total."""
    status = F.col("status") if status is None else status
    total = F.col("total") if total is None else total
    return status.isNotNull() & (status != F.lit("VOID")) & (total > 0)


def issued_between(start: dt.date, end: dt.date) -> Column:
    """Half-open issue-date range [start, end)."""
    return (F.col("issued_on") >= F.lit(start)) & (F.col("issued_on") < F.lit(end))


def classify(facts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add payment dates, days to pay, cutoff date, amount paid and period.

    ``facts`` carries issued_on, status, cutoff_days and the rollup columns
    first_paid_at and amount_paid (NULL without positive payments).
    """
    first_paid_on = F.to_date(F.col("first_paid_at"))
    d = days_to_pay(F.col("issued_on"), first_paid_on)
    return facts.select(
        "*",
        first_paid_on.alias("first_paid_on"),
        d.alias("days_to_pay"),
        F.date_add(F.col("issued_on"), F.col("cutoff_days")).alias("cutoff_date"),
        F.coalesce(F.col("amount_paid"), F.lit(0).cast("decimal(22,2)")).alias("_amount_paid"),
        payment_period(F.col("status"), d, F.col("cutoff_days"), policy).alias("period"),
    ).drop("amount_paid").withColumnRenamed("_amount_paid", "amount_paid")


FACT_COLUMNS = ("invoice_id", "customer_id", "issued_on", "status", "total", "customer_status",
                "has_settings", "cutoff_days", "zone", "first_paid_at", "first_paid_on", "days_to_pay",
                "cutoff_date", "amount_paid", "operator_id", "first_operator_id", "period", "paid_on")


def customer_attributes(tables: BillingTables) -> DataFrame:
    """One row per customer id known to customers or settings: status, cutoff, zone, has_settings."""
    cust = tables.customers.select("customer_id", F.col("status").alias("customer_status"))
    settings = current_settings(tables).select("customer_id", "cutoff_days", "zone",
                                               F.lit(True).alias("has_settings"))
    return cust.join(settings, "customer_id", "full_outer") \
        .withColumn("has_settings", F.coalesce(F.col("has_settings"), F.lit(False)))


def build_classified_invoices(tables: BillingTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every invoice with its customer's attributes, payment rollup and payment period.

    The join to customer attributes is skew-safe; the rollup joins on
    invoice_id.  Reports are filters and aggregates over this one table.
    """
    inv = tables.invoices.select("invoice_id", "customer_id", "issued_on", "status", "total", "paid_on")
    with_dim = join_on_key(inv, customer_attributes(tables), "customer_id", "left", hot_customers(tables))
    with_pay = with_dim.join(payment_rollup(tables.payments, first_operator=True), "invoice_id", "left")
    return classify(with_pay, policy).select(
        *FACT_COLUMNS[:6], F.coalesce(F.col("has_settings"), F.lit(False)).alias("has_settings"),
        *FACT_COLUMNS[7:11], F.col("days_to_pay").cast("int").alias("days_to_pay"), "cutoff_date",
        F.col("amount_paid").cast("decimal(22,2)").alias("amount_paid"), "operator_id",
        "first_operator_id", "period", "paid_on")


def classified_invoices(tables: BillingTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The classified invoices of a bundle: its stored table when present, else built once."""
    if tables.facts is not None and policy == DEFAULT_POLICY:
        return tables.facts
    return tables.memo(("classified", policy), lambda: build_classified_invoices(tables, policy))


def in_issue_range(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Invoices issued in [start, end); stored tables also prune their issue-month folders."""
    out = facts.filter(issued_between(start, end))
    if "issue_month" in facts.columns:
        last = end - dt.timedelta(days=1)
        out = out.filter((F.col("issue_month") >= F.lit(start.strftime("%Y-%m")))
                         & (F.col("issue_month") <= F.lit(last.strftime("%Y-%m"))))
    return out


def invoice_facts(tables: BillingTables, statuses: tuple[str, ...] | None = None,
                  require_settings: bool = False, zone: int | None = None, billable_only: bool = False,
                  issued: tuple[dt.date, dt.date] | None = None,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Classified invoices of one report population.

    ``statuses`` keeps customers whose status equals one of them exactly;
    ``require_settings`` drops customers without a settings row; ``zone``
    keeps one zone (0 is a real zone; a NULL zone never matches);
    ``billable_only`` keeps a status other than VOID and a positive total;
    ``issued`` keeps the half-open issue-date range [start, end).
    """
    facts = classified_invoices(tables, policy)
    if issued is not None:
        facts = in_issue_range(facts, *issued)
    if billable_only:
        facts = facts.filter(billable())
    if statuses is not None:
        facts = facts.filter(F.col("customer_status").isin(list(statuses)))
    if zone is not None:
        facts = facts.filter(F.col("zone") == F.lit(int(zone)))
        require_settings = True
    if require_settings:
        facts = facts.filter(F.col("has_settings"))
    return facts


def invoice_periods(tables: BillingTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every invoice, any status or customer, with its payment period."""
    return invoice_facts(tables, policy=policy).select(
        "invoice_id", "customer_id", "issued_on", "status", "cutoff_days", "cutoff_date",
        "first_paid_on", "days_to_pay", "amount_paid", "period")


def invoice_flags(tables: BillingTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per invoice: paid flag, arrears flag and uncapped collected percentage."""
    facts = invoice_facts(tables, policy=policy)
    paid = F.col("amount_paid").cast("double")
    total = F.col("total").cast("double")
    return facts.select(
        "invoice_id",
        F.coalesce(F.col("status") == F.lit("PAID"), F.lit(False)).alias("is_paid"),
        F.col("period").isin(CRITICAL, PENDING).alias("in_arrears"),
        F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * paid / total).alias("collected_pct"),
    )


def assigned_period_catalog(tables: BillingTables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The period catalog checked against a load: every period its invoices were given.

    The catalog's five rows are joined (full outer) with the distinct periods
    the load's invoices were assigned, so a period outside the catalog would
    surface as an extra row without position or weight.
    """
    assigned = invoice_facts(tables, policy=policy).select("period").distinct()
    return period_catalog(tables.spark).join(assigned, "period", "full_outer") \
        .select("position", "period", "weight", "description")


def invoice_analysis(tables: BillingTables, start: dt.date, end: dt.date, zone: int | None = None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Classified invoices of active customers with settings, issued in [start, end)."""
    facts = invoice_facts(tables, statuses=("ACTIVE",), require_settings=True, zone=zone,
                          billable_only=True, issued=(start, end), policy=policy)
    names = tables.customers.select("customer_id", "name")
    rows = join_on_key(facts, names, "customer_id", "inner", hot_customers(tables))
    return rows.select(
        "invoice_id", "customer_id", F.col("name").alias("customer_name"), "issued_on",
        "cutoff_days", "cutoff_date", "first_paid_on", "status", "total", "amount_paid", "period",
        "days_to_pay", "zone", "operator_id",
    )


# Reference SQL.  `facts` holds every invoice with its current settings and
# payment rollup, `d` the days to pay and `period` the payment period.
PERIOD_CASE = """CASE WHEN d IS NULL AND status = 'UNPAID' THEN 'PENDING'
            WHEN d IS NULL THEN 'NO_PAYMENT'
            WHEN d BETWEEN 0 AND 10 THEN 'OPTIMAL'
            WHEN d >= 11 AND d <= cutoff_days THEN 'ACCEPTABLE'
            WHEN d > cutoff_days AND d <= 30 THEN 'CRITICAL'
            ELSE 'PENDING' END"""

FACTS_CTE = f"""{CURRENT_SETTINGS_CTE},
{ROLLUP_CTE},
joined AS (
  SELECT i.invoice_id, i.customer_id, i.issued_on, i.status, i.total, s.cutoff_days, s.zone,
         s.customer_id IS NOT NULL AS has_settings,
         CAST(r.first_paid_at AS DATE) AS first_paid_on,
         date_diff('day', i.issued_on, CAST(r.first_paid_at AS DATE)) AS d,
         coalesce(r.amount_paid, 0) AS amount_paid, r.operator_id
  FROM invoices i
  LEFT JOIN current_settings s ON s.customer_id = i.customer_id
  LEFT JOIN rollup r ON r.invoice_id = i.invoice_id
),
facts AS (SELECT *, {PERIOD_CASE} AS period FROM joined)"""

def billable_sql(alias: str = "") -> str:
    return f"{alias}status IS NOT NULL AND {alias}status <> 'VOID' AND {alias}total > 0"

INVOICE_PERIODS_SQL = f"""WITH {FACTS_CTE}
SELECT invoice_id, customer_id, issued_on, status, cutoff_days,
       issued_on + cutoff_days AS cutoff_date, first_paid_on, d AS days_to_pay, amount_paid, period
FROM facts"""

INVOICE_FLAGS_SQL = f"""WITH {FACTS_CTE}
SELECT invoice_id, coalesce(status = 'PAID', false) AS is_paid,
       period IN ('CRITICAL', 'PENDING') AS in_arrears,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * CAST(amount_paid AS DOUBLE) / CAST(total AS DOUBLE) END
         AS collected_pct
FROM facts"""

INVOICE_ANALYSIS_SQL = f"""WITH {FACTS_CTE}
SELECT f.invoice_id, f.customer_id, c.name AS customer_name, f.issued_on, f.cutoff_days,
       f.issued_on + f.cutoff_days AS cutoff_date, f.first_paid_on, f.status, f.total, f.amount_paid,
       f.period, f.d AS days_to_pay, f.zone, f.operator_id
FROM facts f JOIN customers c ON c.customer_id = f.customer_id
WHERE c.status = 'ACTIVE' AND f.has_settings AND {billable_sql('f.')}
  AND f.issued_on >= DATE '2024-10-01' AND f.issued_on < DATE '2024-11-01'"""
