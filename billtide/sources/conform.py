"""Conforming raw extracts: typed settings, deduplicated payments, data checks.

Raw settings carry on/off flags as text and the source database's zero dates ('0000-00-00')
that no date type can hold; payments arrive from overlapping extracts, so some
rows come twice.  These functions turn them into clean, keyed tables.  Every
step is a DataFrame transformation; the ``*_job`` variants also write their
outputs (and the rows they set aside) so later jobs read a stable table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billtide.sources import lake
from billtide.sources.tables import BillingTables

_STAMP_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
ZERO_STAMP = "0000-00-00 00:00:00"
ZERO_DATE = "0000-00-00"
PARTS_PER_SPLIT = 8


def flag_on(raw: Column) -> Column:
    """True exactly when an on/off setting reads 'on' (trimmed, any case)."""
    return F.coalesce(F.lower(F.trim(raw)) == F.lit("on"), F.lit(False))


def parse_local_stamp(raw: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as a zone-less timestamp; NULL for zero or invalid values."""
    return F.when(raw.rlike(_STAMP_RE), raw.try_cast("timestamp_ntz"))


def parse_date(raw: Column) -> Column:
    """'YYYY-MM-DD' as a date; NULL for zero or invalid values."""
    return F.when(raw.rlike(_DATE_RE), raw.try_cast("date"))


def _ranked_settings(raw: DataFrame) -> DataFrame:
    # Settings rows per customer are few (one, sometimes two), so a window on
    # customer_id is a cheap, balanced shuffle; it splits winners and losers
    # in one pass.
    w = Window.partitionBy("customer_id").orderBy(F.col("setting_id").desc())
    return raw.withColumn("_rank", F.row_number().over(w))


def typed_settings(raw: DataFrame) -> DataFrame:
    """Type raw settings rows (all of them, no deduplication)."""
    return raw.select(
        "customer_id",
        "setting_id",
        "cutoff_days",
        "zone",
        flag_on(F.col("late_fee")).alias("late_fee_on"),
        flag_on(F.col("reconnection")).alias("reconnection_on"),
        parse_local_stamp(F.col("suspended_at")).alias("suspended_at"),
        parse_date(F.col("retired_on")).alias("retired_on"),
        F.coalesce(F.col("retired_on") == F.lit(ZERO_DATE), F.lit(False)).alias("retired_is_zero"),
    )


def conform_settings(raw: DataFrame) -> DataFrame:
    """One typed settings row per customer: the row with the highest setting_id."""
    return typed_settings(_ranked_settings(raw).filter(F.col("_rank") == 1).drop("_rank"))


def superseded_settings(raw: DataFrame) -> DataFrame:
    """Raw settings rows replaced by a later row of the same customer."""
    return _ranked_settings(raw).filter(F.col("_rank") > 1).drop("_rank")


def current_settings(tables: BillingTables) -> DataFrame:
    """Conformed settings of a bundle, built once."""
    return tables.memo("settings", lambda: conform_settings(tables.settings))


def conform_settings_job(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed settings table and the superseded rows (new versions); return the typed table."""
    lake.write_version(superseded_settings(raw), f"{out_dir}/customer_settings_superseded")
    return lake.written(conform_settings(raw), f"{out_dir}/customer_settings_typed")


def unique_payments(payments: DataFrame) -> DataFrame:
    """One row per payment_id; repeated extract rows are identical copies.

    Nearly every payment_id is unique, so combining rows before the shuffle
    would only fill memory.  Each piece of the table that a task reads is dealt
    to several tasks instead, so that none holds more ids as the table grows.
    """
    parts = PARTS_PER_SPLIT * max(1, payments.rdd.getNumPartitions())
    return payments.repartition(parts, "payment_id").dropDuplicates(["payment_id"])


def orphan_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Payments whose invoice_id names no invoice."""
    return payments.join(invoices.select("invoice_id"), "invoice_id", "left_anti")


def conform_payments_job(payments: DataFrame, invoices: DataFrame, out_dir: str) -> DataFrame:
    """Write deduplicated payments and quarantine those without an invoice.

    Deduplication runs first, so the quarantine holds each payment once.
    Quarantined rows stay in the main table too: a late invoice extract can
    still claim them.
    """
    cols = payments.columns
    written = lake.written(unique_payments(payments), f"{out_dir}/payments_unique")
    lake.write_version(orphan_payments(written, invoices).select(*cols), f"{out_dir}/payments_quarantine")
    return written.select(*cols)


QUALITY_RULES = (
    ("payments", "payment_repeated"),
    ("payments", "payment_orphan"),
    ("payments", "payment_nonpositive"),
    ("customer_settings", "settings_duplicate"),
    ("customer_settings", "settings_orphan"),
    ("customer_settings", "settings_zero_date"),
    ("invoices", "invoice_paid_before_issue"),
    ("invoices", "invoice_paid_without_date"),
    ("invoices", "invoice_no_status"),
    ("customers", "customer_without_settings"),
)


def _stack(df: DataFrame, table: str, rules: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{table}', '{r}', {r}" for r in rules)
    return df.selectExpr(f"stack({len(rules)}, {pairs}) as (table_name, rule, violations)")


def billing_quality_checks(tables: BillingTables) -> DataFrame:
    """Count rule violations per table: always ten rows, zero when clean.

    Each table is reduced by one aggregate of conditional counts; the orphan
    checks are left joins on the table keys.  Global aggregates always return
    one row, so every rule reports even on empty tables.
    """
    pay, inv, st, cus = tables.payments, tables.invoices, tables.settings, tables.customers

    per_payment = pay.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("invoice_id").alias("invoice_id"),
        F.first("amount").alias("amount"),
    )
    known_invoices = inv.select("invoice_id", F.lit(True).alias("_known"))
    payments_row = per_payment.join(known_invoices, "invoice_id", "left").agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("payment_repeated"),
        F.count_if(F.col("_known").isNull()).alias("payment_orphan"),
        F.count_if(F.col("amount") <= 0).alias("payment_nonpositive"),
    )

    known_customers = cus.select("customer_id", F.lit(True).alias("_known"))
    settings_row = _ranked_settings(st).join(known_customers, "customer_id", "left").agg(
        F.count_if(F.col("_rank") > 1).alias("settings_duplicate"),
        F.count_if(F.col("_known").isNull()).alias("settings_orphan"),
        F.count_if((F.col("suspended_at") == F.lit(ZERO_STAMP))
                   | (F.col("retired_on") == F.lit(ZERO_DATE))).alias("settings_zero_date"),
    )

    invoices_row = inv.agg(
        F.count_if(F.col("paid_on") < F.col("issued_on")).alias("invoice_paid_before_issue"),
        F.count_if((F.col("status") == F.lit("PAID")) & F.col("paid_on").isNull())
        .alias("invoice_paid_without_date"),
        F.count_if(F.col("status").isNull()).alias("invoice_no_status"),
    )

    with_settings = st.select("customer_id").distinct().withColumn("_has", F.lit(True))
    customers_row = cus.select("customer_id").join(with_settings, "customer_id", "left").agg(
        F.count_if(F.col("_has").isNull()).alias("customer_without_settings"),
    )

    rows = (
        _stack(payments_row, "payments", ["payment_repeated", "payment_orphan", "payment_nonpositive"])
        .unionByName(_stack(settings_row, "customer_settings",
                            ["settings_duplicate", "settings_orphan", "settings_zero_date"]))
        .unionByName(_stack(invoices_row, "invoices", ["invoice_paid_before_issue",
                                                      "invoice_paid_without_date", "invoice_no_status"]))
        .unionByName(_stack(customers_row, "customers", ["customer_without_settings"]))
    )
    return rows.select("table_name", "rule", F.col("violations").cast("bigint"))


def billing_quality_job(tables: BillingTables, out_dir: str, load_id: str) -> DataFrame:
    """Write this load's check results as a new version of its checks and return them."""
    checks = billing_quality_checks(tables)
    return lake.written(checks.withColumn("load_id", F.lit(load_id)),
                        f"{out_dir}/billing_quality_checks/load_id={load_id}").drop("load_id")


# Reference SQL: the current (highest setting_id) settings row per customer, typed.
CURRENT_SETTINGS_CTE = """current_settings AS (
  SELECT customer_id, setting_id, cutoff_days, zone,
         coalesce(lower(trim(late_fee)) = 'on', false) AS late_fee_on,
         coalesce(lower(trim(reconnection)) = 'on', false) AS reconnection_on,
         CASE WHEN regexp_full_match(suspended_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_cast(suspended_at AS TIMESTAMP) END AS suspended_at,
         CASE WHEN regexp_full_match(retired_on, '\\d{4}-\\d{2}-\\d{2}')
              THEN try_cast(retired_on AS DATE) END AS retired_on,
         coalesce(retired_on = '0000-00-00', false) AS retired_is_zero
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY setting_id DESC) AS rn
        FROM customer_settings)
  WHERE rn = 1
)"""

CONFORM_SETTINGS_SQL = f"""WITH {CURRENT_SETTINGS_CTE}
SELECT customer_id, setting_id, cutoff_days, zone, late_fee_on, reconnection_on, suspended_at,
       retired_on, retired_is_zero
FROM current_settings"""

CONFORM_PAYMENTS_SQL = """SELECT DISTINCT payment_id, invoice_id, customer_id, paid_at, operator_id, amount, method,
       extracted_at
FROM payments"""

BILLING_QUALITY_SQL = """WITH per_payment AS (
  SELECT payment_id, count(*) AS copies, any_value(invoice_id) AS invoice_id, any_value(amount) AS amount
  FROM payments GROUP BY payment_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY setting_id DESC) AS rn
  FROM customer_settings
)
SELECT 'payments' AS table_name, 'payment_repeated' AS rule,
       CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS violations FROM per_payment
UNION ALL SELECT 'payments', 'payment_orphan', count(*) FROM per_payment
  WHERE invoice_id NOT IN (SELECT invoice_id FROM invoices)
UNION ALL SELECT 'payments', 'payment_nonpositive', count(*) FROM per_payment WHERE amount <= 0
UNION ALL SELECT 'customer_settings', 'settings_duplicate', count(*) FROM ranked WHERE rn > 1
UNION ALL SELECT 'customer_settings', 'settings_orphan', count(*) FROM customer_settings
  WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'customer_settings', 'settings_zero_date', count(*) FROM customer_settings
  WHERE suspended_at = '0000-00-00 00:00:00' OR retired_on = '0000-00-00'
UNION ALL SELECT 'invoices', 'invoice_paid_before_issue', count(*) FROM invoices WHERE paid_on < issued_on
UNION ALL SELECT 'invoices', 'invoice_paid_without_date', count(*) FROM invoices
  WHERE status = 'PAID' AND paid_on IS NULL
UNION ALL SELECT 'invoices', 'invoice_no_status', count(*) FROM invoices WHERE status IS NULL
UNION ALL SELECT 'customers', 'customer_without_settings', count(*) FROM customers
  WHERE customer_id NOT IN (SELECT customer_id FROM customer_settings)"""
