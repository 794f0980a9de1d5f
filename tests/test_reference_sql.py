"""Each query against its reference SQL, on the sample load and on the odd-rows load."""

import pytest

from billtide.functions import periods
from billtide.operators import  invoices, payments, reports
from billtide.plans import jobs
from billtide.sources import conform

from helpers import assert_same, duck

CASES = [
    ("payment_rollup", jobs.payment_rollup, payments.PAYMENT_ROLLUP_SQL, "invoice_id"),
    ("conform_settings", jobs.conform_settings, conform.CONFORM_SETTINGS_SQL, "customer_id"),
    ("conform_payments", jobs.conform_payments, conform.CONFORM_PAYMENTS_SQL, "payment_id"),
    ("billing_quality_checks", jobs.billing_quality_checks, conform.BILLING_QUALITY_SQL, "rule"),
    ("invoice_periods", jobs.invoice_periods, invoices.INVOICE_PERIODS_SQL, "invoice_id"),
    ("invoice_flags", jobs.invoice_flags, invoices.INVOICE_FLAGS_SQL, "invoice_id"),
    ("invoice_analysis", jobs.invoice_analysis, invoices.INVOICE_ANALYSIS_SQL, "invoice_id"),
    ("payment_behavior", jobs.payment_behavior, reports.PAYMENT_BEHAVIOR_SQL, "period"),
    ("payment_behavior_by_zone", jobs.payment_behavior_by_zone, reports.PAYMENT_BEHAVIOR_BY_ZONE_SQL,
     ["zone", "period"]),
    ("payment_behavior_by_month", jobs.payment_behavior_by_month, reports.PAYMENT_BEHAVIOR_BY_MONTH_SQL,
     ["month", "period"]),
    ("payment_behavior_by_operator", jobs.payment_behavior_by_operator, reports.PAYMENT_BEHAVIOR_BY_OPERATOR_SQL,
     ["operator_id", "period"]),
    ("annual_months", jobs.annual_months, reports.ANNUAL_MONTHS_SQL, ["month", "period"]),
    ("annual_summary", jobs.annual_summary, reports.ANNUAL_SUMMARY_SQL, "period"),
    ("annual_summary_all_years", jobs.annual_summary_all_years, reports.ANNUAL_SUMMARY_ALL_YEARS_SQL,
     ["year", "period"]),
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def load(request, sample_dir, odd_dir):
    folder = sample_dir if request.param == "sample" else odd_dir
    return folder, duck(folder)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, load, name, job, sql, key):
    folder, con = load
    assert_same(job(spark, folder), con, sql, key)


def test_period_catalog_is_fixed(spark, sample_dir):
    rows = [tuple(r) for r in jobs.period_catalog(spark, sample_dir).orderBy("position").collect()]
    assert rows == list(periods.PERIOD_CATALOG)
