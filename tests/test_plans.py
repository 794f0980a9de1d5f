"""Plan shape: no Python UDFs, no unpartitioned windows, filters and column pruning at the scan."""

import re

import pytest

from billtide.plans import jobs
from billtide.sources.conform import unique_payments
from billtide.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED = ["invoice_periods", "invoice_analysis", "payment_behavior_by_zone", "payment_behavior_by_month",
           "customer_history", "top_customers", "global_ranking", "global_stats", "churn_customer_features",
           "risk_factors", "stratified_split", "cv_folds", "billing_quality_checks"]


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_global_window(spark, sample_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sample_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), plan


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_reads_only_its_months(spark, sample_dir):
    text = _formatted(jobs.invoice_analysis(spark, sample_dir))
    scans = [block for block in text.split("\n\n") if block.lstrip("(0123456789) ").startswith("Scan parquet")
             and "classified_invoices" in block]
    assert scans, text
    scan = scans[0]
    assert "PartitionFilters: [isnotnull(issue_month" in scan and "2024-10" in scan, scan
    assert "GreaterThanOrEqual(issued_on,2024-10-01)" in scan and "GreaterThan(total,0.00)" in scan, scan
    assert "first_paid_at" not in scan.split("ReadSchema:")[1], scan


def test_feature_scan_prunes_columns(spark, sample_dir):
    text = _plan(jobs.churn_customer_features(spark, sample_dir))
    inv = [line for line in text.splitlines() if "FileScan parquet" in line and "issued_on" in line]
    assert inv and all("due_on" not in s and "collected" not in s and "invoice_id" not in s for s in inv), inv


def test_stream_batches_read_only_touched_invoice_blocks(spark, sample_dir):
    import tempfile

    from billtide.operators.payments import payment_rollup
    from billtide.sources.tables import load_billing
    from billtide.streaming import payments as st

    t = load_billing(spark, sample_dir)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    attrs = st.invoice_attributes(spark, t.invoices, t.settings, root)
    changed = st._period_changes(payment_rollup(t.payments).limit(5), attrs, st.DEFAULT_POLICY)
    assert "dynamicpruningexpression(" in _formatted(changed)


def test_payments_are_dealt_out_before_copies_are_removed(spark, sample_dir):
    payments = read_table(spark, sample_dir, "payments")
    before_shuffle = _plan(unique_payments(payments)).split("hashpartitioning(payment_id", 1)[1]
    assert "Aggregate" not in before_shuffle
    in_twice_the_files = unique_payments(payments.union(payments))
    assert in_twice_the_files.rdd.getNumPartitions() == 2 * unique_payments(payments).rdd.getNumPartitions()
    assert in_twice_the_files.count() == payments.select("payment_id").distinct().count()
