"""Invariants across reports on the sample load: totals add up, views agree, layout does not matter."""

import pytest
from pyspark.sql import functions as F
from billtide.operators import reports as rp
from billtide.sources.conform import conform_settings
from billtide.sources.tables import load_billing


def test_months_sum_to_the_year(spark, sample_dir):
    t = load_billing(spark, sample_dir)
    months = rp.annual_months(t, 2024).groupBy("period").agg(F.sum("invoice_count").alias("n"))
    year = {r["period"]: r["invoice_count"] for r in rp.annual_summary(t, 2024).collect()}
    assert {r["period"]: r["n"] for r in months.collect()} == year
    by_year = {r["period"]: r["invoice_count"] for r in
               rp.annual_summary_all_years(t).filter("year = 2024").collect()}
    assert by_year == year


def test_zone_reports_add_up_to_the_range_report(spark, sample_dir):
    t = load_billing(spark, sample_dir)
    import datetime as dt
    start, end = dt.date(2024, 10, 1), dt.date(2024, 11, 1)
    zones = rp.payment_behavior_by_zone(t, start, end).groupBy("period").agg(F.sum("invoice_count").alias("n"))
    whole = {r["period"]: r["invoice_count"] for r in rp.payment_behavior(t, start, end).collect()}
    assert {r["period"]: r["n"] for r in zones.collect()} == whole
