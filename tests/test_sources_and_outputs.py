"""Conforming, data checks, contacts, search, paging, documents and streaming upserts on built rows."""

import datetime as dt
import json
import os
import tempfile

import pytest
from billtide.operators import ranking as rk
from billtide.operators.payments import payment_rollup
from billtide.sources import conform as cf
from billtide.sources.copy import copy_billing
from billtide.streaming import payments as st

from builders import D, TS, customer, invoice, make_tables, payment, setting


def test_conform_settings(spark):
    t = make_tables(spark, [customer(1), customer(2)], [
        setting(1, 1, late_fee=" ON ", reconnection="off", suspended_at="0000-00-00 00:00:00", retired_on="0000-00-00"),
        setting(5, 1, late_fee="on", reconnection="", suspended_at="2025-10-01 08:30:00", retired_on="2025-09-30"),
        setting(2, 2, late_fee=None, reconnection="On", suspended_at="2025-02-30 10:00:00", retired_on=None),
        setting(3, 99, cutoff=None, zone=0),     # settings of a customer that no longer exists are kept
    ])
    rows = {r["customer_id"]: r for r in cf.conform_settings(t.settings).collect()}
    assert set(rows) == {1, 2, 99}
    r1 = rows[1]
    assert (r1["setting_id"], r1["late_fee_on"], r1["reconnection_on"]) == (5, True, False)
    assert r1["suspended_at"] == TS(2025, 10, 1, 8, 30) and r1["retired_on"] == D(2025, 9, 30)
    assert r1["retired_is_zero"] is False
    r2 = rows[2]
    assert (r2["late_fee_on"], r2["reconnection_on"], r2["suspended_at"]) == (False, True, None)
    assert rows[99]["zone"] == 0 and rows[99]["cutoff_days"] is None
    superseded = [r["setting_id"] for r in cf.superseded_settings(t.settings).collect()]
    assert superseded == [1]
    zero = make_tables(spark, settings=[setting(1, 1, retired_on="0000-00-00")])
    assert cf.conform_settings(zero.settings).first()["retired_is_zero"] is True


def test_quality_checks_count_each_rule(spark):
    t = make_tables(
        spark,
        [customer(1), customer(2)],
        [setting(1, 1), setting(2, 1, suspended_at="0000-00-00 00:00:00"), setting(3, 7)],
        [invoice(10, 1, D(2025, 1, 10), "PAID", paid_on=D(2025, 1, 8)), invoice(11, 1, D(2025, 1, 10), "PAID"),
         invoice(12, 2, D(2025, 1, 10), None)],
        [payment(1, 10, TS(2025, 1, 8)), payment(1, 10, TS(2025, 1, 8)), payment(2, 99, TS(2025, 1, 9)),
         payment(3, 10, TS(2025, 1, 9), amount=-5), payment(4, 10, TS(2025, 1, 9), amount=0)])
    got = {r["rule"]: r["violations"] for r in cf.billing_quality_checks(t).collect()}
    assert got == {
        "payment_repeated": 1, "payment_orphan": 1, "payment_nonpositive": 2,
        "settings_duplicate": 1, "settings_orphan": 1, "settings_zero_date": 1,
        "invoice_paid_before_issue": 1, "invoice_paid_without_date": 1, "invoice_no_status": 1,
        "customer_without_settings": 1,
    }
    empty = make_tables(spark)
    assert {r["violations"] for r in cf.billing_quality_checks(empty).collect()} == {0}


def test_ranking_pages_are_disjoint_and_complete(spark):
    custs = [customer(i) for i in range(1, 8)]
    invs, pays = [], []
    for i in range(1, 8):
        for j in range(2):
            iid = i * 10 + j
            invs.append(invoice(iid, i, D(2025, 1, 1)))
            pays.append(payment(iid, iid, TS(2025, 1, 1) + dt.timedelta(days=(i % 3) * 12)))
    t = make_tables(spark, custs, [setting(i, i, cutoff=15) for i in range(1, 8)], invs, pays)
    pages = [[r["customer_id"] for r in rk.global_ranking(t, page=p, size=3).collect()] for p in (1, 2, 3, 4)]
    everything = [r["customer_id"] for r in rk.global_ranking(t, unlimited=True).collect()]
    assert pages[0] + pages[1] + pages[2] == everything and pages[3] == []
    assert len(everything) == 7
    totals = rk.global_ranking_totals(t, page=0, size=3).first()
    assert (totals["page"], totals["size"], totals["total_customers"], totals["total_pages"]) == (1, 3, 7, 3)
    big = rk.global_ranking_totals(t, size=1000).first()
    assert big["size"] == 100
    unlimited = rk.global_ranking_totals(t, unlimited=True).first()
    assert (unlimited["size"], unlimited["total_pages"]) == (7, 1)
    assert rk.global_ranking_totals(t, tier="nothing").first()["total_pages"] == 0


def _land(spark, rows, folder):
    spark.createDataFrame(rows, make_tables(spark).payments.schema).coalesce(1) \
        .write.mode("append").parquet(folder)


def test_stream_rollup_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = (os.path.join(root, x) for x in ("landing", "table", "ckpt"))
    utc = dt.timezone.utc
    first = [payment(1, 10, TS(2025, 1, 1), extracted_at=dt.datetime(2025, 1, 2, tzinfo=utc)),
             payment(1, 10, TS(2025, 1, 1), extracted_at=dt.datetime(2025, 1, 2, tzinfo=utc)),   # copy
             payment(2, 11, TS(2025, 1, 3), amount=-10, extracted_at=dt.datetime(2025, 1, 3, tzinfo=utc))]
    second = [payment(3, 10, TS(2024, 12, 20), amount=500, operator_id=0,                            # weeks late
                      extracted_at=dt.datetime(2025, 2, 1, tzinfo=utc)),
              payment(4, 11, TS(2025, 1, 4), extracted_at=dt.datetime(2025, 2, 2, tzinfo=utc))]
    _land(spark, first, landing)
    st.run_payment_rollup(spark, landing, table, ckpt, max_files_per_trigger=1)
    _land(spark, second, landing)
    got = {r["invoice_id"]: r for r in st.run_payment_rollup(spark, landing, table, ckpt).collect()}
    want = {r["invoice_id"]: r for r in payment_rollup(
        spark.createDataFrame(first + second, make_tables(spark).payments.schema)).collect()}
    assert got == want
    assert float(got[10]["amount_paid"]) == 100500.0 and got[10]["first_paid_at"] == TS(2024, 12, 20)
    assert {r["invoice_id"]: r for r in st.current_rows(spark, table).collect()} == want


def test_period_upsert_seeds_every_invoice(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = (os.path.join(root, x) for x in ("landing", "table", "ckpt"))
    t = make_tables(spark, [customer(1)], [setting(1, 1, cutoff=15)],
                    [invoice(10, 1, D(2025, 1, 1), "PAID"), invoice(11, 1, D(2025, 1, 1), "UNPAID")], [])
    _land(spark, [payment(1, 10, TS(2025, 1, 20))], landing)
    got = {r["invoice_id"]: r["period"] for r in
           st.run_period_upsert(spark, t.invoices, t.settings, landing, table, ckpt).collect()}
    assert got == {10: "CRITICAL", 11: "PENDING"}
    # paid earlier than the first payment, extracted later
    _land(spark, [payment(2, 10, TS(2025, 1, 2), extracted_at=dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc))],
          landing)
    got = {r["invoice_id"]: r["period"] for r in
           st.run_period_upsert(spark, t.invoices, t.settings, landing, table, ckpt).collect()}
    assert got == {10: "OPTIMAL", 11: "PENDING"}


def test_copy_replaces_previous_copy(spark, sample_dir):
    lake = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    from billtide.sources.copy import extract_reader
    first, again = ({r["table_name"]: r["row_count"] for r in copy_billing(spark, extract_reader(spark, sample_dir), lake, "copied").collect()}
                    for _ in range(2))
    assert first == again and set(first) == {"customers", "customer_settings", "invoices", "payments"}
    assert {name: spark.table(f"copied.{name}").count() for name in again} == again
    copied = spark.table("copied.customer_settings")
    assert copied.schema["retired_on"].dataType.simpleString() == "string"


def test_stream_takes_late_extracts_copies_and_replays(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table = os.path.join(root, "landing"), os.path.join(root, "table")
    utc = dt.timezone.utc
    newest = payment(1, 10, TS(2025, 3, 1), extracted_at=dt.datetime(2025, 3, 2, tzinfo=utc))
    late = payment(2, 10, TS(2025, 1, 1), extracted_at=dt.datetime(2025, 1, 2, tzinfo=utc))
    schema = make_tables(spark).payments.schema
    for rows, checkpoint in (([newest], "a"), ([late], "a"), ([newest, late], "a"), ([], "b")):
        if rows:
            _land(spark, rows, landing)
        got = st.run_payment_rollup(spark, landing, table, os.path.join(root, checkpoint), max_files_per_trigger=1)
    assert got.collect() == payment_rollup(spark.createDataFrame([newest, late], schema)).collect()


def test_period_upsert_follows_invoices_and_settings(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = (os.path.join(root, x) for x in ("landing", "table", "ckpt"))
    _land(spark, [payment(1, 10, TS(2025, 1, 20)), payment(2, 12, TS(2025, 1, 20))], landing)
    before = make_tables(spark, [customer(1)], [setting(1, 1, cutoff=15)],
                         [invoice(10, 1, D(2025, 1, 1), "PAID"), invoice(11, 1, D(2025, 1, 1), "UNPAID")], [])
    st.run_period_upsert(spark, before.invoices, before.settings, landing, table, ckpt)
    now = make_tables(spark, [customer(1)], [setting(1, 1, cutoff=25)],
                      [invoice(10, 1, D(2025, 1, 1), "PAID"), invoice(11, 1, D(2025, 1, 1), "PAID"), invoice(12, 1, D(2025, 1, 18), "PAID")], [])
    got = {r["invoice_id"]: r["period"] for r in
           st.run_period_upsert(spark, now.invoices, now.settings, landing, table, ckpt).collect()}
    assert got == {10: "ACCEPTABLE", 11: "NO_PAYMENT", 12: "OPTIMAL"}


def test_payment_dedup_ignores_batching_and_order(spark):
    utc = dt.timezone.utc
    rows = [payment(i, 10 + i % 3, TS(2025, 1, 1 + i), extracted_at=dt.datetime(2025, 1, 2 + i, tzinfo=utc))
            for i in range(6)]
    schema = make_tables(spark).payments.schema
    once = spark.createDataFrame(rows, schema)
    batches = spark.createDataFrame(rows[3:] + rows[:4] + rows[1:2], schema).repartition(4)
    a = sorted(tuple(r) for r in cf.unique_payments(once).collect())
    b = sorted(tuple(r) for r in cf.unique_payments(batches).collect())
    assert a == b and len(a) == 6


def test_ranking_search_and_tier_filters(spark):
    # made-up customers; all pay on day 1, except customer 3 who never pays
    custs = [customer(1, name="José Pérez"), customer(2, name="Ana Gómez", national_id="1.234.567"),
             customer(3, name="PEREZ LTDA")]
    invs, pays = [], []
    for c in (1, 2, 3):
        for j in range(2):
            iid = c * 10 + j
            invs.append(invoice(iid, c, D(2025, 1, 1), "PAID" if c != 3 else "UNPAID"))
            if c != 3:
                pays.append(payment(iid, iid, TS(2025, 1, 2)))
    t = make_tables(spark, custs, [setting(c, c) for c in (1, 2, 3)], invs, pays)
    assert sorted(r["customer_id"] for r in rk.global_ranking(t, search="perez").collect()) == [1, 3]
    assert [r["customer_id"] for r in rk.global_ranking(t, search="234").collect()] == [2]
    assert [r["customer_id"] for r in rk.global_ranking(t, tier="critical").collect()] == [3]
    assert [r["customer_id"] for r in rk.global_ranking(t, order="best").collect()] == [1, 2, 3]
    totals = rk.global_ranking_totals(t, search="perez", tier="low").first()
    assert (totals["total_customers"], totals["total_pages"]) == (1, 1)
