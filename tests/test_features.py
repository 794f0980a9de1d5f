"""Churn features, label rules, risk factors and churn tiers on hand-made rows."""

import datetime as dt

import pytest
from billtide.operators import features as fe

from builders import D, customer, invoice, make_tables, setting

T = D(2025, 11, 15)
COHORT = fe.Cohort(as_of=T, months=12, min_invoices=1, statuses=("ACTIVE", "RETIRED", "SUSPENDED"))


def ago(days):
    return T - dt.timedelta(days=days)


@pytest.fixture(scope="module")
def tables(spark):
    custs = [customer(1), customer(2), customer(3), customer(4), customer(5), customer(6, status="RETIRED"),
             customer(7), customer(8), customer(9, status="INSTALLING")]
    sets = [
        setting(11, 1, cutoff=0, suspended_at=(T - dt.timedelta(days=29)).isoformat() + " 10:00:00"),
        setting(12, 2, cutoff=10, suspended_at=(T - dt.timedelta(days=30)).isoformat() + " 23:00:00",
                late_fee=" ON", reconnection="on"),
        setting(13, 3, cutoff=15, retired_on="0000-00-00"),      # zero retirement date: excluded
        setting(14, 5, cutoff=15, suspended_at="0000-00-00 00:00:00"),
        setting(15, 6, cutoff=15, retired_on="2025-01-02"),
        setting(16, 7, cutoff=None, zone=None),
        setting(17, 7, cutoff=20, zone=0),                       # the later row wins
    ]
    invs = [
        # customer 1: oldest invoice exactly 90 days old, lags 5 and 7, cutoff 0
        invoice(101, 1, ago(90), "PAID", paid_on=ago(85)),
        invoice(102, 1, ago(60), "PAID", paid_on=ago(53)),
        invoice(103, 1, ago(30), "VOID", total=50000),
        # customer 2: oldest invoice 89 days old -> under three months of tenure
        invoice(201, 2, ago(89), "PAID", paid_on=ago(80)),
        invoice(202, 2, ago(10), "UNPAID"),
        # customer 3: excluded by its zero retirement date
        invoice(301, 3, ago(200), "PAID", paid_on=ago(199)),
        # customer 4: no settings, never paid, prepaid invoices make the mean lag -1
        invoice(401, 4, ago(120), "UNPAID"),
        invoice(402, 4, ago(100), "UNPAID"),
        invoice(403, 4, ago(95), "PAID", paid_on=ago(96)),
        # customer 5: open debt and a long silence: rule 1
        invoice(501, 5, ago(300), "PAID", paid_on=ago(290)),
        invoice(502, 5, ago(150), "UNPAID"),
        invoice(503, 5, ago(120), "UNPAID"),
        invoice(504, 5, ago(91), "UNPAID"),
        # customer 6: retired -> rule 4
        invoice(601, 6, ago(200), "PAID", paid_on=ago(195)),
        # customer 7: the later settings row (cutoff 20, zone 0) counts; one invoice before the window
        invoice(701, 7, ago(100), "PAID", paid_on=ago(60)),
        invoice(702, 7, ago(400), "PAID", paid_on=ago(399)),
        # customer 8: mean amount not positive
        invoice(801, 8, ago(100), "PAID", total=0, paid_on=ago(99)),
        # customer 9: status outside the set
        invoice(901, 9, ago(100), "PAID", paid_on=ago(99)),
    ]
    return make_tables(spark, custs, sets, invs, [])


def _rows(df):
    return {r["customer_id"]: r for r in df.collect()}


def test_cohort_membership(tables):
    assert set(_rows(fe.churn_cohort(tables, COHORT))) == {1, 4, 5, 6, 7}
    any_status = fe.Cohort(as_of=T, months=12, min_invoices=1, statuses=None)
    assert 9 in _rows(fe.churn_cohort(tables, any_status))
    three = fe.Cohort(as_of=T, months=12, min_invoices=3)
    assert set(_rows(fe.churn_cohort(tables, three))) == {1, 4, 5}


def test_base_features(tables):
    b = _rows(fe.churn_base(tables, COHORT))
    c1 = b[1]
    assert (c1["invoice_count"], c1["open_count"], c1["debt"]) == (3.0, 1.0, 50000.0)  # VOID is open debt
    assert c1["avg_lag"] == 6.0 and c1["max_lag"] == 7.0 and c1["std_lag"] == 1.0
    assert c1["tenure_months"] == 3.0 and c1["oldest_invoice_days"] == 90.0
    assert c1["days_since_payment"] == 53.0
    assert (c1["recently_suspended"], c1["suspension_days"]) == (1.0, 29.0)
    assert c1["cutoff_days"] == 0.0
    c4 = b[4]
    assert c4["cutoff_days"] is None and c4["zone"] == 1.0
    assert c4["days_since_payment"] == 96.0 and c4["avg_lag"] == -1.0
    assert b[5]["days_since_payment"] == 290.0
    c7 = b[7]
    assert (c7["cutoff_days"], c7["zone"], c7["invoice_count"]) == (20.0, 0.0, 1.0)
    assert (b[6]["recently_suspended"], b[5]["recently_suspended"]) == (0.0, 0.0)


def test_never_paid_defaults(spark):
    t = make_tables(spark, [customer(1)], [], [invoice(1, 1, ago(100), "UNPAID"), invoice(2, 1, ago(95), "UNPAID")], [])
    r = fe.churn_base(t, COHORT).first()
    assert r["days_since_payment"] == 999.0 and r["avg_lag"] == 0.0 and r["std_lag"] == 0.0


def test_suspension_thirty_days_ago_is_not_recent(spark):
    t = make_tables(spark, [customer(2)],
                    [setting(1, 2, suspended_at=(T - dt.timedelta(days=30)).isoformat() + " 23:00:00",
                             late_fee=" ON", reconnection="on")],
                    [invoice(1, 2, ago(100), "PAID", paid_on=ago(99))], [])
    r = fe.churn_base(t, COHORT).first()
    assert (r["recently_suspended"], r["suspension_days"], r["late_fee_on"], r["reconnection_on"]) == \
        (0.0, 0.0, 1.0, 1.0)


def test_derived_features_and_cleaning(tables):
    d = _rows(fe.churn_features(tables, COHORT))
    c1 = d[1]
    assert c1["past_cutoff_ratio"] == 10.0 and c1["days_past_cutoff"] == 6.0   # cutoff 0, lag > 0
    c4 = d[4]
    assert c4["cutoff_days"] == 0.0 and c4["past_cutoff_ratio"] == 0.0 and c4["days_past_cutoff"] == 0.0
    assert c4["lag_volatility"] == 0.0                                        # avg_lag + 1 == 0
    for r in d.values():
        assert all(r[n] is not None for n in fe.FEATURE_NAMES)


def test_label_rules(tables):
    rules = {k: (r["first_rule"], r["label"]) for k, r in _rows(fe.churn_label_rules(tables, COHORT)).items()}
    assert rules[5] == (1, 1)
    assert rules[6] == (4, 1)
    assert rules[1] == (0, 0)


def test_month_end_window_clamps(spark):
    t = make_tables(spark, [customer(1)], [],
                    [invoice(1, 1, D(2024, 12, 1), "PAID", paid_on=D(2024, 12, 2)),
                     invoice(2, 1, D(2025, 2, 28), "PAID", paid_on=D(2025, 3, 1)),
                     invoice(3, 1, D(2025, 2, 27), "PAID", paid_on=D(2025, 3, 1))], [])
    c = fe.Cohort(as_of=D(2025, 3, 31), months=1, min_invoices=1, min_tenure_months=0.0)
    assert fe.churn_base(t, c).first()["invoice_count"] == 1.0


def _factor_rows(spark, rows):
    cols = ["open_count", "debt", "avg_lag", "lag_trend", "recent_ratio", "on_time_pct"]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], ["customer_id"] + cols)
    return [r["factors"] for r in fe.risk_factors(df).orderBy("customer_id").collect()]


def test_risk_factor_texts(spark):
    got = _factor_rows(spark, [
        (0.0, 0.0, 0.0, 0.0, 1.0, 100.0),                # none fires
        (2.0, 1234567.5, 20.5, 6.0, 0.2, 29.5),          # all six fire, five kept
        (3.0, 100000.0, 21.5, 5.0, 0.3, 30.0),
    ])
    assert got[0] == ["no risk factors"]
    assert got[1] == ["open invoices: 2", "high debt: 1,234,568", "slow payer: 20 days",
                      "payment trend worsening", "low recent activity"]
    assert got[2] == ["many open invoices: 3", "slow payer: 22 days"]
