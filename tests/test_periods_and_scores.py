"""Payment periods, ranking conditions, scores and report edge cases on hand-made rows."""

import datetime as dt

import pytest
from billtide.operators import invoices as inv
from billtide.operators import ranking as rk
from billtide.operators import reports as rp
from billtide.operators.payments import payment_rollup

from builders import D, TS, customer, invoice, make_tables, payment, setting

ISSUE = D(2024, 10, 1)


def _paid(days, hour=12, minute=0, second=0):
    return TS(2024, 10, 1, hour, minute, second) + dt.timedelta(days=days)


@pytest.fixture(scope="module")
def tables(spark):
    custs = [customer(1), customer(2), customer(3), customer(4), customer(5, status="SUSPENDED")]
    sets = [setting(10, 1, cutoff=15), setting(11, 2, cutoff=5), setting(12, 3, cutoff=35),
            setting(13, 5, cutoff=15)]
    invs = [
        invoice(101, 1, ISSUE, "UNPAID"),                  # no payment, unpaid -> PENDING
        invoice(102, 1, ISSUE, "PAID"),                    # no payment, paid -> NO_PAYMENT
        invoice(103, 1, ISSUE, "PAID"),                    # paid the day before issue -> PENDING
        invoice(104, 1, ISSUE, "PAID"),                    # day 0 -> OPTIMAL
        invoice(105, 1, ISSUE, "PAID"),                    # day 10 at 23:59:59 -> OPTIMAL
        invoice(106, 1, ISSUE, "UNPAID"),                  # part paid on day 5 -> OPTIMAL
        invoice(107, 1, ISSUE, "PAID"),                    # day 11 -> ACCEPTABLE
        invoice(108, 1, ISSUE, "PAID"),                    # day 15 -> ACCEPTABLE
        invoice(109, 1, ISSUE, "PAID"),                    # day 16 -> CRITICAL
        invoice(110, 1, ISSUE, "PAID"),                    # day 30 -> CRITICAL
        invoice(111, 1, ISSUE, "PAID"),                    # day 31 -> PENDING
        invoice(201, 2, ISSUE, "PAID"),                    # cutoff 5, day 8 -> OPTIMAL (and critical in ranking)
        invoice(301, 3, ISSUE, "PAID"),                    # cutoff 35, day 33 -> ACCEPTABLE (and pending)
        invoice(401, 4, ISSUE, "PAID"),                    # no settings, day 20
        invoice(112, 1, ISSUE, "VOID"),                    # not billable
        invoice(113, 1, ISSUE, "PAID", total=0),           # not billable
        invoice(114, 1, D(2024, 11, 1), "PAID"),           # on the end date: outside October
        invoice(501, 5, ISSUE, None),                      # NULL status: not billable, NO_PAYMENT
    ]
    pays = [
        payment(1, 103, _paid(-1)), payment(2, 104, _paid(0)), payment(3, 105, _paid(10, 23, 59, 59)),
        payment(4, 106, _paid(5), amount=30000), payment(5, 107, _paid(11)), payment(6, 108, _paid(15)),
        payment(7, 109, _paid(16)), payment(8, 110, _paid(30)), payment(9, 111, _paid(31)),
        payment(10, 201, _paid(8)), payment(11, 301, _paid(33)), payment(12, 401, _paid(20)),
        payment(13, 114, TS(2024, 11, 2, 9)),
        # a refund dated before the first positive payment does not move it
        payment(14, 107, _paid(3), amount=-50000),
        # the lowest operator id is on a later part payment
        payment(15, 107, _paid(12), amount=1000, operator_id=0),
        # the same payment extracted twice counts once
        payment(5, 107, _paid(11)),
    ]
    return make_tables(spark, custs, sets, invs, pays)


def test_invoice_periods(tables):
    got = {r["invoice_id"]: (r["period"], r["days_to_pay"]) for r in inv.invoice_periods(tables).collect()}
    assert got[101] == ("PENDING", None)
    assert got[102] == ("NO_PAYMENT", None)
    assert got[103] == ("PENDING", -1)
    assert got[104] == ("OPTIMAL", 0)
    assert got[105] == ("OPTIMAL", 10)
    assert got[106] == ("OPTIMAL", 5)
    assert got[107] == ("ACCEPTABLE", 11)
    assert got[108] == ("ACCEPTABLE", 15)
    assert got[109] == ("CRITICAL", 16)
    assert got[110] == ("CRITICAL", 30)
    assert got[111] == ("PENDING", 31)
    assert got[201] == ("OPTIMAL", 8)
    assert got[301] == ("ACCEPTABLE", 33)
    assert got[401] == ("PENDING", 20)       # NULL cutoff: tests on it are false
    assert got[501] == ("NO_PAYMENT", None)  # NULL status


def test_rollup_ignores_refunds_and_copies(tables):
    row = [r for r in payment_rollup(tables.payments).collect() if r["invoice_id"] == 107][0]
    assert row["first_paid_at"] == _paid(11)
    assert float(row["amount_paid"]) == 101000.0
    assert row["operator_id"] == 0


def test_ranking_counts_are_independent(tables):
    rows = {r["customer_id"]: r for r in rk.ranking_counts(tables, threshold=1).collect()}
    assert (rows[2]["optimal_count"], rows[2]["critical_count"]) == (1, 1)
    assert (rows[3]["acceptable_count"], rows[3]["pending_count"]) == (1, 1)
    c1 = rows[1]
    # 103 (d = -1) lands in no count; 101 and 102 are pending without payment; 111 is late.
    assert c1["invoice_count"] == 12
    assert c1["pending_count"] == 3 + 0
    assert 4 in rows  # settings are optional in the ranking
    assert rows[4]["acceptable_count"] == 0 and rows[4]["critical_count"] == 0


def test_report_excludes_end_date_and_zero_fills(tables):
    report = rp.payment_behavior(tables, D(2024, 10, 1), D(2024, 11, 1))
    rows = {r["period"]: r for r in report.collect()}
    assert len(rows) == 5
    assert rows["OPTIMAL"]["invoice_count"] == 4 and rows["OPTIMAL"]["invoice_total"] == 13
    empty = rp.payment_behavior(tables, D(2030, 1, 1), D(2030, 2, 1)).collect()
    assert len(empty) == 5
    assert all(r["invoice_count"] == 0 and r["share_pct"] == 0.0 and r["mean_days_to_pay"] is None
               for r in empty)


def test_mean_days_of_exactly_zero_is_null(spark):
    t = make_tables(spark, [customer(1)], [setting(1, 1)],
                    [invoice(1, 1, ISSUE), invoice(2, 1, ISSUE)],
                    [payment(1, 1, _paid(0)), payment(2, 2, _paid(0, 22))])
    rows = {r["period"]: r for r in rp.payment_behavior(t, D(2024, 10, 1), D(2024, 11, 1)).collect()}
    assert rows["OPTIMAL"]["invoice_count"] == 2 and rows["OPTIMAL"]["mean_days_to_pay"] is None


@pytest.mark.parametrize("num,den,digits,want", [
    (28125, 1000, 2, 28.12), (28135, 1000, 2, 28.14), (-28125, 1000, 2, -28.12), (5, 2, 0, 2.0),
    (7, 2, 0, 4.0), (107, 20, 1, 5.4), (1, 3, 2, 0.33), (2, 3, 2, 0.67), (0, 5, 1, 0.0), (3, 0, 1, None),
])
def test_half_even_rounding(spark, num, den, digits, want):
    from billtide.functions.rounding import ratio_half_even
    df = spark.createDataFrame([(num, den)], "num long, den long")
    assert df.select(ratio_half_even("num", "den", digits, None).alias("r")).first()["r"] == want
