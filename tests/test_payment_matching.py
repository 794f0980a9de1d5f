"""Payments without an invoice, and levels of collections, on small tables made up for the tests."""

import datetime as dt
import random

import pytest

from billtide.operators.matching import match_orphan_payments
from billtide.operators.shifts import collector_shifts

from builders import D, TS, invoice, make_tables, money, payment


def _taken(invoices, payments, within):
    """Each payment takes the latest open invoice of its amount; those that name a customer come first."""
    free = [i for i in invoices if i[6] == "UNPAID" and i[5] > 0]
    found = {}
    for named in (True, False):
        for p in sorted({p for p in payments if (p[2] is not None) == named and p[5] > 0}, key=lambda p: (p[3], p[0])):
            fits = [i for i in free if i[5] == p[5] and i[2] <= p[3].date() and (p[3].date() - i[2]).days <= within and p[2] in (None, i[1])]
            best = max(fits, key=lambda i: (i[2], i[0]), default=None)
            found[p[0]] = best and best[0]
            if best:
                free.remove(best)
    return found


@pytest.mark.parametrize("seed", range(3))
def test_every_payment_takes_the_latest_fitting_invoice(spark, seed):
    rng = random.Random(seed)
    day = lambda: D(2024, 1, 1) + dt.timedelta(days=rng.randrange(200))
    invoices = [invoice(k, rng.randrange(3), day(), rng.choice(["UNPAID", "UNPAID", "PAID"]), rng.choice([10, 20, 0])) for k in range(60)]
    payments = [payment(k, 1000 + k, TS.combine(day(), dt.time(rng.randrange(24))), rng.choice([10, 20, 20, 30, -10]), cid=rng.choice([None, None, 0, 1, 9])) for k in range(50)]
    tables = make_tables(spark, invoices=invoices, payments=payments + payments[:9])
    rows = match_orphan_payments(tables, 40).collect()
    assert {r["payment_id"]: r["invoice_id"] for r in rows} == _taken(invoices, payments, 40)
    assert len(rows) == len({r["payment_id"] for r in rows})
    used = [r["invoice_id"] for r in rows if r["invoice_id"] is not None]
    assert used and len(used) == len(set(used))


def test_payments_with_an_invoice_and_empty_tables_give_no_rows(spark):
    known = make_tables(spark, invoices=[invoice(1, 1, D(2024, 1, 1), "UNPAID", 10)], payments=[payment(1, 1, TS(2024, 1, 2), 10)])
    assert match_orphan_payments(known).count() == 0
    assert match_orphan_payments(make_tables(spark)).count() == 0


def test_a_lasting_change_is_found_and_a_flat_series_has_none(spark):
    series = {1: [100] * 8 + [300] * 6, 2: [100] * 14, 3: [100, 130, 90, 120, 95, 125, 100, 110, 130, 90, 115, 100], 4: [5, 900], 5: [50] * 5 + [0] * 4 + [0.01]}
    rows = [payment(100 * o + k, 1, TS(2023 + k // 12, k % 12 + 1, 5), x, operator_id=o) for o, xs in series.items() for k, x in enumerate(xs) if x]
    rows += [payment(9001, 1, TS(2024, 3, 1), 10 ** 6, operator_id=1), rows[0], payment(9002, 1, TS(2023, 1, 1), 5, operator_id=None)]
    found = {r["operator_id"]: r for r in collector_shifts(make_tables(spark, payments=rows), D(2024, 3, 9)).collect()}
    assert {o: r["changed_in"] for o, r in found.items()} == {1: D(2023, 9, 1), 2: None, 3: None, 4: None, 5: D(2023, 6, 1)}
    assert (found[1]["monthly_before"], found[1]["monthly_after"], found[1]["explained"]) == (100, 300, 1)
    assert found[2]["explained"] is None and money(found[5]["monthly_before"]) == money(50)
