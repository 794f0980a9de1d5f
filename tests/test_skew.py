"""A customer holding a third of all invoices: the hot-key path gives the same results."""

import datetime as dt

import pytest
from billtide.operators import invoices as inv
from billtide.operators.joins import find_hot_keys, join_on_key

from builders import D, TS, customer, invoice, make_tables, payment, setting


def _tables(spark):
    # made-up accounts: customer 1 is a wholesale account with a third of the invoices
    custs = [customer(i) for i in range(1, 11)]
    sets = [setting(100 + i, i, cutoff=5 + i) for i in range(1, 10)]      # customer 10 has no settings
    invs, pays = [], []
    iid = 0
    for i in range(1, 11):
        for k in range(45 if i == 1 else 10):
            iid += 1
            issued = D(2024, 1, 1) + dt.timedelta(days=k * 3)
            invs.append(invoice(iid, i, issued, "PAID" if k % 4 else "UNPAID"))
            if k % 5:
                pays.append(payment(iid, iid, TS(issued.year, issued.month, issued.day) + dt.timedelta(days=k % 40)))
    return make_tables(spark, custs, sets, invs, pays)


def test_hot_keys_have_a_proven_bound(spark):
    t = _tables(spark)
    assert find_hot_keys(t.invoices, "customer_id", 0.3) == [1]
    assert len(find_hot_keys(t.invoices, "customer_id", 0.05)) <= 20
    assert find_hot_keys(t.invoices.limit(0), "customer_id", 0.3) == []


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_plain_join(spark, how):
    t = _tables(spark)
    dim = inv.customer_attributes(t)
    plain = sorted(tuple(r) for r in t.invoices.join(dim, "customer_id", how).collect())
    split = sorted(tuple(r) for r in join_on_key(t.invoices, dim, "customer_id", how, [1]).collect())
    assert plain == split
