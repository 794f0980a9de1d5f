"""Reports on customers' money and time, against their reference SQL and small cases made up for the tests."""

import json
from datetime import date
from decimal import Decimal

import pytest

from billtide.operators import arrears, cash, credits, delays, duplicates, revenue, shifts, survival
from billtide.plans import jobs

from helpers import assert_same, duck

CASES = [
    ("revenue_bridge", jobs.revenue_bridge, revenue.REVENUE_BRIDGE_SQL, "month"),
    ("service_survival", jobs.service_survival, survival.SERVICE_SURVIVAL_SQL, ["zone", "month"]),
    ("arrears_episodes", jobs.arrears_episodes, arrears.ARREARS_EPISODES_SQL, ["customer_id", "started_on"]),
    ("cash_forecast", jobs.cash_forecast, cash.CASH_FORECAST_SQL, ["forecast_on", "week"]),
    ("apply_customer_credits", jobs.apply_customer_credits, credits.APPLY_CREDITS_SQL, ["from_invoice_id", "to_invoice_id"]),
    ("duplicate_customers", jobs.duplicate_customers, duplicates.DUPLICATE_CUSTOMERS_SQL, "customer_id"),
    ("days_to_pay_quantiles", jobs.days_to_pay_quantiles, delays.DELAY_QUANTILES_SQL, ["zone", "month"]),
    ("collector_shifts", jobs.collector_shifts, shifts.COLLECTOR_SHIFTS_SQL, "operator_id"),
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def load(request, sample_dir, odd_dir):
    folder = sample_dir if request.param == "sample" else odd_dir
    return folder, duck(folder)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, load, name, job, sql, key):
    folder, con = load
    assert_same(job(spark, folder), con, sql, key)


def test_year_documents_hold_the_months_of_the_whole_history(spark, sample_dir):
    years = {}
    for r in sorted(jobs.customer_year_documents(spark, sample_dir).collect(), key=lambda r: -r["year"]):
        assert {m["month"][:4] for m in r["months"]} == {str(r["year"])}
        doc = json.loads(r["doc"])
        assert (doc["customer_id"], doc["year"], doc["name"]) == (r["customer_id"], r["year"], r["name"])
        assert [len(m["invoices"]) for m in doc["months"]] == [len(m["invoices"]) for m in r["months"]]
        years.setdefault(r["customer_id"], []).extend(r["months"])
    assert years == {r["customer_id"]: r["months"] for r in jobs.customer_history_documents(spark, sample_dir).collect()}


def test_credits_settle_the_oldest_debts_first(spark):
    money = Decimal
    paid = spark.createDataFrame([(1, 5, money(30)), (1, 7, money(50)), (2, 8, money(10)), (None, 9, money(99))],
                                 "customer_id long, invoice_id long, credit decimal(22,2)")
    owed = spark.createDataFrame([(1, 21, date(2024, 2, 1), money(20)), (1, 20, date(2024, 2, 1), money(10)), (1, 10, date(2024, 3, 9), money(100)),
                                  (3, 30, date(2024, 1, 1), money(5))], "customer_id long, invoice_id long, issued_on date, balance decimal(22,2)")
    rows = sorted(tuple(r) for r in credits.apply_credits(paid, owed).collect())
    assert rows == [(1, 5, 20, money(10), money(0)), (1, 5, 21, money(20), money(0)), (1, 7, 10, money(50), money(50))]


def test_names_one_letter_apart_are_one_person_only_with_a_common_contact(spark, sample_dir):
    from billtide.sources.tables import BillingTables, load_billing
    from billtide.sources import tables as schemas

    # Accounts made up for the test: id, name, phone, email, national id.
    people = [(1, " José  Pérez", "300 123 4567", None, None), (2, "jose peres", None, "x@y.co", "1.234"), (3, "JOSE PERE", "3001234567 / 1", "X@Y.co ", None),
              (4, "esoj perez", "3001234567", None, None), (5, "jose perez", "3110000000", None, "12.345"), (6, "Ana", None, None, "12345"), (7, "", "3001234567", None, None)]
    rows = [{"customer_id": i, "name": n, "phone": p, "email": e, "national_id": d} for i, n, p, e, d in people]
    fields = schemas.CUSTOMERS_SCHEMA.names
    customers = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schemas.CUSTOMERS_SCHEMA)
    t = load_billing(spark, sample_dir)
    got = {r["customer_id"]: (r["person_id"], r["account_count"]) for r in
           duplicates.duplicate_customers(BillingTables(customers, t.settings, t.invoices, t.payments)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2)}
