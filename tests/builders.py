"""Small billing tables built in tests.

All names, contacts and amounts here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from billtide.sources.tables import SCHEMAS, BillingTables

D = dt.date
TS = dt.datetime


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def customer(cid, name="Test Customer", status="ACTIVE", email="c@example.test", phone="6010000000",
             mobile="3000000000", national_id="100", address="Street 1", installed_on=None):
    return (cid, name, status, email, phone, mobile, national_id, address, installed_on)


def setting(sid, cid, cutoff=15, zone=1, late_fee="off", reconnection="off", suspended_at=None, retired_on=None):
    return (sid, cid, cutoff, zone, late_fee, reconnection, suspended_at, retired_on)


def invoice(iid, cid, issued_on, status="PAID", total=100000, paid_on=None, due_on=None, collected=None):
    return (iid, cid, issued_on, due_on, paid_on, money(total), status,
            None if collected is None else money(collected))


def payment(pid, iid, paid_at, amount=100000, operator_id=1, cid=None, method="CASH", extracted_at=None):
    extracted_at = extracted_at or (paid_at + dt.timedelta(hours=1)).replace(tzinfo=dt.timezone.utc)
    return (pid, iid, cid, paid_at, operator_id, money(amount), method, extracted_at)


def make_tables(spark, customers=(), settings=(), invoices=(), payments=()) -> BillingTables:
    def df(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])
    return BillingTables(customers=df("customers", customers), settings=df("customer_settings", settings),
                         invoices=df("invoices", invoices), payments=df("payments", payments))
