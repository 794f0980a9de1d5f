"""Raw billing tables: fixed schemas and a loader for lake extracts.

The four billing tables arrive as raw extracts of the operational database.
They are read with a fixed schema, never inferred, so a changed extract fails
loudly instead of silently changing types.  `BillingTables` bundles them with
the lazily computed facts that several jobs share (deduplicated settings, the
per-invoice payment rollup, the customers too large to shuffle as one key)
and, when a job stored it, the classified invoice table of the load.
"""

from __future__ import annotations

import hashlib
from collections import OrderedDict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("mobile", T.StringType()),
    T.StructField("national_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("installed_on", T.DateType()),
])

SETTINGS_SCHEMA = T.StructType([
    T.StructField("setting_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("cutoff_days", T.IntegerType()),
    T.StructField("zone", T.IntegerType()),
    T.StructField("late_fee", T.StringType()),
    T.StructField("reconnection", T.StringType()),
    T.StructField("suspended_at", T.StringType()),
    T.StructField("retired_on", T.StringType()),
])

INVOICES_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("issued_on", T.DateType()),
    T.StructField("due_on", T.DateType()),
    T.StructField("paid_on", T.DateType()),
    T.StructField("total", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("collected", MONEY),
])

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("operator_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("method", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
])

OPERATORS_SCHEMA = T.StructType([
    T.StructField("operator_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS_SCHEMA,
    "customer_settings": SETTINGS_SCHEMA,
    "invoices": INVOICES_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
    "operators": OPERATORS_SCHEMA,
}

BILLING_TABLES = ("customers", "customer_settings", "invoices", "payments")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table ``<path>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


@dataclass
class BillingTables:
    """The raw billing tables of one load, plus shared derived facts."""

    customers: DataFrame
    settings: DataFrame
    invoices: DataFrame
    payments: DataFrame
    facts: DataFrame | None = None  # stored classified invoices of this load, when available
    signature: str | None = None    # digest of the load's input files, when read from a folder
    _cache: dict = field(default_factory=dict, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.invoices.sparkSession

    def memo(self, key, build):
        """Build a derived value once per bundle."""
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]


def source_signature(spark: SparkSession, path: str) -> str:
    """Digest of the files (name, size, modification time) of the four billing tables under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in BILLING_TABLES:
        root = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}.parquet")
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            parts.append(f"{name}|missing")
            continue
        files = fs.listFiles(root, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]


# Bundles already opened in this application, by load folder and file signature:
# jobs of one session share file listings and derived plans instead of redoing them.
# Only the most recently opened loads are kept.
_OPENED: OrderedDict[tuple, BillingTables] = OrderedDict()
_OPENED_MAX = 8


def load_billing(spark: SparkSession, path: str) -> BillingTables:
    """Bundle the four raw billing tables stored under ``path`` (shared within a session)."""
    key = (spark.sparkContext.applicationId, path.rstrip("/"), source_signature(spark, path))
    if key not in _OPENED:
        _OPENED[key] = BillingTables(
            customers=read_table(spark, path, "customers"),
            settings=read_table(spark, path, "customer_settings"),
            invoices=read_table(spark, path, "invoices"),
            payments=read_table(spark, path, "payments"),
            signature=key[2],
        )
        while len(_OPENED) > _OPENED_MAX:
            _OPENED.popitem(last=False)
    _OPENED.move_to_end(key)
    return _OPENED[key]
