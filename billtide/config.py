"""Business rules and storage locations shared by every job.

`Policy` holds the day limits, weights and thresholds that define payment
periods, scores and tiers; the defaults are the billing team's rules.  The
storage helpers resolve where jobs write their tables: a lake folder named by
the session (``spark.billtide.lake.dir``) or, failing that, a folder in the
table warehouse that the session names.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAKE_CONF = "spark.billtide.lake.dir"
HOT_SHARE_CONF = "spark.billtide.skew.hotShare"


@dataclass(frozen=True)
class Policy:
    """Rules for classifying invoices and scoring customers."""

    optimal_days: int = 10          # paid on day 0..10 after issue is optimal
    critical_days: int = 30         # paid after the cutoff but by day 30 is critical
    min_rated_invoices: int = 2     # fewer invoices than this leaves a customer unrated
    as_of: dt.date = dt.date(2025, 11, 15)
    lookback_months: int = 12
    min_invoices: int = 3
    recent_months: int = 3
    churn_statuses: tuple[str, ...] = ("ACTIVE", "RETIRED", "SUSPENDED")


DEFAULT_POLICY = Policy()


def as_date(value: dt.date | str | None, default: dt.date) -> dt.date:
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lake_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.billtide.lake.dir`` wins when set; otherwise a ``billtide`` folder in
    the table warehouse (``spark.sql.warehouse.dir``).  A session that names no
    warehouse has Spark's default in the working folder, which executors
    elsewhere can't see; then the shared checkpoint folder is used if there is one.
    """
    lake = spark.conf.get(LAKE_CONF, None)
    if lake:
        return lake.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.endswith(os.path.join(os.getcwd(), "spark-warehouse")):
        warehouse = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or warehouse).rstrip("/")
    return f"{warehouse}/billtide"


def dataset_dir(spark: SparkSession, source: str) -> str:
    """Lake folder of the outputs derived from one source dataset."""
    clean = source.rstrip("/")
    tag = clean.rsplit("/", 1)[-1] or "data"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{lake_root(spark)}/{tag}-{digest}"


def hot_share(spark: SparkSession) -> float:
    """Share of invoices above which one customer is treated as a hot key."""
    return float(spark.conf.get(HOT_SHARE_CONF, "0.01"))
