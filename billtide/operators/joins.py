"""Skew-safe joins of invoice facts to per-customer attributes.

One account may hold a large share of all invoices (a wholesale account
billed per line).  A shuffle join on customer_id would send all of its rows to
one task.  `hot_customers` finds the accounts holding at least a set share of
invoices; at most ``1 / share`` accounts can, which bounds the list.  Their
rows join a broadcast copy of just their attribute rows (one per account),
while all other rows take the ordinary shuffle join.  The two results are
unioned, so every row is kept and no task sees more than its share.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.config import hot_share
from billtide.sources.tables import BillingTables


def find_hot_keys(facts: DataFrame, key: str, share: float) -> list:
    """Keys holding at least ``share`` of the rows of ``facts``.

    At most ``floor(1 / share)`` keys can qualify, so the returned list has a
    proven size bound; the aggregate runs map-side combined on the key column.
    """
    if share <= 0 or share > 1:
        return []
    total = facts.count()
    if total == 0:
        return []
    floor_rows = max(1, math.ceil(share * total))
    rows = (facts.groupBy(key).count()
            .filter((F.col("count") >= floor_rows) & F.col(key).isNotNull())
            .select(key).collect())
    return sorted(r[0] for r in rows)


# Hot keys found per application, input files and share: the statistic is
# computed once per load and session, like a table statistic, not per query.
_HOT_KEYS: dict[tuple, list] = {}


def hot_customers(tables: BillingTables) -> list:
    """Customers holding at least the configured share of invoices (computed once per load)."""
    spark = tables.spark
    share = hot_share(spark)

    def build() -> list:
        key = (spark.sparkContext.applicationId, tuple(sorted(tables.invoices.inputFiles())), share)
        if key not in _HOT_KEYS:
            _HOT_KEYS[key] = find_hot_keys(tables.invoices.select("customer_id"), "customer_id", share)
            while len(_HOT_KEYS) > 64:
                _HOT_KEYS.pop(next(iter(_HOT_KEYS)))
        return _HOT_KEYS[key]

    return tables.memo(("hot_customers", share), build)


def join_on_key(facts: DataFrame, dim: DataFrame, key: str, how: str, hot: list) -> DataFrame:
    """Join ``facts`` to ``dim`` (unique per key), splitting hot keys off.

    ``how`` is 'inner' or 'left' (facts side kept).  Hot keys join a
    broadcast of their own ``dim`` rows, which holds at most ``len(hot)`` rows.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if not hot:
        return facts.join(dim, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_part = facts.filter(is_hot).join(F.broadcast(dim.filter(is_hot)), key, how)
    cold_part = facts.filter(~is_hot).join(dim.filter(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
