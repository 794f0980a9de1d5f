"""Backtest of loss forecasts: learn from past snapshots, score a later one."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.operators.forecast import RECORD_COLUMNS
from billtide.operators.metrics import area_under_roc
from billtide.sources import lake

NEVER_PAID = -1.0  # stands for missing payment days; real ones may be anything from 0


def backtest(samples: DataFrame, test_snapshot: dt.date, horizon: int, out: str, trees: int = 60, depth: int = 7) -> DataFrame:
    """Loss percentage of every customer in ``test_snapshot``, beside what then happened.

    The forest learns only from snapshots whose outcome was known by then.  The
    run's ROC area is written under ``out``.  Fails without past samples of both
    outcomes.
    """
    inputs = [F.coalesce(F.col(c).cast("double"), F.lit(NEVER_PAID)).alias(c) for c in RECORD_COLUMNS]
    used = samples.filter((F.date_add("snapshot", horizon) <= F.lit(test_snapshot)) | (F.col("snapshot") == F.lit(test_snapshot)))
    stored = lake.written(used.select("customer_id", "snapshot", "lost", *inputs), f"{out}/samples")
    tested = F.col("snapshot") == F.lit(test_snapshot)
    past = stored.filter(~tested)
    if past.select("lost").distinct().count() < 2:
        raise ValueError("past snapshots don't hold both lost and kept customers; nothing to learn from")

    forest = RandomForestClassifier(labelCol="lost", numTrees=trees, maxDepth=depth, minInstancesPerNode=20, seed=42)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(RECORD_COLUMNS), outputCol="features"), forest]).fit(past)
    chance = vector_to_array("probability").getItem(1)
    scored = lake.written(model.transform(stored.filter(tested)).select(
        "customer_id", "snapshot", "lost", (100 * chance).alias("lost_pct")), f"{out}/scores")

    area = area_under_roc(scored.withColumnRenamed("lost", "label"), "lost_pct")
    run = scored.sparkSession.createDataFrame([(test_snapshot, horizon, area)], "test_snapshot date, horizon int, roc_auc double")
    lake.write_version(run, f"{out}/runs")
    return scored
