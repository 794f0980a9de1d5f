"""Model registry: saved churn models and their run records.

A registry is a folder in the lake.  Every save writes the Spark ML pipeline
model to a new folder under ``models/<model_name>/`` and appends its run
record as a new version of ``runs``; the registry reads as the latest record
per model_name, so saving under an existing name replaces that name's record
and model while the other names stay as they were.  Nothing is overwritten or
deleted.  Scoring jobs load a model by name or take the latest saved one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.sources import lake

RUN_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType(), False),
    T.StructField("model_path", T.StringType(), False),
    T.StructField("feature_names", T.ArrayType(T.StringType(), False), False),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType(), True), False),
    T.StructField("confusion", T.ArrayType(T.ArrayType(T.LongType(), False), False), False),
    T.StructField("lookback_months", T.IntegerType(), True),
    T.StructField("trained_at", T.TimestampType(), False),
    T.StructField("saved_at", T.TimestampType(), False),
])
RUN_COLUMNS = [f.name for f in RUN_SCHEMA.fields]


@dataclass(frozen=True)
class ModelRegistry:
    """Churn models and run records stored under one lake folder."""

    spark: SparkSession
    root: str

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def runs(self) -> DataFrame:
        """The current run record of each model name; empty before any save."""
        versions = lake.complete_versions(self.spark, self.runs_path)
        if not versions:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        records = self.spark.read.schema(RUN_SCHEMA).parquet(*versions)
        newest = Window.partitionBy("model_name").orderBy(F.col("saved_at").desc(), F.col("model_path").desc())
        return records.withColumn("_r", F.row_number().over(newest)).filter("_r = 1").select(*RUN_COLUMNS)

    def save(self, model: PipelineModel, name: str, feature_names: list[str], metrics: dict[str, float],
             confusion: list[list[int]], lookback_months: int, trained_at: dt.datetime) -> DataFrame:
        """Write the model and upsert its run record (the new record replaces a same-named one)."""
        path = f"{self.model_path(name)}/{lake.VERSION_PREFIX}{lake.run_id()}"
        model.write().save(path)
        saved_at = dt.datetime.now(dt.timezone.utc)
        trained_at = trained_at.astimezone(dt.timezone.utc)  # Spark returns timestamps as local times without a zone
        saved_at = max(saved_at, trained_at)
        row = (name, path, list(feature_names), {k: float(v) for k, v in metrics.items() if v is not None},
               [[int(x) for x in r] for r in confusion], int(lookback_months), trained_at, saved_at)
        record = self.spark.createDataFrame([row], RUN_SCHEMA)
        lake.write_version(record, self.runs_path)
        return self.runs().filter(F.col("model_name") == F.lit(name))

    def latest_name(self) -> str | None:
        rows = self.runs().orderBy(F.col("saved_at").desc(), F.col("model_name").desc()) \
            .select("model_name").limit(1).collect()
        return rows[0][0] if rows else None

    def load(self, name: str | None = None) -> tuple[str, PipelineModel]:
        """Load a model by name, or the latest saved one."""
        name = name or self.latest_name()
        if name is None:
            raise LookupError(f"no churn model saved under {self.root}")
        rows = self.runs().filter(F.col("model_name") == F.lit(name)).select("model_path").collect()
        if not rows:
            raise LookupError(f"no churn model named {name!r} under {self.root}")
        return name, PipelineModel.load(rows[0][0])


def model_runs(registry: ModelRegistry) -> DataFrame:
    """Saved models, newest first, with test accuracy and ROC-AUC."""
    runs = registry.runs()
    return runs.select(
        "model_name", "saved_at",
        F.col("metrics").getItem("test_accuracy").alias("test_accuracy"),
        F.col("metrics").getItem("test_roc_auc").alias("test_roc_auc"),
    ).orderBy(F.col("saved_at").desc(), F.col("model_name").asc())


def latest_model_info(registry: ModelRegistry) -> DataFrame:
    """The most recently saved model's record: metrics, sample counts and features."""
    runs = registry.runs()
    latest = runs.orderBy(F.col("saved_at").desc(), F.col("model_name").desc()).limit(1)
    m = F.col("metrics")
    return latest.select(
        "model_name", "saved_at", "lookback_months",
        m.getItem("samples").cast("bigint").alias("samples"),
        m.getItem("train_samples").cast("bigint").alias("train_samples"),
        m.getItem("test_samples").cast("bigint").alias("test_samples"),
        "metrics", "feature_names",
        F.size("feature_names").cast("int").alias("n_features"),
    )
