"""Churn model: training, cross-validation, scoring and importances.

The model is a Spark ML pipeline: a `VectorAssembler` of the 40 features in
their fixed order, then gradient-boosted trees with logistic loss.  Training
follows one plan:

1. the labelled feature table is written to the lake and read back, so the
   split, fits and evaluations reuse it instead of recomputing the features;
2. an exact stratified split (seeded hash positions) and a positive-class
   weight of negatives / positives on the training rows;
3. the final model and the five cross-validation models are fitted
   concurrently (each fit is a sequence of small distributed jobs, so running
   them side by side keeps the cluster busy);
4. counts-based metrics on both splits, the exact test ROC area and the fold
   areas; the model and its run record go to the registry.

Boosting in MLlib has no L1/L2 leaf penalties and samples features per node;
these are the closest available settings to the team's model definition.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.operators import features as fe
from billtide.operators import metrics as mx
from billtide.operators import sampling
from billtide.plans.registry import ModelRegistry
from billtide.sources import lake
from billtide.sources.tables import BillingTables


@dataclass(frozen=True)
class BoostingParams:
    """Gradient-boosted tree settings of the churn model."""

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.1
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42


def churn_pipeline(params: BoostingParams = BoostingParams(), weighted: bool = True) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(fe.FEATURE_NAMES), outputCol="features",
                                handleInvalid="error")
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label_d", lossType="logistic",
        maxIter=params.trees, maxDepth=params.depth, stepSize=params.learning_rate,
        subsamplingRate=params.row_sampling, featureSubsetStrategy=str(params.feature_sampling),
        seed=params.seed,
    )
    if weighted:
        gbt.setWeightCol("weight")
    return Pipeline(stages=[assembler, gbt])


def with_weights(rows: DataFrame, positive_weight: float) -> DataFrame:
    """Add the double label and the per-row training weight."""
    return rows.withColumn("label_d", F.col("label").cast("double")) \
        .withColumn("weight", F.when(F.col("label") == 1, F.lit(float(positive_weight)))
                    .otherwise(F.lit(1.0)))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add probability of label 1, churn_pct and prediction (probability >= 0.5)."""
    out = model.transform(rows)
    p = vector_to_array(F.col("probability")).getItem(1)
    return out.select(*rows.columns, p.alias("probability")) \
        .withColumn("churn_pct", F.lit(100.0) * F.col("probability")) \
        .withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


def positive_weight_of(split_rows: DataFrame) -> float:
    w = sampling.class_weights(split_rows).first()
    return float(w["positive_weight"])


def fit(train_rows: DataFrame, params: BoostingParams = BoostingParams()) -> PipelineModel:
    """Fit the pipeline on rows carrying the features, label_d and weight."""
    return churn_pipeline(params).fit(train_rows)


def fit_many(jobs: list[tuple[DataFrame, BoostingParams]]) -> list[PipelineModel]:
    """Fit several pipelines concurrently (one driver thread per fit)."""
    if len(jobs) == 1:
        return [fit(*jobs[0])]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return list(pool.map(lambda job: fit(*job), jobs))


@dataclass
class PreparedSamples:
    samples: DataFrame      # features, label, split, fold (fold NULL for test rows)
    positive_weight: float
    n_samples: int
    n_train: int
    n_test: int
    n_positive: int


def prepare_samples(samples: DataFrame, test_share: float, seed: int, folds: int = 5,
                    path: str | None = None) -> PreparedSamples:
    """Split, fold and weight labelled samples (which should be materialised).

    With ``path`` the prepared rows are written there and read back, so the
    fits and evaluations that follow share one stored copy.
    """
    split = sampling.stratified_split(samples, test_share, seed)
    fold = sampling.cv_folds(split, folds, seed).select("customer_id", "fold")
    weight = positive_weight_of(split)
    joined = samples.join(split.select("customer_id", "split"), "customer_id", "inner") \
        .join(fold, "customer_id", "left")
    rows = with_weights(joined, weight)
    if path is not None:
        rows = write_samples(rows, path)
    c = split.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("split") == "train").alias("train"),
                  F.count_if(F.col("split") == "test").alias("test"),
                  F.count_if(F.col("label") == 1).alias("pos")).first()
    return PreparedSamples(rows, weight, int(c["n"]), int(c["train"]), int(c["test"]), int(c["pos"]))


def fold_auc_rows(prepared: PreparedSamples, models: list[PipelineModel], folds: int) -> list[tuple]:
    rows = []
    for k, model in enumerate(models):
        held = prepared.samples.filter(F.col("fold") == k)
        scored = score(model, held)
        n = held.count()
        rows.append((k, n, mx.area_under_roc(scored, "probability")))
    return rows


def cross_validate(prepared: PreparedSamples, params: BoostingParams = BoostingParams(),
                   folds: int = 5) -> tuple[list[tuple], list[PipelineModel]]:
    """Per fold: rows held out and ROC area of a model fitted on the other folds."""
    train = prepared.samples.filter(F.col("split") == "train")
    jobs = [(train.filter(F.col("fold") != k), params) for k in range(folds)]
    models = fit_many(jobs)
    return fold_auc_rows(prepared, models, folds), models


CV_SCHEMA = "fold int, fold_rows bigint, fold_auc double"


def cv_results_table(root: str, signature: str, cohort: fe.Cohort, test_share: float, seed: int,
                     folds: int, params: BoostingParams) -> str:
    """Lake folder of the fold results of one load, cohort, split and model setting.

    Fold results are deterministic for these inputs (hash-based folds, seeded
    fits), so training runs and cross-validation jobs on the same load share
    them instead of fitting the same five models again.
    """
    setting = hashlib.sha1(repr((cohort, test_share, seed, folds, params)).encode("utf-8")).hexdigest()[:16]
    return f"{root}/cv/source={signature}/setting={setting}"


def stored_cv(spark, table: str | None) -> list[tuple] | None:
    if table is None:
        return None
    stored = lake.read_latest(spark, table)
    if stored is None:
        return None
    return [(r["fold"], r["fold_rows"], r["fold_auc"]) for r in stored.orderBy("fold").collect()]


def store_cv(spark, table: str | None, rows: list[tuple]) -> None:
    if table is not None:
        lake.write_version(spark.createDataFrame(rows, CV_SCHEMA).coalesce(1), table)


def _population_std(values: list[float]) -> float:
    if not values:
        return float("nan")
    m = sum(values) / len(values)
    return math.sqrt(sum((v - m) ** 2 for v in values) / len(values))


def default_model_name(as_of: dt.date) -> str:
    return f"churn_model_{as_of.strftime('%Y-%m')}"


TRAIN_RESULT_COLUMNS = (
    "model_name", "samples", "train_samples", "test_samples", "positive_pct", "lookback_months",
    "train_accuracy", "train_precision", "train_recall", "train_f1",
    "test_accuracy", "test_precision", "test_recall", "test_f1",
    "test_roc_auc", "cv_auc_mean", "cv_auc_std",
)


def write_samples(samples: DataFrame, table: str) -> DataFrame:
    """Write the labelled feature table as a new lake version and return it read back."""
    return lake.written(samples, table)


def train_churn(tables: BillingTables, registry: ModelRegistry, as_of: dt.date | None = None,
                months: int = 12, min_invoices: int = 3, test_share: float = 0.2, seed: int = 42,
                model_name: str | None = None, params: BoostingParams = BoostingParams(),
                folds: int = 5) -> DataFrame:
    """Train, evaluate and save the churn model; one result row.  Fails on an empty cohort."""
    cohort = fe.Cohort(as_of=as_of or fe.TRAINING.as_of, months=months, min_invoices=min_invoices)
    name = model_name or default_model_name(cohort.as_of)
    trained_at = dt.datetime.now(dt.timezone.utc)
    samples = write_samples(fe.churn_training_set(tables, cohort), f"{registry.root}/features/{name}")
    if samples.isEmpty():
        raise ValueError("the churn cohort is empty; nothing to train on")
    prepared = prepare_samples(samples, test_share, seed, folds, f"{registry.root}/features/{name}_prepared")
    train = prepared.samples.filter(F.col("split") == "train")
    test = prepared.samples.filter(F.col("split") == "test")

    spark = tables.spark
    cv_table = None if tables.signature is None else cv_results_table(
        registry.root, tables.signature, cohort, test_share, seed, folds, params)
    cached_folds = stored_cv(spark, cv_table)
    cv_jobs = [] if cached_folds else [(train.filter(F.col("fold") != k), params) for k in range(folds)]
    fitted = fit_many([(train, params)] + cv_jobs)
    model, cv_models = fitted[0], fitted[1:]

    metrics: dict[str, float] = {
        "samples": prepared.n_samples, "train_samples": prepared.n_train,
        "test_samples": prepared.n_test,
        "positive_pct": 100.0 * prepared.n_positive / prepared.n_samples,
    }
    for split_name, rows in (("train", train), ("test", test)):
        m = mx.classification_metrics(score(model, rows)).first()
        for key in ("accuracy", "precision", "recall", "f1"):
            metrics[f"{split_name}_{key}"] = float(m[key])
    scored_test = score(model, test)
    test_auc = mx.area_under_roc(scored_test, "probability")
    metrics["test_roc_auc"] = test_auc if test_auc is not None else float("nan")
    fold_rows = cached_folds or fold_auc_rows(prepared, cv_models, folds)
    if not cached_folds:
        store_cv(spark, cv_table, fold_rows)
    aucs = [a for _, _, a in fold_rows if a is not None]
    metrics["cv_auc_mean"] = sum(aucs) / len(aucs) if aucs else float("nan")
    metrics["cv_auc_std"] = _population_std(aucs)
    confusion = mx.confusion_matrix(scored_test)

    registry.save(model, name, list(fe.FEATURE_NAMES), metrics, confusion, cohort.months, trained_at)
    row = (name, prepared.n_samples, prepared.n_train, prepared.n_test, metrics["positive_pct"], cohort.months,
           *[metrics[c] for c in TRAIN_RESULT_COLUMNS[6:]])
    schema = ("model_name string, samples bigint, train_samples bigint, test_samples bigint, "
              "positive_pct double, lookback_months int, train_accuracy double, train_precision double, "
              "train_recall double, train_f1 double, test_accuracy double, test_precision double, "
              "test_recall double, test_f1 double, test_roc_auc double, cv_auc_mean double, "
              "cv_auc_std double")
    return spark.createDataFrame([row], schema)


def score_customers(tables: BillingTables, registry: ModelRegistry, model_name: str | None = None,
                    cohort: fe.Cohort = fe.SCORING, ids=None) -> DataFrame:
    """The churn features of a cohort's customers with their probability, churn_pct and prediction."""
    _, model = registry.load(model_name)
    return score(model, fe.churn_features(tables, cohort, ids))


def predict_churn(tables: BillingTables, registry: ModelRegistry, model_name: str | None = None,
                  cohort: fe.Cohort = fe.SCORING, ids=None) -> DataFrame:
    """Probability, churn_pct and prediction per customer of the scoring cohort."""
    return score_customers(tables, registry, model_name, cohort, ids).select(
        "customer_id", "probability", "churn_pct", F.col("prediction").cast("int"))


def add_to_history(tables: BillingTables, registry: ModelRegistry, table: str, cohort: fe.Cohort = fe.SCORING,
                   model_name: str | None = None, run_id: str | None = None) -> DataFrame:
    """Score a cohort, keep the scores under ``table``, and return the scores of all runs.

    Every run has a folder of its own there.  A repeated ``run_id`` adds a newer
    version to its folder, which replaces that run's scores once it is complete.
    """
    spark, run_id = tables.spark, run_id or lake.run_id()
    name = model_name or registry.latest_name()
    scored = score_customers(tables, registry, name, cohort)
    saved_at = registry.runs().filter(F.col("model_name") == F.lit(name)).first()["saved_at"].astimezone(dt.timezone.utc)
    rows = scored.select(
        F.lit(run_id).alias("run_id"), "customer_id", F.lit(name).alias("model_name"), F.lit(saved_at).alias("model_saved_at"),
        F.lit(cohort.as_of).alias("as_of"), F.lit(dt.datetime.now(dt.timezone.utc)).alias("scored_at"), "churn_pct")
    lake.write_version(rows, f"{table}/run={hashlib.sha1(run_id.encode('utf-8')).hexdigest()}")
    return spark.read.schema(rows.schema).parquet(*lake.latest_of_each(spark, table))


def feature_importance(registry: ModelRegistry, model_name: str | None = None) -> DataFrame:
    """Importance of each of the 40 features, ranked (ties by vector position)."""
    _, model = registry.load(model_name)
    values = model.stages[-1].featureImportances.toArray().tolist()
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(fe.FEATURE_NAMES[i], float(values[i]), rank[i]) for i in range(len(values))]
    return registry.spark.createDataFrame(rows, "feature string, importance double, rank int")


def fit_summary(model: PipelineModel, prepared: PreparedSamples) -> DataFrame:
    gbt = model.stages[-1]
    row = (prepared.n_train, prepared.positive_weight, gbt.getNumTrees, gbt.totalNumNodes,
           gbt.numFeatures)
    return prepared.samples.sparkSession.createDataFrame(
        [row], "train_rows bigint, positive_weight double, trees int, total_nodes int, features int")
