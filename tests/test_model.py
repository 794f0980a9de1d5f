"""Model mechanics with a small boosted model: split sizes, importances, registry, reload."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from billtide.operators import features as fe
from billtide.plans import model as ml
from billtide.plans.registry import ModelRegistry, latest_model_info, model_runs
from billtide.sources.tables import load_billing

SMALL = ml.BoostingParams(trees=8)


@pytest.fixture(scope="module")
def trained(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    tables = load_billing(spark, folder)
    registry = ModelRegistry(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    result = ml.train_churn(tables, registry, params=SMALL).first()
    return tables, registry, result


def test_training_row(trained):
    tables, registry, r = trained
    samples = fe.churn_features(tables, fe.TRAINING).count()
    assert r["model_name"] == "churn_model_2025-11" and r["samples"] == samples
    assert r["test_samples"] == -(-samples * 2 // 10) and r["train_samples"] + r["test_samples"] == samples
    for c in ml.TRAIN_RESULT_COLUMNS[6:]:
        assert 0.0 <= r[c] <= 1.0 or c == "cv_auc_std"
    assert r["test_roc_auc"] >= 0.9


def test_registry_and_reload_give_equal_scores(spark, trained):
    tables, registry, _ = trained
    assert [x["model_name"] for x in model_runs(registry).collect()] == ["churn_model_2025-11"]
    info = latest_model_info(registry).first()
    assert info["n_features"] == 40 and list(info["feature_names"]) == list(fe.FEATURE_NAMES)
    first = {r["customer_id"]: r["probability"] for r in ml.predict_churn(tables, registry).collect()}
    name, model = registry.load()
    registry.save(model, "copy", list(fe.FEATURE_NAMES), {"samples": 1.0}, [[0, 0], [0, 0]], 12,
                  dt.datetime.now(dt.timezone.utc))
    again = {r["customer_id"]: r["probability"] for r in ml.predict_churn(tables, registry, "copy").collect()}
    assert first == again
    assert sorted(x["model_name"] for x in model_runs(registry).collect()) == ["churn_model_2025-11", "copy"]
    # saving under an existing name replaces its record only
    registry.save(model, "copy", list(fe.FEATURE_NAMES), {"samples": 2.0}, [[0, 0], [0, 0]], 12,
                  dt.datetime.now(dt.timezone.utc))
    runs = registry.runs().collect()
    assert len(runs) == 2
    assert [r["metrics"]["samples"] for r in runs if r["model_name"] == "copy"] == [2.0]


def test_importances_sum_to_one(trained):
    _, registry, _ = trained
    rows = ml.feature_importance(registry, "churn_model_2025-11").collect()
    assert len(rows) == 40 and sorted(r["rank"] for r in rows) == list(range(1, 41))
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-6


def test_empty_cohort_fails(spark, trained):
    tables, _, _ = trained
    registry = ModelRegistry(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with pytest.raises(ValueError):
        ml.train_churn(tables, registry, as_of=dt.date(2000, 1, 1), params=SMALL)
    assert registry.runs().count() == 0


def test_probabilities_are_valid(trained):
    tables, registry, _ = trained
    scored = ml.predict_churn(tables, registry)
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert scored.filter(F.col("prediction") != (F.col("probability") >= 0.5).cast("int")).count() == 0


def test_fold_results_are_stored_for_reuse(spark, trained):
    tables, registry, r = trained
    table = ml.cv_results_table(registry.root, tables.signature, fe.TRAINING, 0.2, 42, 5, SMALL)
    rows = ml.stored_cv(spark, table)
    assert rows is not None and [f for f, _, _ in rows] == [0, 1, 2, 3, 4]
    assert sum(n for _, n, _ in rows) == r["train_samples"]
    assert sum(a for _, _, a in rows) / 5 == pytest.approx(r["cv_auc_mean"])
