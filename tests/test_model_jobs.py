"""Every model job, on a small model trained for the smallest load."""

import tempfile
import time
from datetime import date, datetime, timedelta

import pytest

from billtide.config import LAKE_CONF, dataset_dir
from billtide.operators import features as fe
from billtide.plans import jobs
from billtide.sources import lake
from billtide.sources.tables import load_billing


@pytest.fixture(scope="module")
def load(spark, sample_dir):
    spark.conf.set(LAKE_CONF, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert jobs.model_runs(spark, sample_dir).count() == 0 and jobs.latest_model_info(spark, sample_dir).count() == 0
    jobs.train_churn(spark, sample_dir, trees=3)
    yield sample_dir
    spark.conf.unset(LAKE_CONF)


def _chances(spark, load):
    return {r["customer_id"]: r["churn_pct"] for r in jobs.predict_churn(spark, load).collect()}


def test_at_risk_customers_follow_unrounded_chances(spark, load):
    chances = _chances(spark, load)
    level = sorted(chances.values())[len(chances) // 2]
    want = sorted((c for c in chances if chances[c] >= level), key=lambda c: (-chances[c], c))
    assert [r["customer_id"] for r in jobs.at_risk_customers(spark, load, min_pct=level).collect()] == want
    assert [r["customer_id"] for r in jobs.at_risk_customers(spark, load, min_pct=level, limit=3).collect()] == want[:3]


def test_explanations_cover_every_customer_with_features(spark, load):
    rows = {r["customer_id"]: r for r in jobs.explain_churn(spark, load).collect()}
    features = {r["customer_id"]: r for r in fe.churn_features(load_billing(spark, load), fe.ANY_CUSTOMER).collect()}
    assert set(rows) == set(features)
    assert all((r["open_invoices"], r["debt"], r["avg_lag"]) == (features[c]["open_count"], features[c]["debt"], features[c]["avg_lag"]) for c, r in rows.items())
    chances = _chances(spark, load)
    assert all(rows[c]["churn_pct"] == pytest.approx(chances[c], abs=0.00501) for c in chances if c in rows)
    one = min(rows)
    assert [r["customer_id"] for r in jobs.explain_churn(spark, load, ids=[one]).collect()] == [one]


def test_score_history_keeps_runs_apart(spark, load):
    chances = _chances(spark, load)
    for run in ("a", "b", "a"):
        rows = jobs.churn_score_history(spark, load, run_id=run).collect()
    assert len(rows) == 2 * len(chances)
    assert all({r["customer_id"]: r["churn_pct"] for r in rows if r["run_id"] == run} == chances for run in "ab")


def test_backtest_learns_only_from_known_outcomes(spark, load):
    snapshot = date(2025, 8, 1)
    samples = {r["customer_id"]: r["lost"] for r in jobs.churn_forecast_samples(spark, load).where(f"snapshot = '{snapshot}'").collect()}
    rows = jobs.churn_backtest(spark, load, test_snapshot=snapshot).collect()
    assert {r["customer_id"]: r["lost"] for r in rows} == samples and all(0 <= r["lost_pct"] <= 100 for r in rows)
    out = f"{dataset_dir(spark, load)}/churn/backtest"
    assert lake.read_latest(spark, f"{out}/runs").count() == 1
    learned = lake.read_latest(spark, f"{out}/samples").where(f"snapshot < '{snapshot}'").selectExpr("max(snapshot)").first()[0]
    assert learned + timedelta(days=90) <= snapshot


def test_importances(spark, load):
    assert jobs.feature_importance(spark, load).count() == len(fe.FEATURE_NAMES)


def test_saved_again_in_another_time_zone(spark, load, monkeypatch):
    trained = jobs.registry_of(spark, load).runs().selectExpr("unix_micros(trained_at) AS at").first()["at"]
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        jobs.persist_model(spark, load)
        run = jobs.registry_of(spark, load).runs().selectExpr("unix_micros(trained_at) AS trained", "unix_micros(saved_at) AS saved").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert len(run) == 1 and run[0]["trained"] == trained
    assert abs(run[0]["saved"] / 1e6 - datetime.now().timestamp()) < 600
