"""Job entry points: each takes a SparkSession and the folder of a billing load.

These are the functions a scheduler calls.  Each reads the raw tables of the
load at ``path`` (customers, customer_settings, invoices, payments), runs one
report or step, writes the outputs the step is responsible for into the lake
folder of that load (see `billtide.config.dataset_dir`), and returns the
result as a DataFrame.  Invoice reports read the load's stored classified
invoices (`billtide.plans.facts`), which the first of them builds.  Parameters default to the billing team's usual
values; every job accepts them as keyword arguments.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.config import DEFAULT_POLICY, as_date, dataset_dir
from billtide.operators import arrears, cash, credits, delays, matching, revenue, shifts, survival
from billtide.operators import churn as ch
from billtide.operators import customers as cu
from billtide.operators import duplicates
from billtide.operators import features as fe
from billtide.operators import forecast as fc
from billtide.operators import invoices as inv
from billtide.operators import ranking as rk
from billtide.operators import receivables as rc
from billtide.operators import reports as rp
from billtide.operators import sampling as sm
from billtide.operators.payments import rollup_of
from billtide.plans import documents as docs
from billtide.plans import forecast as fp
from billtide.plans import model as ml
from billtide.plans.facts import load_with_facts
from billtide.plans.registry import ModelRegistry
from billtide.plans.registry import latest_model_info as _latest_model_info
from billtide.plans.registry import model_runs as _model_runs
from billtide.sources import conform as cf
from billtide.sources import lake
from billtide.sources.copy import copy_billing, extract_reader
from billtide.sources.tables import BillingTables, load_billing, read_table

DEFAULT_START = dt.date(2024, 10, 1)
DEFAULT_END = dt.date(2024, 11, 1)
DEFAULT_YEAR = 2024


def _written(df: DataFrame, table: str) -> DataFrame:
    """Write a result table as a new lake version and return it read back."""
    return lake.written(df, table)


# --- loading and conforming -------------------------------------------------

def read_billing(spark: SparkSession, path: str) -> DataFrame:
    """Copy the four raw billing tables of the load into the lake, unchanged; row counts.

    The copies are the tables of a catalog database named after the load's lake folder.
    """
    folder = dataset_dir(spark, path)
    database = re.sub(r"\W", "_", f"raw_{folder.rsplit('/', 1)[-1]}").lower()
    return copy_billing(spark, extract_reader(spark, path), f"{folder}/raw", database)


def conform_settings(spark: SparkSession, path: str) -> DataFrame:
    """Typed settings, one row per customer; superseded rows kept in a side table."""
    t = load_billing(spark, path)
    return cf.conform_settings_job(t.settings, f"{dataset_dir(spark, path)}/conformed")


def conform_payments(spark: SparkSession, path: str) -> DataFrame:
    """Deduplicated payments; payments of unknown invoices also quarantined."""
    t = load_billing(spark, path)
    return cf.conform_payments_job(t.payments, t.invoices, f"{dataset_dir(spark, path)}/conformed")


def billing_quality_checks(spark: SparkSession, path: str, load_id: str | None = None) -> DataFrame:
    """Ten data-rule violation counts for the load, also appended to the checks table."""
    t = load_billing(spark, path)
    load_id = load_id or path.rstrip("/").rsplit("/", 1)[-1]
    return cf.billing_quality_job(t, f"{dataset_dir(spark, path)}/checks", load_id)


# --- invoices and reports ----------------------------------------------------

def payment_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Per invoice: first positive payment time, amount paid and lowest operator id."""
    return rollup_of(load_billing(spark, path))


def invoice_periods(spark: SparkSession, path: str) -> DataFrame:
    """Every invoice with its cutoff, first payment date, days to pay, amount paid and period."""
    return inv.invoice_periods(load_with_facts(spark, path))


def invoice_flags(spark: SparkSession, path: str) -> DataFrame:
    """Per invoice: paid flag, arrears flag and uncapped collected percentage."""
    return inv.invoice_flags(load_with_facts(spark, path))


def period_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The five payment periods, checked against the periods the load's invoices were given."""
    return inv.assigned_period_catalog(load_with_facts(spark, path)).orderBy("position")


def invoice_analysis(spark: SparkSession, path: str, start=DEFAULT_START, end=DEFAULT_END,
                     zone: int | None = None) -> DataFrame:
    """Classified invoices of active customers with settings, issued in [start, end), optionally one zone."""
    return inv.invoice_analysis(load_with_facts(spark, path), as_date(start, DEFAULT_START),
                                as_date(end, DEFAULT_END), zone)


def payment_behavior(spark: SparkSession, path: str, start=DEFAULT_START, end=DEFAULT_END,
                     zone: int | None = None) -> DataFrame:
    """Five-row payment behaviour report, written under reports/payment_behavior."""
    s, e = as_date(start, DEFAULT_START), as_date(end, DEFAULT_END)
    report = rp.payment_behavior(load_with_facts(spark, path), s, e, zone)
    key = f"start={s.isoformat()}/end={e.isoformat()}/zone={'all' if zone is None else zone}"
    return _written(report, f"{dataset_dir(spark, path)}/reports/payment_behavior/{key}")


def payment_behavior_by_zone(spark: SparkSession, path: str, start=DEFAULT_START,
                             end=DEFAULT_END) -> DataFrame:
    """The payment behaviour report of one date range for every zone of active customers."""
    return rp.payment_behavior_by_zone(load_with_facts(spark, path), as_date(start, DEFAULT_START),
                                       as_date(end, DEFAULT_END))


def payment_behavior_by_operator(spark: SparkSession, path: str, start=DEFAULT_START, end=DEFAULT_END,
                                 zone: int | None = None) -> DataFrame:
    """The payment behaviour report per operator that took the first payment, to compare collection channels."""
    return rp.payment_behavior_by_operator(load_with_facts(spark, path), read_table(spark, path, "operators"),
                                           as_date(start, DEFAULT_START), as_date(end, DEFAULT_END), zone)


def payment_behavior_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The payment behaviour report for every issue month, first to last, gaps zero-filled."""
    return rp.payment_behavior_by_month(load_with_facts(spark, path))


def annual_months(spark: SparkSession, path: str, year: int = DEFAULT_YEAR, zone: int | None = None) -> DataFrame:
    """One year's months with invoices: counts and shares per period, amount paid per month."""
    return rp.annual_months(load_with_facts(spark, path), int(year), zone)


def annual_summary(spark: SparkSession, path: str, year: int = DEFAULT_YEAR, zone: int | None = None) -> DataFrame:
    """One year's invoice count and share per period (five rows)."""
    return rp.annual_summary(load_with_facts(spark, path), int(year), zone)


def annual_summary_all_years(spark: SparkSession, path: str) -> DataFrame:
    """The annual summary of every year, first to last, gaps zero-filled."""
    return rp.annual_summary_all_years(load_with_facts(spark, path))


def annual_report_document(spark: SparkSession, path: str, year: int = DEFAULT_YEAR,
                           zone: int | None = None) -> DataFrame:
    """The annual report as one document, also written as a JSON file per year and zone."""
    doc = docs.annual_report_document(load_with_facts(spark, path), int(year), zone)
    out = f"{dataset_dir(spark, path)}/documents/annual/year={int(year)}/zone={'all' if zone is None else zone}"
    stored = _written(doc, out + "/table")
    docs.write_documents(stored.coalesce(1), out + "/json")
    return stored


# --- customers and ranking ---------------------------------------------------

def customer_period_counts(spark: SparkSession, path: str) -> DataFrame:
    """Lifetime counts of billable invoices per period, per customer with settings."""
    return cu.customer_period_counts(load_with_facts(spark, path))


def customer_history(spark: SparkSession, path: str, threshold: int = DEFAULT_POLICY.min_rated_invoices,
                     ids=None) -> DataFrame:
    """Lifetime payment score, risk tier and punctuality per customer with billable invoices."""
    policy = replace(DEFAULT_POLICY, min_rated_invoices=int(threshold))
    return cu.customer_history(load_with_facts(spark, path), ids, policy)


def customer_history_documents(spark: SparkSession, path: str) -> DataFrame:
    """One nested history document per customer, also written as JSON lines."""
    d = docs.customer_history_documents(load_with_facts(spark, path))
    out = f"{dataset_dir(spark, path)}/documents/customer_history"
    stored = _written(d, out + "/table")
    docs.write_documents(stored, out + "/json")
    return stored


def customer_year_documents(spark: SparkSession, path: str) -> DataFrame:
    """One nested history document per customer and year, also written as JSON lines."""
    out = f"{dataset_dir(spark, path)}/documents/customer_years"
    stored = _written(docs.customer_year_documents(load_with_facts(spark, path)), out + "/table")
    docs.write_documents(stored, out + "/json")
    return stored


def duplicate_customers(spark: SparkSession, path: str) -> DataFrame:
    """Accounts that probably belong to one person, with the lowest account of each group."""
    return duplicates.duplicate_customers(load_billing(spark, path))


def service_survival(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Share of customers that still have service after each month since installation, by zone."""
    return survival.service_survival(load_billing(spark, path), as_date(as_of, DEFAULT_POLICY.as_of))


def top_customers(spark: SparkSession, path: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 100,
                  order: str = "best") -> DataFrame:
    """Best or worst k customers by payment score within [start, end)."""
    return cu.top_customers(load_with_facts(spark, path), as_date(start, DEFAULT_START),
                            as_date(end, DEFAULT_END), int(k), order)


def ranking_counts(spark: SparkSession, path: str, threshold: int = 2) -> DataFrame:
    """Lifetime independent condition counts per active customer with enough invoices."""
    return rk.ranking_counts(load_with_facts(spark, path), threshold)


def avg_days_overdue(spark: SparkSession, path: str, threshold: int = 2) -> DataFrame:
    """Mean days paid past the cutoff per active customer of the ranking."""
    return rk.avg_days_overdue(load_with_facts(spark, path), threshold)


def global_ranking(spark: SparkSession, path: str, page: int = 1, size: int = 50, order: str = "worst",
                   search: str | None = None, tier: str | None = None, unlimited: bool = False) -> DataFrame:
    """One page of the lifetime ranking of active customers, with contacts and counts."""
    return rk.global_ranking(load_with_facts(spark, path), page, size, order, search, tier, unlimited)


def global_ranking_totals(spark: SparkSession, path: str, page: int = 1, size: int = 50,
                          search: str | None = None, tier: str | None = None,
                          unlimited: bool = False) -> DataFrame:
    """Matching customers and page count of the ranking after search and tier filters."""
    return rk.global_ranking_totals(load_with_facts(spark, path), page, size, search, tier, unlimited)


def global_stats(spark: SparkSession, path: str) -> DataFrame:
    """Portfolio statistics over the whole ranking: tiers, mean score and invoice sums."""
    return rk.global_stats(load_with_facts(spark, path))


def search_customers(spark: SparkSession, path: str, term: str | None = "perez") -> DataFrame:
    """Customers whose name or national id contains the term, ignoring case and accents."""
    return cu.search_customers(load_billing(spark, path), term)


def customer_contacts(spark: SparkSession, path: str) -> DataFrame:
    """Ranking contact fields: best phone and placeholders for missing values."""
    return cu.customer_contacts(load_billing(spark, path))


def contact_card(spark: SparkSession, path: str) -> DataFrame:
    """Churn-report contact fields: 'N/A' for any missing or empty value."""
    return cu.contact_card(load_billing(spark, path))


# --- churn features ----------------------------------------------------------

def _cohort(base: fe.Cohort, as_of=None, months=None, min_invoices=None, statuses=None) -> fe.Cohort:
    changes = {}
    if as_of is not None:
        changes["as_of"] = as_date(as_of, base.as_of)
    if months is not None:
        changes["months"] = int(months)
    if min_invoices is not None:
        changes["min_invoices"] = int(min_invoices)
    if statuses is not None:
        changes["statuses"] = None if statuses == "any" else tuple(statuses)
    return replace(base, **changes)


def churn_cohort(spark: SparkSession, path: str, as_of=None, months=None, min_invoices=None,
                 statuses=None) -> DataFrame:
    """Customers eligible for churn features, with status and window invoice count."""
    cohort = _cohort(fe.TRAINING, as_of, months, min_invoices, statuses)
    return fe.churn_cohort(load_with_facts(spark, path), cohort)


def churn_base_features(spark: SparkSession, path: str, as_of=None, months=None, min_invoices=None,
                        statuses=None) -> DataFrame:
    """The 25 base churn features per cohort customer."""
    return fe.churn_base_features(load_with_facts(spark, path),
                                  _cohort(fe.TRAINING, as_of, months, min_invoices, statuses))


def churn_derived_features(spark: SparkSession, path: str, as_of=None, months=None, min_invoices=None,
                           statuses=None) -> DataFrame:
    """The 15 derived churn features per cohort customer, cleaned."""
    return fe.churn_derived_features(load_with_facts(spark, path),
                                     _cohort(fe.TRAINING, as_of, months, min_invoices, statuses))


def churn_label_rules(spark: SparkSession, path: str, as_of=None, months=None, min_invoices=None,
                      statuses=None) -> DataFrame:
    """The rule-based churn label and the first rule that fires, per cohort customer."""
    return fe.churn_label_rules(load_with_facts(spark, path),
                                _cohort(fe.TRAINING, as_of, months, min_invoices, statuses))


def _training_table(spark: SparkSession, path: str, cohort: fe.Cohort) -> tuple[str, BillingTables]:
    t = load_with_facts(spark, path)
    table = (f"{dataset_dir(spark, path)}/churn/training_set/layout={fe.FEATURES_LAYOUT}"
             f"/as_of={cohort.as_of.isoformat()}/months={cohort.months}/min_invoices={cohort.min_invoices}"
             f"/source={t.signature}")
    return table, t


def churn_training_set(spark: SparkSession, path: str, as_of=None, months=None,
                       min_invoices=None) -> DataFrame:
    """Labelled training samples, written to the lake (a new version) for training runs."""
    cohort = _cohort(fe.TRAINING, as_of, months, min_invoices)
    table, t = _training_table(spark, path, cohort)
    return _written(fe.churn_features(t, cohort), table).orderBy("status", "customer_id")


def stored_training_set(spark: SparkSession, path: str, cohort: fe.Cohort = fe.TRAINING) -> DataFrame:
    """The newest stored training samples of this load and cohort, written first when missing.

    Splits, folds and fits read this stored table, so the features are
    computed once per load rather than once per use.
    """
    table, t = _training_table(spark, path, cohort)
    stored = lake.read_latest(spark, table)
    return stored if stored is not None else _written(fe.churn_features(t, cohort), table)


def churn_scoring_set(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Cleaned churn features of active customers to be scored."""
    return fe.churn_features(load_with_facts(spark, path), _cohort(fe.SCORING, as_of))


def churn_customer_features(spark: SparkSession, path: str, as_of=None, ids=None) -> DataFrame:
    """Cleaned churn features of every customer with an invoice in twelve months."""
    return fe.churn_features(load_with_facts(spark, path), _cohort(fe.ANY_CUSTOMER, as_of), ids)


def class_balance(spark: SparkSession, path: str, as_of=None, months=None, min_invoices=None) -> DataFrame:
    """Sample count, positives, negatives and positive percentage of the training set."""
    t = load_with_facts(spark, path)
    return fe.class_balance(fe.churn_features(t, _cohort(fe.TRAINING, as_of, months, min_invoices)))


def feature_vectors(spark: SparkSession, path: str, as_of=None, months=None, min_invoices=None) -> DataFrame:
    """The 40 training features of each sample as one ordered array, with its label."""
    t = load_with_facts(spark, path)
    return fe.feature_vectors(fe.churn_features(t, _cohort(fe.TRAINING, as_of, months, min_invoices)))


def risk_factors(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Readable churn risk factors per customer from fixed rules on its features."""
    t = load_with_facts(spark, path)
    return fe.risk_factors(fe.churn_features(t, _cohort(fe.ANY_CUSTOMER, as_of)))


# --- splits and the model -------------------------------------------------------

def _training_samples(spark: SparkSession, path: str) -> DataFrame:
    return stored_training_set(spark, path, fe.TRAINING)


def stratified_split(spark: SparkSession, path: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded train/test split of the stored training samples with exact class shares."""
    return sm.stratified_split(_training_samples(spark, path), test_share, seed)


def class_weights(spark: SparkSession, path: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Training negatives, positives and the positive-class weight of the split."""
    return sm.class_weights(sm.stratified_split(_training_samples(spark, path), test_share, seed))


def cv_folds(spark: SparkSession, path: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Five stratified cross-validation folds over the training split."""
    split = sm.stratified_split(_training_samples(spark, path), 0.2, seed)
    return sm.cv_folds(split, folds, seed)


def registry_of(spark: SparkSession, path: str) -> ModelRegistry:
    """The model registry of models trained on this load."""
    return ModelRegistry(spark, f"{dataset_dir(spark, path)}/churn_models")


def train_churn(spark: SparkSession, path: str, as_of=None, months: int = 12, min_invoices: int = 3,
                test_share: float = 0.2, seed: int = 42, model_name: str | None = None,
                trees: int = ml.BoostingParams.trees) -> DataFrame:
    """Train, evaluate and save the churn model; one result row."""
    params = ml.BoostingParams(trees=int(trees), seed=int(seed))
    return ml.train_churn(load_with_facts(spark, path), registry_of(spark, path),
                          as_date(as_of, fe.TRAINING.as_of), int(months), int(min_invoices),
                          float(test_share), int(seed), model_name, params)


def fit_churn_model(spark: SparkSession, path: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Fit the churn classifier on the weighted training split; a summary of the fitted model."""
    prepared = ml.prepare_samples(_training_samples(spark, path), test_share, seed)
    train = prepared.samples.filter("split = 'train'")
    model = ml.fit(train, ml.BoostingParams(seed=int(seed)))
    return ml.fit_summary(model, prepared)


def cross_validate(spark: SparkSession, path: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """ROC area of each of five stratified cross-validation folds."""
    params = ml.BoostingParams(seed=int(seed))
    t = load_with_facts(spark, path)
    table = ml.cv_results_table(registry_of(spark, path).root, t.signature, fe.TRAINING, 0.2, int(seed),
                                int(folds), params)
    rows = ml.stored_cv(spark, table)
    if rows is None:
        prepared = ml.prepare_samples(_training_samples(spark, path), 0.2, seed, folds)
        rows, _ = ml.cross_validate(prepared, params, folds)
        ml.store_cv(spark, table, rows)
    return spark.createDataFrame(rows, ml.CV_SCHEMA)


def persist_model(spark: SparkSession, path: str, model_name: str | None = None) -> DataFrame:
    """Save (again) a model trained on this load and upsert its run record; the row written."""
    registry = registry_of(spark, path)
    name, model = registry.load(model_name)
    run = registry.runs().filter(F.col("model_name") == F.lit(name)).first()
    return registry.save(model, name, list(run["feature_names"]), dict(run["metrics"]),
                         [list(r) for r in run["confusion"]], run["lookback_months"], run["trained_at"])


def model_runs(spark: SparkSession, path: str) -> DataFrame:
    """Saved churn models of this load, newest first, with test accuracy and ROC-AUC."""
    return _model_runs(registry_of(spark, path))


def latest_model_info(spark: SparkSession, path: str) -> DataFrame:
    """The most recently saved churn model's record: metrics, sample counts and features."""
    return _latest_model_info(registry_of(spark, path))


def predict_churn(spark: SparkSession, path: str, model_name: str | None = None, as_of=None) -> DataFrame:
    """Churn probability, percentage and predicted class per active customer to score."""
    registry = registry_of(spark, path)
    return ml.predict_churn(load_with_facts(spark, path), registry, model_name, _cohort(fe.SCORING, as_of))


def feature_importance(spark: SparkSession, path: str, model_name: str | None = None) -> DataFrame:
    """Importance and rank of each of the 40 features in a saved churn model."""
    return ml.feature_importance(registry_of(spark, path), model_name)


def at_risk_customers(spark: SparkSession, path: str, min_pct: float = 50.0, limit: int | None = None,
                      model_name: str | None = None) -> DataFrame:
    """Active customers at or above the churn threshold; the list is written per run."""
    t = load_with_facts(spark, path)
    registry = registry_of(spark, path)
    name = model_name or registry.latest_name()
    rows = ch.at_risk_customers(ml.score_customers(t, registry, name), t.customers, min_pct, limit, exact=True)
    out = f"{dataset_dir(spark, path)}/churn/at_risk/model={name}/min_pct={float(min_pct)}/limit={limit or 'all'}"
    return _written(rows, out).orderBy("exact_pct", "customer_id", ascending=[False, True]).drop("exact_pct")


def explain_churn(spark: SparkSession, path: str, ids=None, model_name: str | None = None) -> DataFrame:
    """Per customer churn percentage, tier, risk factors, action and key figures."""
    t = load_with_facts(spark, path)
    return ch.explain_churn(ml.score_customers(t, registry_of(spark, path), model_name, fe.ANY_CUSTOMER, ids), t.customers)


def churn_score_history(spark: SparkSession, path: str, as_of=None, model_name: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Score active customers, keep the scores, and return those of all runs so far."""
    return ml.add_to_history(load_with_facts(spark, path), registry_of(spark, path),
                             f"{dataset_dir(spark, path)}/churn/score_history", _cohort(fe.SCORING, as_of), model_name, run_id)


def churn_forecast_samples(spark: SparkSession, path: str, horizon: int = fc.HORIZON_DAYS) -> DataFrame:
    """Each customer's payment record at every month's start, and whether service was lost soon after."""
    return fc.forecast_samples(load_billing(spark, path), horizon=int(horizon))


def churn_backtest(spark: SparkSession, path: str, test_snapshot=fc.LAST_SNAPSHOT, horizon: int = fc.HORIZON_DAYS) -> DataFrame:
    """Forecast customer loss at a past snapshot from earlier ones, beside what then happened."""
    return fp.backtest(fc.forecast_samples(load_billing(spark, path), horizon=int(horizon)),
                       as_date(test_snapshot, fc.LAST_SNAPSHOT), int(horizon), f"{dataset_dir(spark, path)}/churn/backtest")


# --- receivables --------------------------------------------------------------

def receivables_aging(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """What each customer owes on unpaid invoices at a date, by how long it is overdue."""
    return rc.receivables_aging(load_billing(spark, path), as_date(as_of, DEFAULT_POLICY.as_of))


def reconcile_collections(spark: SparkSession, path: str) -> DataFrame:
    """Invoices whose collected amount disagrees with the payments and refunds on record."""
    return rc.reconcile_collections(load_billing(spark, path))


def arrears_episodes(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Every unbroken spell in which a customer was in arrears, with its length and peak debt."""
    return arrears.arrears_episodes(load_with_facts(spark, path), as_date(as_of, DEFAULT_POLICY.as_of))


def apply_customer_credits(spark: SparkSession, path: str) -> DataFrame:
    """Settle open invoices with money paid too much; credits that name no customer go to a side table."""
    t, out = load_billing(spark, path), f"{dataset_dir(spark, path)}/credits"
    found = _written(credits.customer_credits(t), f"{out}/found")
    lake.write_version(found.where("customer_id is null").drop("customer_id"), f"{out}/without_customer")
    return credits.apply_credits(found, credits.open_invoices(t))


def revenue_bridge(spark: SparkSession, path: str) -> DataFrame:
    """Each month's change in billed revenue by customers who are new, came back, grew, shrank or left."""
    return revenue.revenue_bridge(load_billing(spark, path))


def cash_forecast(spark: SparkSession, path: str, first=cash.FIRST_FORECAST, last=cash.LAST_FORECAST) -> DataFrame:
    """Expected weekly collections from open invoices at each month's start, beside what came in."""
    return cash.cash_forecast(load_with_facts(spark, path), as_date(first, cash.FIRST_FORECAST), as_date(last, cash.LAST_FORECAST))


def match_orphan_payments(spark: SparkSession, path: str, within_days: int = matching.WITHIN_DAYS) -> DataFrame:
    """The open invoice that each payment without an existing invoice was probably meant for."""
    return matching.match_orphan_payments(load_billing(spark, path), int(within_days))


def days_to_pay_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Median and 90th percentile of days to pay per zone, for each month and the year up to it; the counts behind them are kept."""
    counts = _written(delays.count_delays(load_with_facts(spark, path).facts), f"{dataset_dir(spark, path)}/days_to_pay")
    return delays.delay_quantiles(counts)


def collector_shifts(spark: SparkSession, path: str, before=None) -> DataFrame:
    """The month in which each operator's collections changed level, if they clearly did."""
    return shifts.collector_shifts(load_billing(spark, path), as_date(before, DEFAULT_POLICY.as_of))
