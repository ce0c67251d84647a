"""Validate models against exact NumPy solutions and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.errors import SingleClassError
from ledgerlens.models import forecast, refresh
from ledgerlens.models.classifier import ChurnClassifier
from ledgerlens.models.recency import MODEL_NAME, TrainingSet
from ledgerlens.models.segments import segment_customers
from ledgerlens.operators.churn import RECENCY, TENURE, split_transactions
from ledgerlens.operators.cleaning import select_dated_transactions
from ledgerlens.plans import churn, reports, reports_sql, training, training_sql
from ledgerlens.policy import REPORTING_DATE, RESCORING_DATE
from ledgerlens.sources.ledger import read_ledger
from ledgerlens.sources.zone import Zone
from ledgerlens.streaming.jobs import stream_churn_scores
from tests.stops import stopped_at_commit
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_dir,
    create_df,
    run_sql,
    write_tables,
)

CUTOFF = date(2022, 11, 27)
LABELLED_ACCOUNTS_SQL = (
    f"SELECT * EXCLUDE (earlier_rows) FROM ({training_sql.HISTORY_BEFORE_CUTOFF})"
)


@pytest.fixture(params=["sf0.001", "sf0.01", "odd rows"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd rows" else get_data_dir(request.param)


@pytest.fixture
def zone(spark, tmp_path) -> Zone:
    return Zone(spark, tmp_path / "models")


def compute_log_losses(x, y, coefficients):
    log_odds = coefficients[0] + x @ coefficients[1:]
    return np.logaddexp(0, log_odds) - y * log_odds


def objective(x, y, coefficients, c=1.0):
    return (
        compute_log_losses(x, y, coefficients).sum()
        + np.sum(coefficients[1:] ** 2) / (2 * c)
    ) / len(y)


def exact_fit(x, y, c=1.0):
    design = np.column_stack([np.ones(len(y)), x])
    penalty = np.diag([0, 1 / c, 1 / c])
    coefs = np.zeros(3)
    for _ in range(60):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        step = np.linalg.solve(hessian, design.T @ (probs - y) + penalty @ coefs)
        while objective(x, y, coefs - step, c) > objective(x, y, coefs, c) + 1e-14:
            step /= 2
        coefs = coefs - step
    return coefs


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def assert_test_split_fraction(split: pd.Series) -> None:
    assert abs((split == "test").sum() - len(split) / 5) <= 2 * len(split) ** 0.5


def test_split_holds_out_20_percent_of_low_and_high_ids(spark, data_dir):
    split_df = churn.churn_split(spark, data_dir)
    assert_matches_sql(
        split_df.drop("split"),
        "SELECT transaction_id, account_id FROM ledger_transactions",
        data_dir,
    )
    ids = (
        split_df.select("transaction_id", "split")
        .distinct()
        .orderBy("transaction_id")
        .toPandas()
    )
    assert ids.transaction_id.is_unique
    for subset in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        assert_test_split_fraction(subset.split)


def test_split_depends_on_seed_not_partitioning(spark):
    ids = spark.range(500).withColumnRenamed("id", "transaction_id")
    assert_rows(
        split_transactions(ids.repartition(7)), *split_transactions(ids).collect()
    )
    assert (
        split_transactions(ids, seed=1).collect() != split_transactions(ids).collect()
    )


def test_weighted_fit_reaches_full_dataset_optimum(spark, data_dir):
    pdf = run_sql(training_sql.LABELLED_ROWS, data_dir).df()
    x = pdf[[RECENCY, TENURE]].to_numpy()
    y = pdf.churn.to_numpy()
    (fit,) = training.churn_model_coefficients(spark, data_dir).collect()
    coefficients = np.array([fit.intercept, fit.recency_weight, fit.tenure_weight])
    assert (fit.training_rows, fit.churned_rows) == (len(y), y.sum())
    assert fit.objective == pytest.approx(objective(x, y, coefficients), rel=1e-6)
    assert fit.objective - objective(x, y, exact_fit(x, y)) < 1e-6


def test_saved_model_is_fit_on_train_split_and_scores_all_rows(spark, data_dir, zone):
    scored = training.churn_train_and_score(spark, data_dir, zone.path)
    labelled = scored.drop("split", "probability", "prediction")
    assert_matches_sql(labelled, training_sql.LABELLED_ROWS, data_dir)

    pdf = scored.toPandas()
    model = ChurnClassifier.load(zone, MODEL_NAME)
    x = pdf[[RECENCY, TENURE]].to_numpy()
    y = pdf.churn.to_numpy()
    train = pdf.split == "train"
    saved_coefs = np.array([model.intercept, *model.weights])
    exact_coefs = exact_fit(x[train], y[train])
    assert (
        objective(x[train], y[train], saved_coefs)
        - objective(x[train], y[train], exact_coefs)
        < 1e-6
    )
    assert np.allclose(pdf.probability, np.exp(-compute_log_losses(x, 1, saved_coefs)))
    assert (pdf.prediction == (pdf.probability > 0.5)).all()

    accuracy = (pdf.prediction == pdf.churn)[~train].mean()
    assert zone.read("churn_model_quality").first().accuracy == pytest.approx(accuracy)
    assert accuracy >= 0.97


def test_tenure_only_model_with_account_split_reveals_target_leakage(spark, odd_dir):
    ledger = read_ledger(spark, odd_dir)
    training_set = TrainingSet.of(ledger, REPORTING_DATE, split_key="account_id")
    leaky_model = training_set.fit()
    tenure_model = training_set.fit(features=[TENURE])
    splits = (
        training_set.score_rows(tenure_model)
        .select("account_id", "split")
        .distinct()
        .toPandas()
    )
    assert splits.account_id.is_unique and set(splits.split) == {"train", "test"}
    leaky_acc, tenure_acc = (
        training_set.evaluate(model).first().accuracy
        for model in (leaky_model, tenure_model)
    )
    assert tenure_acc < leaky_acc


def test_trains_one_model_per_threshold_with_shared_test_set(spark, data_dir, zone):
    recency = run_sql(training_sql.LABELLED_ROWS, data_dir).df()[RECENCY]
    results = training.churn_models_by_threshold(spark, data_dir, zone.path).collect()
    assert sorted(row.threshold_days for row in results) == [30, 60, 90]
    for row in results:
        assert row.labelled_rows == len(recency)
        assert row.churned_rows == (recency > row.threshold_days).sum()
        assert sum(row[4:8]) == row.test_rows == results[0].test_rows
        assert (
            row.accuracy
            == (row.true_positives + row.true_negatives) / row.test_rows
            >= 0.95
        )
        assert zone.has(f"churn_model_{row.threshold_days}_days")


def test_loaded_model_matches_trained_model_and_imputes_mean_tenure(
    spark, odd_dir, zone
):
    training_set = TrainingSet.of(read_ledger(spark, odd_dir), REPORTING_DATE)
    trained_model = training_set.fit()
    with zone.update() as update:
        trained_model.save(update, "model")
    features = [(400, None), (400, training_set.mean_tenure)]
    df = create_df(spark, f"{RECENCY} int, {TENURE} double", *features)
    null_row, mean_row = ChurnClassifier.load(zone, "model").predict(df).collect()
    assert [null_row, mean_row] == trained_model.predict(df).collect()
    assert null_row.log_odds == mean_row.log_odds


def test_rescores_accounts_without_retraining(spark, data_dir, zone):
    training.churn_train_and_score(spark, data_dir, zone.path)
    saved_version = zone.edition(MODEL_NAME)
    scores = training.churn_score_saved_model(spark, data_dir, zone.path)
    table_names = ("ledger_transactions", "incoming_transactions")
    features_sql = training_sql.account_features(RESCORING_DATE, *table_names)
    assert_matches_sql(scores.drop("probability", "prediction"), features_sql, data_dir)
    assert zone.edition(MODEL_NAME) == saved_version
    pdf = scores.toPandas()
    assert (pdf.prediction == (pdf[RECENCY] > 400)).mean() >= 0.95


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_stream_scoring_recovers_from_failure_with_same_model(
    spark, request, source, tmp_path, zone
):
    table_names = ("ledger_transactions", "ledger_accounts", "ledger_customers")
    source_dir = request.getfixturevalue(source)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in table_names
    }
    data_dir = write_tables(tmp_path, tables, parts=3)
    with stopped_at_commit(3):
        stream_churn_scores(spark, data_dir, zone.path, files_per_batch=1)
    model = ChurnClassifier.load(zone, MODEL_NAME)
    scores = stream_churn_scores(spark, data_dir, zone.path, files_per_batch=1)

    features = scores.drop("probability", "prediction")
    features_sql = training_sql.account_features(REPORTING_DATE, "ledger_transactions")
    assert_matches_sql(features, features_sql, data_dir)
    assert_rows(scores, *model.predict(features).drop("log_odds").collect())


def test_forecast_holdout_auc_is_at_least_recency_baseline(spark, sample_dir, zone):
    result = training.churn_forecast(spark, sample_dir, zone.path)
    assert_matches_sql(
        result.drop("split", "probability"), LABELLED_ACCOUNTS_SQL, sample_dir
    )

    pdf = result.toPandas()
    assert_test_split_fraction(pdf.split)
    test_pdf = pdf[pdf.split == "test"]
    auc = area_under_roc(test_pdf.probability, test_pdf.churn)
    assert auc >= area_under_roc(test_pdf.days_idle, test_pdf.churn)
    assert zone.read("churn_forecast_quality").first().area_under_roc == pytest.approx(
        auc
    )
    assert zone.has(forecast.MODEL_NAME) and not zone.has(refresh.MODEL_NAME)


def test_auc_is_exact_on_large_dataset(spark, zone):
    scored = training.churn_forecast(spark, get_data_dir("sf0.1"), zone.path)
    test_pdf = scored.where("split = 'test'").toPandas()
    reported_auc = zone.read("churn_forecast_quality").first().area_under_roc
    assert reported_auc == pytest.approx(
        area_under_roc(test_pdf.probability, test_pdf.churn), abs=1e-9
    )


def test_forecast_on_edge_cases_excludes_test_accounts_from_training(spark, odd_dir):
    result = training.churn_forecast(spark, odd_dir)
    assert_matches_sql(
        result.drop("split", "probability"), LABELLED_ACCOUNTS_SQL, odd_dir
    )

    examples = forecast.build_examples(read_ledger(spark, odd_dir), CUTOFF)
    train_only_model = forecast.fit(examples.where("split = 'train'"))
    assert_rows(
        result, *train_only_model.predict(examples).select(*result.columns).collect()
    )


def test_calibration_bins_summarize_test_accounts(spark, odd_dir, zone):
    calibration = training.churn_forecast_calibration(
        spark, odd_dir, zone.path, bands=4
    )
    test_pdf = zone.read("churn_forecast").where("split = 'test'").toPandas()
    expected = [
        (
            bin_start,
            len(group),
            float(group.probability.mean()),
            float(group.churn.mean()),
        )
        for bin_start, group in test_pdf.groupby(
            (test_pdf.probability // 0.25).clip(upper=3) / 4
        )
    ]
    assert_rows(calibration, *expected)


def test_forecast_features_ignore_transactions_on_or_after_cutoff(spark, odd_dir):
    transactions = select_dated_transactions(
        read_ledger(spark, odd_dir).transactions, "account_id"
    )
    pre_cutoff_features = forecast.build_point_in_time_features(
        transactions.where(F.col("date") < CUTOFF), CUTOFF
    )
    full_history_features = forecast.build_point_in_time_features(transactions, CUTOFF)
    assert_rows(
        full_history_features.drop("churn"),
        *pre_cutoff_features.drop("churn").collect(),
    )


def test_churn_label_ignores_activity_beyond_horizon(spark):
    return_dates = {1: "2022-11-27", 2: "2022-12-06", 3: "2022-12-07"}
    rows = [
        (account, day)
        for account in return_dates
        for day in ("2022-11-26", return_dates[account])
    ]
    transactions = create_df(spark, "account_id long, date date", *rows)
    features = forecast.build_point_in_time_features(
        transactions, CUTOFF, horizon_days=10
    )
    assert_rows(
        features.select("account_id", "days_idle", "churn"),
        (1, 1, 0),
        (2, 1, 0),
        (3, 1, 1),
    )


def test_cross_validation_losses_match_exact_fits(spark, data_dir, zone):
    accounts = run_sql(training_sql.HISTORY_BEFORE_CUTOFF, data_dir).df()
    x = np.column_stack([accounts.days_idle, np.log(accounts.earlier_rows)])
    y = accounts.churn.to_numpy()
    folds = accounts.account_id.to_numpy() % 5
    results = training.churn_forecast_tuning(spark, data_dir, zone.path).toPandas()
    assert len(results) == 20
    for row in results.itertuples():
        held_out = folds == row.fold
        exact_coefs = exact_fit(x[~held_out], y[~held_out], 10.0**row.c_exponent)
        assert row.accounts == held_out.sum()
        assert row.log_loss == pytest.approx(
            compute_log_losses(x, y, exact_coefs)[held_out].mean(), rel=1e-7
        )
    best_exponent = results.groupby("c_exponent").log_loss.mean().idxmin()
    assert zone.read("churn_forecast_best_penalty").first().c_exponent == best_exponent


def test_refresh_on_edge_cases_saves_first_model_then_promotes_by_log_loss(
    spark, odd_dir
):
    first, second = sorted(training.churn_model_refresh(spark, odd_dir).collect())
    assert (first.as_of, first.saved_log_loss, first.replaced) == (
        REPORTING_DATE,
        None,
        True,
    )
    assert second.replaced == (second.candidate_log_loss < second.saved_log_loss)


def test_refresh_replaces_worse_model_and_keeps_equal_model(spark, sample_dir, zone):
    def run_refresh(model_zone: Zone) -> list:
        options = {"refresh_dates": [REPORTING_DATE]}
        return training.churn_model_refresh(
            spark, sample_dir, model_zone.path, **options
        ).collect()

    ledger = read_ledger(spark, sample_dir)
    flipped_labels = forecast.build_examples(ledger, CUTOFF).withColumn(
        "churn", 1 - F.col("churn")
    )
    with zone.update() as update:
        forecast.fit(flipped_labels).save(update, refresh.MODEL_NAME)
    (first,) = run_refresh(zone)
    assert first.replaced and first.candidate_log_loss < first.saved_log_loss
    assert first.training_cutoff < first.test_cutoff
    assert run_refresh(zone) == [first]

    other_zone = Zone(spark)
    with other_zone.update() as update:
        ChurnClassifier.load(zone, refresh.MODEL_NAME).save(update, refresh.MODEL_NAME)
    saved_version = other_zone.edition(refresh.MODEL_NAME)
    (second,) = run_refresh(other_zone)
    assert (
        not second.replaced and other_zone.edition(refresh.MODEL_NAME) == saved_version
    )


@pytest.mark.parametrize(
    "job",
    [
        training.churn_train_and_score,
        training.churn_models_by_threshold,
        training.churn_forecast,
        training.churn_forecast_tuning,
    ],
)
def test_single_class_training_raises_and_publishes_nothing(spark, odd_dir, zone, job):
    with pytest.raises(SingleClassError):
        job(spark, odd_dir, zone.path, as_of=date(2040, 1, 1))
    assert zone.names() == []


def test_training_raises_when_class_is_missing_from_train_split(spark, odd_dir):
    with pytest.raises(SingleClassError, match="training rows"):
        TrainingSet.of(read_ledger(spark, odd_dir), REPORTING_DATE, test_share=1).fit()


def test_segments_are_compact_and_stable(spark, data_dir):
    result = reports.customer_segments(spark, data_dir)
    assert_matches_sql(
        result.drop("segment"), reports_sql.RECENCY_FREQUENCY_VALUE, data_dir
    )

    pdf = result.toPandas()
    volumes = pdf[["transaction_count", "total_amount"]].astype(float)
    x = np.column_stack([pdf.days_idle, np.log(volumes)])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    centroids = np.array(
        [x[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert sq_distances[range(len(x)), pdf.segment].sum() <= (x**2).sum() / 2


@pytest.mark.parametrize("count", [0, 3])
def test_identical_customers_share_one_segment(spark, count):
    schema = "days_idle int, transaction_count long, total_amount long"
    customers = create_df(spark, schema, *[(1, 2, 3)] * count)
    assert_rows(segment_customers(customers), *[(1, 2, 3, 0)] * count)
