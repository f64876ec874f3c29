"""Operators that put a few figures together, held against values worked out by hand."""

import datetime as dt

import pytest

from macropanel.operators import classify as C
from macropanel.operators import forecast as FC
from macropanel.operators import serving as S
from macropanel.sources.tables import FEATURES

DAY = dt.date(2020, 2, 6)
DOUBLES = ", ".join(f"{f} double" for f in FEATURES)
METRIC_ROWS = "series_id long, model string, fold int, n_test long, accuracy double, precision double, recall double, f1 double"


def only(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.fixture(scope="module")
def metrics(spark):
    """Two folds of series 1 and 2: the tree model of series 1 never finds a hike, that of series 2 does."""
    rows = [
        (1, "boosted_trees", 1, 8, 0.5, 0.0, 0.0, 0.0), (1, "boosted_trees", 2, 8, 1.0, 0.0, 0.0, 0.0),
        (1, "logistic_regression", 1, 8, 0.25, 0.0, 0.0, 0.0), (1, "logistic_regression", 2, 8, 0.5, 0.0, 0.0, 0.0),
        (2, "boosted_trees", 1, 8, 1.0, 1.0, 1.0, 1.0), (2, "boosted_trees", 2, 8, 0.0625, 0.5, 0.25, 0.3333),
    ]
    return spark.createDataFrame(rows, METRIC_ROWS)


@pytest.fixture(scope="module")
def complete(spark):
    """Meetings of series 1 (three hikes) and series 2 (one hike in two)."""
    rows = [(s, "book", n, DAY + dt.timedelta(n), "hike" if h else "hold", h, *[float(n + i) for i in range(7)])
            for s, n, h in [(1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 4, 1), (2, 5, 0)]]
    return spark.createDataFrame(rows, f"series_id long, path string, row_no int, date date, decision string, is_hike int, {DOUBLES}")


@pytest.fixture(scope="module")
def constant_models(spark):
    return spark.createDataFrame([(1, 0, 1.0, None, None), (2, 0, 1.0, None, None)], C.BOOSTED_SCHEMA)


def test_standardize_uses_training_rows_alone(spark):
    values = [(1, "train", 1.0, 5.0), (2, "train", 3.0, 5.0), (3, "test", 6.0, 7.5)]
    rows = [(1, "b", n, 1, role, 0, first, second, *[0.0] * 5) for n, role, first, second in values]
    folds = spark.createDataFrame(rows, f"series_id long, path string, row_no int, fold int, role string, is_hike int, {DOUBLES}")
    got = {r.row_no: (r[f"z_{FEATURES[0]}"], r[f"z_{FEATURES[1]}"]) for r in C.standardize(folds).collect()}
    assert got == {1: (-1.0, 0.0), 2: (1.0, 0.0), 3: (4.0, 2.5)}  # the second feature is constant in training


def test_cv_summary_means_and_flag(metrics):
    got = {(r.series_id, r.model): tuple(r)[2:] for r in C.cv_summary(metrics).collect()}
    assert got == {
        (1, "boosted_trees"): (2, 0.75, 0.0, 0.0, 0.0, True),
        (1, "logistic_regression"): (2, 0.375, 0.0, 0.0, 0.0, False),
        (2, "boosted_trees"): (2, 0.531, 0.75, 0.625, 0.667, False),
    }


def test_reliability_card_counts_examples(metrics, complete):
    got = {r.series_id: r for r in C.reliability_card(metrics, complete).collect()}
    assert (got[1].n_positive_examples, got[1].n_total_examples, got[1].reliability_note) == (3, 3, "unreliable")
    assert (got[2].n_positive_examples, got[2].n_total_examples, got[2].reliability_note) == (1, 2, "usable with caution")
    assert got[1].mean_accuracy == 0.75 and got[2].mean_precision == 0.75 and got[2].mean_f1 == pytest.approx(0.66665)


def test_overfit_needs_both_signs(metrics, complete, constant_models):
    got = {r.series_id: tuple(r)[1:] for r in C.overfit_check(complete, constant_models, metrics).collect()}
    assert got[1] == (1.0, 0.0, True)
    assert got[2] == (0.5, pytest.approx(0.66665), False)


def test_cv_run_log_has_a_parent_and_its_folds(metrics):
    runs = {(r.series_id, r.model, r.fold): r for r in C.cv_run_log(metrics).collect()}
    assert len(runs) == 9 and runs[1, "boosted_trees", None].metrics == {"accuracy": 0.75, "precision": 0.0, "recall": 0.0, "f1": 0.0}
    child = runs[2, "boosted_trees", 2]
    assert child.metrics == {"accuracy": 0.0625, "precision": 0.5, "recall": 0.25, "f1": 0.3333, "n_test": 8.0}
    assert child.params["max_depth"] == "3" and runs[1, "logistic_regression", 1].params["class_weight"] == "balanced"


@pytest.fixture(scope="module")
def calibrated(spark):
    least = FC.LONG_HORIZON_DAYS
    rows = [(1, least - 1, 9.0, 0.0), (1, least, 0.1, 0.75), (1, least + 30, 0.3, 0.5), (2, least, 0.2, 0.8), (3, least - 1, 0.1, 1.0)]
    return FC.calibration_check(spark.createDataFrame(rows, "series_id long, horizon_days int, mape double, coverage double"))


def test_calibration_looks_at_long_horizons(calibrated):
    got = {r.series_id: (round(r.mean_mape, 9), r.mean_coverage, r.overconfident) for r in calibrated.collect()}
    assert got == {1: (0.2, 0.625, True), 2: (0.2, 0.8, False)}


def test_forecast_runs_log_the_last_month(spark, calibrated):
    rows = [(s, DAY + dt.timedelta(31 * n), 1.0 * n, n - 0.5, n + 0.5) for s in (1, 3) for n in (2, 0, 1)]
    predictions = spark.createDataFrame(rows, "series_id long, ds date, yhat double, yhat_lower double, yhat_upper double")
    got = {r.series_id: r for r in FC.forecast_run_log(predictions, calibrated).collect()}
    point = {"last_yhat": 2.0, "last_yhat_lower": 1.5, "last_yhat_upper": 2.5}
    assert got[3].metrics == point and got[1].metrics == point | {"mean_mape": pytest.approx(0.2), "mean_coverage": 0.625}
    assert {r.last_ds for r in got.values()} == {DAY + dt.timedelta(62)} and set(got) == {1, 3}


def test_scenarios_take_the_latest_figures(spark):
    given = [(1, 1, None, 9.0, None, None, None, 0.0, None, "scenario")] * 2 + [(2, 7, *[None] * 7, "scenario"), (3, 1, *[1.0] * 7, "score")]
    requests = spark.createDataFrame(given, f"request_id long, series_id long, {DOUBLES}, kind string")
    latest = spark.createDataFrame([(1, 4.0, 5.0, 6.0, 3.0)], "series_id long, " + ", ".join(f"{c} double" for c in FEATURES[:4]))
    got = {r.request_id: tuple(r)[2:] for r in S.scenario_features(requests, latest).collect()}
    assert got == {1: (4.0, 9.0, 6.0, 3.0, 3.0, 0.0, 3.0), 2: (None,) * 7}
