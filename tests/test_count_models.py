"""Test the count models and their queries against brute-force fits on windows computed in SQL."""

from datetime import timedelta

import numpy as np
import pytest

from moodtide.functions.sentiment import SENTIMENT_CLASSES
from moodtide.models import count_models, studies
from moodtide.models.poisson import describe_poisson, fit_poisson
from moodtide.operators.windows import window_totals
from moodtide.plans import feed, feed_sql, learning, live, live_sql, shared_sql
from moodtide.support.frames import materialize
from tests import brute_force as brute
from tests.helpers import assert_same_rows, at, collect_rows, run_sql

WINDOW_SCHEMA = "avg_sentiment DOUBLE, max_sentiment DOUBLE, min_sentiment DOUBLE, pos LONG, neutral LONG, neg LONG"


def _expected_windows(source_sql: str, data_dir: str, keys: str = "") -> list[dict]:
    return run_sql(
        f"SELECT * FROM {shared_sql.windows(source_sql, keys)} ORDER BY start", data_dir
    )


@pytest.fixture(scope="module")
def history(data_dir):
    return _expected_windows(shared_sql.HISTORY, data_dir)


@pytest.fixture(scope="module")
def topic(data_dir):
    return _expected_windows(shared_sql.TOPIC, data_dir)


@pytest.fixture(scope="module")
def archive(data_dir):
    return _expected_windows(
        f"(SELECT * FROM {shared_sql.ARCHIVE} WHERE sentiment IS NOT NULL)", data_dir
    )


def _without_predictions(rows: list[dict]) -> list[dict]:
    return [
        {name: value for name, value in row.items() if not name.endswith("_pred")}
        for row in rows
    ]


def _assert_predicted_from(
    rows: list[dict], prediction_col: str, train_windows: list[dict], label_col: str
) -> None:
    assert all(
        (row[prediction_col] is None) == (row["avg_sentiment"] is None) for row in rows
    )
    brute.assert_optimal(
        brute.recover_model_from_predictions(
            *brute.extract_features_and_labels(rows, prediction_col)
        ),
        *brute.extract_features_and_labels(train_windows, label_col),
    )


def test_fitted_models_are_optimal(spark, data_dir, history):
    rows = collect_rows(learning.fit_count_models(spark, data_dir))
    assert [row["sentiment_class"] for row in rows] == list(SENTIMENT_CLASSES)
    for row in rows:
        x, y = brute.extract_features_and_labels(history, row["sentiment_class"])
        brute.assert_optimal(brute.get_model_params(row), x, y)
        assert row["windows"] == len(y)
        assert row["rmse"] == pytest.approx(
            brute.rmse(y, brute.predict(brute.get_model_params(row), x))
        )


def test_live_vs_history_compares_to_baseline_and_predicts_counts(
    spark, data_dir, history
):
    rows = collect_rows(live.live_vs_history(spark, data_dir))
    assert_same_rows(
        _without_predictions(rows), run_sql(live_sql.BASELINE_COMPARISON, data_dir)
    )
    for name in SENTIMENT_CLASSES:
        _assert_predicted_from(rows, f"{name}_tweet_count_pred", history, name)


def test_live_predict_counts_returns_window_metrics_and_predictions(
    spark, data_dir, history
):
    rows = collect_rows(live.live_predict_counts(spark, data_dir))
    expected = run_sql(live_sql.WINDOW_METRICS, data_dir)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    for name in SENTIMENT_CLASSES:
        _assert_predicted_from(rows, f"{name}_tweet_count_pred", history, name)


def test_feed_to_comparison_end_to_end(spark, data_dir):
    windows = run_sql(feed_sql.FEED_WINDOWS, data_dir)
    history_windows = [
        window for window in windows if window["start"] < at("2024-03-15")
    ]
    rows = collect_rows(feed.feed_to_comparison(spark, data_dir))
    actual_windows = [{name: row[name] for name in windows[0]} for row in rows]
    assert_same_rows(
        actual_windows,
        [window for window in windows if window["start"] >= at("2024-03-15")],
    )
    for prefix in (f"{name}_tweet_count" for name in SENTIMENT_CLASSES):
        mean = np.mean([window[f"{prefix}_stream"] for window in history_windows])
        assert all(row[f"{prefix}_batch"] == pytest.approx(mean) for row in rows)
        assert all(
            row[f"{prefix}_diff"] == pytest.approx(row[f"{prefix}_stream"] - mean)
            for row in rows
        )
        _assert_predicted_from(
            rows, f"{prefix}_pred", history_windows, f"{prefix}_stream"
        )


def test_saved_models_predict_archive_counts(spark, data_dir, history):
    windows_by_start = {
        window["start"]: window
        for window in _expected_windows(shared_sql.ARCHIVE, data_dir)
    }
    rows = [
        windows_by_start[row["start"]] | row
        for row in collect_rows(learning.predict_from_saved_models(spark, data_dir))
    ]
    assert len(rows) == 3 * len(windows_by_start)
    for row in rows:
        assert row["actual"] == row[row["sentiment_class"]]
        assert row["residual"] == (
            None if row["predicted"] is None else row["actual"] - row["predicted"]
        )
    for name in SENTIMENT_CLASSES:
        _assert_predicted_from(
            [row for row in rows if row["sentiment_class"] == name],
            "predicted",
            history,
            name,
        )


def test_regularization_path_is_optimal_at_each_strength(spark, data_dir, history):
    rows = collect_rows(learning.count_model_path(spark, data_dir))
    assert len(rows) == 18
    for row in rows:
        (x, y), strength = (
            brute.extract_features_and_labels(history, row["sentiment_class"]),
            row["strength_hundredths"] / 100,
        )
        brute.assert_optimal(brute.get_model_params(row), x, y, strength)
        assert row["objective"] == pytest.approx(
            brute.objective(brute.get_model_params(row), x, y, strength)
        )


def test_evaluation_trains_on_earlier_days_only(spark, data_dir, archive):
    rows = collect_rows(learning.evaluate_count_models(spark, data_dir))
    train_mask = np.array([window["start"] < learning.TEST_FROM for window in archive])
    assert len(rows) == 3
    for row in rows:
        x, y = brute.extract_features_and_labels(archive, row["sentiment_class"])
        brute.assert_optimal(brute.get_model_params(row), x[train_mask], y[train_mask])
        actual = y[~train_mask]
        predicted = brute.predict(brute.get_model_params(row), x[~train_mask])
        assert (row["train_windows"], row["test_windows"]) == (
            train_mask.sum(),
            len(actual),
        )
        assert row["rmse"] == pytest.approx(brute.rmse(actual, predicted))
        assert row["mae"] == pytest.approx(np.abs(actual - predicted).mean())
        assert row["baseline_rmse"] == pytest.approx(
            brute.rmse(actual, y[train_mask].mean())
        )


def test_cross_validation_rmse_pools_out_of_fold_predictions(spark, data_dir, archive):
    rows = collect_rows(learning.tune_count_models(spark, data_dir))
    folds = np.array([window["start"].day % 3 for window in archive])
    assert len(rows) == 18
    for row in rows:
        x, y = brute.extract_features_and_labels(archive, row["sentiment_class"])
        penalty = (row["strength_hundredths"] / 100, row["l1_percent"] / 100)
        predicted = np.zeros(len(y))
        for held_out in (folds == fold for fold in set(folds)):
            predicted[held_out] = brute.predict(
                brute.fit_elastic_net(x[~held_out], y[~held_out], *penalty), x[held_out]
            )
        assert row["cv_rmse"] == pytest.approx(brute.rmse(y, predicted))
    for name in SENTIMENT_CLASSES:
        class_rows = [row for row in rows if row["sentiment_class"] == name]
        assert [row["cv_rmse"] for row in class_rows if row["is_best"]] == [
            min(row["cv_rmse"] for row in class_rows)
        ]


def test_fits_separate_models_per_window_length(spark, data_dir):
    rows = collect_rows(learning.window_length_sweep(spark, data_dir))
    sql = f"""
        SELECT seconds, {shared_sql.bucket("seconds")}, {shared_sql.TOTALS}
        FROM {shared_sql.ARCHIVE}, (SELECT unnest([10, 30, 60, 300, 3600]) AS seconds)
        WHERE ts IS NOT NULL GROUP BY ALL"""
    windows = run_sql(sql, data_dir)
    assert len(rows) == 15
    for row in rows:
        x, y = brute.extract_features_and_labels(
            [w for w in windows if w["seconds"] == row["window_seconds"]],
            row["sentiment_class"],
        )
        assert (
            row["windows"],
            row["mean_count"],
            row["baseline_rmse"],
        ) == pytest.approx((len(y), y.mean(), y.std()))
        assert row["rmse"] == pytest.approx(
            brute.rmse(y, brute.predict(brute.fit_elastic_net(x, y), x))
        )


def test_backtest_retrains_every_day(spark, data_dir, archive):
    rows = collect_rows(learning.backtest_count_models(spark, data_dir))
    days = np.array([window["start"].date() for window in archive])
    assert len(rows) == 3 * (len(set(days)) - 1)
    for row in rows:
        x, y = brute.extract_features_and_labels(archive, row["sentiment_class"])
        train_mask = days < row["test_day"]
        test_mask = days == row["test_day"]
        predicted = brute.predict(
            brute.fit_elastic_net(x[train_mask], y[train_mask]), x[test_mask]
        )
        assert (row["train_windows"], row["test_windows"]) == (
            train_mask.sum(),
            test_mask.sum(),
        )
        assert row["rmse"] == pytest.approx(brute.rmse(y[test_mask], predicted))
        assert row["baseline_rmse"] == pytest.approx(
            brute.rmse(y[test_mask], y[train_mask].mean())
        )


def test_fits_separate_models_per_subject(spark, data_dir):
    posts_sql = shared_sql.with_subjects(
        f"(SELECT * FROM {shared_sql.ARCHIVE} WHERE sentiment IS NOT NULL)", "text"
    )
    windows = _expected_windows(posts_sql, data_dir, "subject,")
    rows = collect_rows(learning.subject_count_models(spark, data_dir))
    assert len(rows) == 3 * len({window["subject"] for window in windows})
    for row in rows:
        x, y = brute.extract_features_and_labels(
            [w for w in windows if w["subject"] == row["subject"]],
            row["sentiment_class"],
        )
        brute.assert_optimal(brute.get_model_params(row), x, y)
        assert (row["windows"], row["mean_count"]) == (len(y), pytest.approx(y.mean()))


def test_poisson_models_minimize_deviance(spark, data_dir, archive):
    rows = collect_rows(learning.nonnegative_count_models(spark, data_dir))
    assert len(rows) == 3
    for row in rows:
        x, y = brute.extract_features_and_labels(archive, row["sentiment_class"])
        assert row["deviance"] == pytest.approx(
            brute.poisson_deviance(brute.get_model_params(row), x, y)
        )
        assert row["deviance"] == pytest.approx(
            brute.poisson_deviance(brute.poisson(x, y), x, y), rel=1e-4
        )


def _make_skewed_window_scores() -> list[tuple[int, float]]:
    scores = np.random.default_rng(0).uniform(-1, 1, 30_600).tolist()
    return [
        (15 * index if index < 600 else 60, score) for index, score in enumerate(scores)
    ]


@pytest.mark.parametrize(
    "posts",
    [[(0, 0.5), (30, -0.5), (31, 0.0)], _make_skewed_window_scores()],
    ids=["three", "crowded"],
)
def test_poisson_models_converge_when_undamped_newton_steps_overshoot(spark, posts):
    posts_df = spark.createDataFrame(posts, "second INT, sentiment DOUBLE")
    windows = materialize(
        window_totals(
            posts_df.selectExpr("timestamp_seconds(second) AS timestamp", "sentiment")
        )
    )
    rows = collect_rows(describe_poisson(windows, fit_poisson(windows)))
    assert len(rows) == 3
    for row in rows:
        x, y = brute.extract_features_and_labels(
            collect_rows(windows), row["sentiment_class"]
        )
        assert row["deviance"] == pytest.approx(
            brute.poisson_deviance(brute.poisson(x, y), x, y), rel=1e-4, abs=1e-5
        )
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_poisson(windows, max_steps=1)


def test_forecast_uses_three_lagged_windows(spark, data_dir, archive):
    step = timedelta(seconds=30)
    windows_by_start = {window["start"]: window for window in archive}
    starts = [start + step for start in windows_by_start]
    train_mask = np.array([start < learning.TEST_FROM for start in starts])
    rows = collect_rows(learning.forecast_next_window(spark, data_dir).orderBy("start"))
    for name in SENTIMENT_CLASSES:
        counts = np.array(
            [
                [
                    windows_by_start.get(start - lag * step, {name: 0})[name]
                    for lag in range(4)
                ]
                for start in starts
            ]
        )
        x, y = counts[:, 1:], counts[:, 0]
        class_rows = [row for row in rows if row["sentiment_class"] == name]
        expected = brute.predict(
            brute.fit_elastic_net(x[train_mask], y[train_mask]), x[~train_mask]
        )
        assert [row["start"] for row in class_rows] == starts[train_mask.sum() :]
        assert [row["actual"] for row in class_rows] == list(y[~train_mask])
        assert [row["forecast"] for row in class_rows] == pytest.approx(list(expected))


def test_prediction_bands_cover_central_95_percent_of_historical_residuals(
    spark, data_dir, history, topic
):
    rows = collect_rows(live.live_prediction_bands(spark, data_dir).orderBy("start"))
    for name in SENTIMENT_CLASSES:
        class_rows = [row for row in rows if row["sentiment_class"] == name]
        assert [(row["start"], row["actual"]) for row in class_rows] == [
            (window["start"], window[name]) for window in topic
        ]
        rows_with_bands = [row for row in class_rows if row["outside"] is not None]
        model = brute.recover_model_from_predictions(
            brute.extract_features_and_labels(topic, name)[0],
            np.array([row["predicted"] for row in rows_with_bands]),
        )
        x, y = brute.extract_features_and_labels(history, name)
        brute.assert_optimal(model, x, y)
        residual_quantiles = np.sort(y - brute.predict(model, x))[
            [-(-len(y) // 40) - 1, -(-39 * len(y) // 40) - 1]
        ]
        for row in rows_with_bands:
            assert [row["band_low"], row["band_high"]] == pytest.approx(
                row["predicted"] + residual_quantiles, abs=1e-7
            )
            assert row["outside"] != (
                row["band_low"] - 1e-9 <= row["actual"] <= row["band_high"] + 1e-9
            )
            assert row["history_windows"] == len(y)


def test_daily_model_and_baseline_rmse_match_reference(spark, data_dir, history, topic):
    rows = collect_rows(live.live_prediction_error(spark, data_dir))
    assert len(rows) == 3 * len(
        {
            window["start"].date()
            for window in topic
            if window["avg_sentiment"] is not None
        }
    )
    for row in rows:
        name = row["sentiment_class"]
        x, y = brute.extract_features_and_labels(
            [window for window in topic if window["start"].date() == row["post_day"]],
            name,
        )
        model = brute.fit_elastic_net(*brute.extract_features_and_labels(history, name))
        assert row["windows"] == len(y)
        assert row["model_rmse"] == pytest.approx(
            brute.rmse(y, brute.predict(model, x)), rel=1e-3
        )
        assert row["baseline_rmse"] == pytest.approx(
            brute.rmse(y, np.mean([window[name] for window in history]))
        )


def test_daily_retraining_is_point_in_time_correct(spark, data_dir, topic):
    rows_by_key = {
        (row["start"], row["sentiment_class"]): row
        for row in collect_rows(live.live_model_refresh(spark, data_dir))
    }
    assert len(rows_by_key) == 3 * len(topic)
    for day in {window["start"].date() for window in topic}:
        train_sql = f"""(SELECT ts, sentiment FROM {shared_sql.HISTORY} WHERE ts < '{day}'
            UNION ALL SELECT ts, sentiment FROM {shared_sql.TOPIC} WHERE ts < '{day}' AND appended_at < '{day}')"""
        train_windows = _expected_windows(train_sql, data_dir)
        for name in SENTIMENT_CLASSES:
            x, y = brute.extract_features_and_labels(train_windows, name)
            model = brute.fit_elastic_net(x, y) if len(y) else None
            for window in (window for window in topic if window["start"].date() == day):
                row = rows_by_key[window["start"], name]
                assert (row["actual"], row["train_windows"]) == (window[name], len(y))
                if model is None or window["avg_sentiment"] is None:
                    assert row["predicted"] is None
                else:
                    assert row["predicted"] == pytest.approx(
                        brute.predict(model, brute.to_matrix([window]))[0]
                    )


DEGENERATE_HISTORIES = {
    "one window": [(0.2, 0.5, -0.3, 4, 0, 1)],
    "a constant label": [
        (0.1 * i, 0.9 - 0.02 * i * i, -0.5 + 0.1 * (i % 3), 7, i, 0) for i in range(6)
    ],
    "constant features": [(0.1, 0.3, -0.2, i, 2 * i, 1) for i in range(6)],
    "one post per window": [
        (s, s, s, int(s > 0.1), int(abs(s) <= 0.1), int(s < -0.1))
        for s in (0.9, 0.4, 0.0, -0.6)
    ],
    "a window without scores": [
        (None, None, None, 0, 0, 0),
        (0.5, 0.9, 0.2, 9, 0, 0),
        (-0.2, 0.0, -0.7, 0, 2, 5),
    ],
}


@pytest.mark.parametrize(
    "rows", DEGENERATE_HISTORIES.values(), ids=DEGENERATE_HISTORIES
)
def test_models_are_optimal_for_degenerate_histories(spark, rows):
    windows = (
        spark.createDataFrame(rows, WINDOW_SCHEMA)
        .coalesce(1)
        .selectExpr("*", "1 AS key")
        .cache()
    )
    linear_rows = collect_rows(
        count_models.describe_linear(windows, count_models.fit_linear(windows))
    )
    for row in linear_rows + collect_rows(studies.fit_models_by_key(windows, "key")):
        x, y = brute.extract_features_and_labels(
            collect_rows(windows), row["sentiment_class"]
        )
        brute.assert_optimal(brute.get_model_params(row), x, y)
        assert not brute.get_model_params(row)[1:][
            (x.std(axis=0) < 1e-12) | (y.std() == 0)
        ].any()
    for row in collect_rows(describe_poisson(windows, fit_poisson(windows))):
        x, y = brute.extract_features_and_labels(
            collect_rows(windows), row["sentiment_class"]
        )
        assert (
            row["deviance"] <= brute.poisson_deviance(brute.poisson(x, y), x, y) + 1e-3
        )


def test_fit_linear_rejects_history_without_scores(spark):
    windows = spark.createDataFrame([(None, None, None, 0, 0, 0)], WINDOW_SCHEMA)
    with pytest.raises(
        count_models.EmptyHistoryError, match="no window with a sentiment"
    ):
        count_models.fit_linear(windows)


def test_save_load_round_trip_preserves_precision(spark, tmp_path):
    for version in (1, 2):
        models = {
            name: count_models.CountModel(version / 3, 1e-300, -0.1, len(name) / 7)
            for name in SENTIMENT_CLASSES
        }
        count_models.save_models(spark, models, str(tmp_path))
        assert count_models.load_models(spark, str(tmp_path)) == models
