"""Count model experiments across penalties, window lengths, folds, days and subjects. Each scans its input once."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    dayofmonth,
    explode,
    expr,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from moodtide.functions.clock import floor_time, shift, utc_date
from moodtide.functions.sentiment import explode_by_class
from moodtide.models.count_models import drop_missing_features
from moodtide.models.grouped import (
    MOMENT_COLUMNS,
    build_class_examples,
    coefficient_columns,
    mean_baseline_model,
    aggregate_moments,
    prediction,
    fit_from_moments,
    sum_squared_errors,
)
from moodtide.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    merge_totals,
    window_totals,
)
from moodtide.support.frames import materialize


def _rmse(model_col: str, moments_col: str) -> Column:
    return sqrt(sum_squared_errors(model_col, moments_col) / col(f"{moments_col}.n"))


def compute_regularization_path(
    windows: DataFrame, strength_hundredths: Sequence[int] = (1, 3, 10, 30, 100, 300)
) -> DataFrame:
    """Return the converged model and its objective value for each class and regularization strength."""
    moments = aggregate_moments(build_class_examples(windows), ["sentiment_class"])
    param_grid = moments.withColumn(
        "strength_hundredths", explode(lit(list(strength_hundredths)))
    )
    return fit_from_moments(param_grid, col("strength_hundredths") / 100).select(
        "sentiment_class",
        "strength_hundredths",
        col("n").alias("windows"),
        "model.objective",
        *coefficient_columns(),
    )


def fit_models_by_key(windows: DataFrame, key: str) -> DataFrame:
    """Fit a model and compute the mean count for each class and value of ``key``."""
    return fit_from_moments(
        aggregate_moments(
            build_class_examples(windows, [key]), [key, "sentiment_class"]
        )
    ).select(
        key,
        "sentiment_class",
        col("n").alias("windows"),
        expr("sum_y / n AS mean_count"),
        *coefficient_columns(),
    )


def sweep_window_lengths(
    records: DataFrame, lengths: Sequence[int] = (10, 30, 60, 300, 3600)
) -> DataFrame:
    """Compare the model's training RMSE with the mean baseline for each window length (in seconds) and class.

    Records are scanned once and pre-aggregated at the greatest common divisor of the lengths, then rolled up.
    """
    window_seconds = col("window_seconds")
    base_windows = window_totals(records, Windowing(math.gcd(*lengths)))
    replicated = base_windows.withColumn("window_seconds", explode(lit(list(lengths))))
    windows = merge_totals(
        replicated, [window_seconds, floor_time("start", window_seconds)]
    )
    moments = aggregate_moments(
        build_class_examples(windows, [window_seconds]),
        ["window_seconds", "sentiment_class"],
    )
    return fit_from_moments(
        moments.withColumns(
            {"seen": struct(*MOMENT_COLUMNS), "mean": mean_baseline_model()}
        )
    ).select(
        window_seconds,
        "sentiment_class",
        col("n").alias("windows"),
        col("mean.intercept").alias("mean_count"),
        _rmse("model", "seen").alias("rmse"),
        _rmse("mean", "seen").alias("baseline_rmse"),
    )


def _fit_on_time_split(examples: DataFrame, split_time: datetime) -> DataFrame:
    """Fit per-class models before ``split_time`` and left-join them, with their moments, to the remaining examples."""
    examples = materialize(examples)
    class_models = fit_from_moments(
        aggregate_moments(
            examples.filter(col("start") < split_time), ["sentiment_class"]
        )
    )
    return examples.filter(col("start") >= split_time).join(
        broadcast(class_models), "sentiment_class", "left"
    )


def evaluate_holdout(windows: DataFrame, split_time: datetime) -> DataFrame:
    """Train on windows before ``split_time`` and evaluate on the rest, with the mean training count as the baseline."""
    test_examples = _fit_on_time_split(
        build_class_examples(drop_missing_features(windows), ["start"]), split_time
    ).filter("n IS NOT NULL")
    error = col("y") - prediction()
    metrics = test_examples.groupBy(
        "sentiment_class", col("n").alias("train_windows"), "model"
    ).agg(
        count("*").alias("test_windows"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        expr("sqrt(avg(pow(y - sum_y / n, 2)))").alias("baseline_rmse"),
    )
    return metrics.select(
        "sentiment_class",
        "train_windows",
        "test_windows",
        *coefficient_columns(),
        "rmse",
        "mae",
        "baseline_rmse",
    )


def cross_validate(
    windows: DataFrame,
    strength_hundredths: Sequence[int] = (3, 30, 300),
    l1_percents: Sequence[int] = (20, 80),
    num_folds: int = 3,
) -> DataFrame:
    """Compute the cross-validated RMSE of each regularization setting and flag the best one per class.

    Folds consist of whole days, because adjacent windows are correlated and would leak into each other's training set.
    """
    fold = (dayofmonth(utc_date("start")) % num_folds).alias("fold")
    class_window = Window.partitionBy("sentiment_class")
    train_moments = (
        aggregate_moments(
            build_class_examples(windows, [fold]), ["sentiment_class", "fold"]
        )
        .withColumn("held_out", struct(*MOMENT_COLUMNS))
        .withColumns(
            {
                name: F.sum(name).over(class_window) - col(name)
                for name in MOMENT_COLUMNS
            }
        )
        .filter("n > 0")
        .withColumn("strength_hundredths", explode(lit(list(strength_hundredths))))
        .withColumn("l1_percent", explode(lit(list(l1_percents))))
    )
    param_cols = ["strength_hundredths", "l1_percent"]
    metrics = (
        fit_from_moments(
            train_moments, col("strength_hundredths") / 100, col("l1_percent") / 100
        )
        .groupBy("sentiment_class", *param_cols)
        .agg(
            sqrt(
                F.sum(sum_squared_errors("model", "held_out")) / F.sum("held_out.n")
            ).alias("cv_rmse")
        )
    )
    return metrics.withColumn(
        "is_best", row_number().over(class_window.orderBy("cv_rmse", *param_cols)) == 1
    )


def backtest(windows: DataFrame) -> DataFrame:
    """Compute each day's RMSE for the models and the mean baseline, both trained on all earlier days."""
    prior_days_window = (
        Window.partitionBy("sentiment_class")
        .orderBy("test_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    train_moments = (
        aggregate_moments(
            build_class_examples(windows, [utc_date("start").alias("test_day")]),
            ["sentiment_class", "test_day"],
        )
        .withColumn("held_out", struct(*MOMENT_COLUMNS))
        .withColumns(
            {name: F.sum(name).over(prior_days_window) for name in MOMENT_COLUMNS}
        )
        .filter("n > 0")
        .withColumn("mean", mean_baseline_model())
    )
    return fit_from_moments(train_moments).select(
        "test_day",
        "sentiment_class",
        col("n").alias("train_windows"),
        col("held_out.n").alias("test_windows"),
        _rmse("model", "held_out").alias("rmse"),
        _rmse("mean", "held_out").alias("baseline_rmse"),
    )


def forecast(
    windows: DataFrame, split_time: datetime, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Forecast each class count from its three previous windows, for windows starting at or after ``split_time``.

    Only windows that directly follow a non-empty one are included. Each window's counts are replicated to that
    window and the next three, so lag features come from a group-by and the series is never sorted.
    """
    lags = {"y": 0, "a": 1, "b": 2, "c": 3}
    lag = col("lag")
    class_counts = drop_missing_features(windows).select(
        "start", explode_by_class(lambda name: {"posts": col(name)})
    )
    examples = (
        class_counts.withColumn("lag", explode(lit(list(lags.values()))))
        .groupBy(
            shift("start", lag * windowing.seconds).alias("start"), "sentiment_class"
        )
        .agg(
            *(
                F.sum(when(lag == offset, col("posts")).otherwise(0)).alias(name)
                for name, offset in lags.items()
            ),
            bool_or(lag == 1).alias("follows_directly"),
        )
        .filter("follows_directly")
    )
    return _fit_on_time_split(examples, split_time).select(
        "start",
        "sentiment_class",
        col("y").alias("actual"),
        prediction().alias("forecast"),
    )
