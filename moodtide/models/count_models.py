"""Regression models that predict a window's count of each sentiment class from its sentiment statistics.

Models are fitted with ``pyspark.ml`` and stored as plain coefficients. Predictions are column expressions, so they
work on both batch and streaming DataFrames and are null for windows with no sentiment.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, fields

from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, row_number, sqrt, struct

from moodtide.functions.sentiment import SENTIMENT_CLASSES, explode_by_class
from moodtide.operators.distributions import is_varying
from moodtide.operators.windows import DEFAULT_WINDOWING, Windowing
from moodtide.sources.tables import SnapshotTable, new_write_token
from moodtide.support.frames import create_small_df
from moodtide.support.settings import pin_settings, require_settings

FEATURES = ("avg_sentiment", "max_sentiment", "min_sentiment")
COEFFICIENTS = ("coef_avg", "coef_max", "coef_min")

_ROUNDING_TOLERANCE = 1e-9


class EmptyHistoryError(ValueError):
    """Raised when the history contains no usable training data."""


@dataclass(frozen=True)
class Penalty:
    """Elastic-net regularization strength and L1 ratio, applied to standardized features."""

    strength: float = 0.3
    l1_share: float = 0.8


DEFAULT_PENALTY = Penalty()


@dataclass(frozen=True)
class CountModel:
    """A linear model over a window's mean, maximum and minimum sentiment."""

    intercept: float
    coef_avg: float = 0.0
    coef_max: float = 0.0
    coef_min: float = 0.0

    def predict(self) -> Column:
        """Return a column expression for each window's prediction."""
        terms = (
            col(feature) * getattr(self, name)
            for feature, name in zip(FEATURES, COEFFICIENTS)
        )
        return sum(terms, lit(self.intercept))

    def columns(self) -> dict[str, Column]:
        """Return the intercept and coefficients as literal columns."""
        return {name: lit(value) for name, value in asdict(self).items()}


CountModels = dict[str, CountModel]


def drop_missing_features(windows: DataFrame) -> DataFrame:
    """Drop windows with no sentiment, since their features are null."""
    return windows.filter(col("avg_sentiment").isNotNull())


class _TrainingSet:
    """Windows prepared for an estimator. Constant columns are detected first because the solvers cannot scale them."""

    def __init__(self, windows: DataFrame):
        valid_windows = drop_missing_features(windows)
        profile = valid_windows.agg(
            F.count("*").alias("windows"),
            struct(*(avg(name).alias(name) for name in SENTIMENT_CLASSES)).alias(
                "means"
            ),
            struct(
                *(
                    is_varying(name).alias(name)
                    for name in (*FEATURES, *SENTIMENT_CLASSES)
                )
            ).alias("varies"),
        ).first()
        self.windows, self.means, self._varies = profile
        self._features = [name for name in FEATURES if self._varies[name]]
        self._rows = VectorAssembler(
            inputCols=self._features, outputCol="features"
        ).transform(valid_windows)

    def is_learnable(self, label: str) -> bool:
        return bool(self._features) and self._varies[label]

    def fit(self, estimator: LinearRegression) -> CountModel:
        model = estimator.fit(self._rows)
        weights = dict(zip(self._features, model.coefficients.toArray().tolist()))
        return CountModel(
            model.intercept, *(weights.get(name, 0.0) for name in FEATURES)
        )

    def fit_each(self, fit_fn: Callable[[str], CountModel]) -> CountModels:
        """Fit all classes concurrently, since each fit is a series of small jobs that underutilizes the cluster."""
        with ThreadPoolExecutor(len(SENTIMENT_CLASSES)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self._rows.sparkSession)(fit_fn), label
                )
                for label in SENTIMENT_CLASSES
            ]
            return {
                label: future.result()
                for label, future in zip(SENTIMENT_CLASSES, futures)
            }


def fit_linear(
    windows: DataFrame, penalty: Penalty = DEFAULT_PENALTY, max_iterations: int = 100
) -> CountModels:
    """Fit one elastic-net model per class. ``windows`` is scanned several times, so materialize or cache it first."""
    training_set = _TrainingSet(windows)
    if not training_set.windows:
        raise EmptyHistoryError(
            "cannot fit the count models: the history has no window with a sentiment"
        )

    def fit_class(label: str) -> CountModel:
        if not training_set.is_learnable(label):
            return CountModel(training_set.means[label])
        return training_set.fit(
            LinearRegression(
                labelCol=label,
                regParam=penalty.strength,
                elasticNetParam=penalty.l1_share,
                maxIter=max_iterations,
            )
        )

    return training_set.fit_each(fit_class)


def describe_models(
    windows: DataFrame, models: CountModels, loss_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return one row per model with its coefficients and the aggregate ``loss_fn(count, prediction)``."""
    placeholder = CountModel(0.0)
    losses = struct(
        *(
            loss_fn(col(name), models.get(name, placeholder).predict()).alias(name)
            for name in SENTIMENT_CLASSES
        )
    )
    metrics = drop_missing_features(windows).agg(
        F.count("*").alias("windows"), losses.alias("loss")
    )
    by_class = explode_by_class(
        lambda name: {
            "windows": col("windows"),
            **models.get(name, placeholder).columns(),
            "loss": col("loss")[name],
        }
    )
    return metrics.select(by_class).filter(col("sentiment_class").isin(list(models)))


def describe_linear(windows: DataFrame, models: CountModels) -> DataFrame:
    """Return each linear model's coefficients and RMSE on ``windows``."""
    summary = describe_models(
        windows, models, lambda count, predicted: sqrt(avg((count - predicted) ** 2))
    )
    return summary.withColumnRenamed("loss", "rmse")


def compute_residuals(windows: DataFrame, models: CountModels) -> DataFrame:
    """Return the actual count, predicted count and residual for each window and class."""
    by_class = explode_by_class(
        lambda name: {"actual": col(name), "predicted": models[name].predict()}
    )
    return windows.select("start", by_class).withColumn(
        "residual", col("actual") - col("predicted")
    )


@dataclass(frozen=True)
class PredictionBands:
    """Count models with each class's central 95% residual interval over the training ``windows``."""

    models: CountModels
    windows: int
    ranges: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, history_windows: DataFrame) -> "PredictionBands":
        """Fit the models and rank their residuals (one per window and class) to find the interval bounds."""
        models = fit_linear(history_windows)
        by_class = Window.partitionBy("sentiment_class")
        ranked = compute_residuals(
            drop_missing_features(history_windows), models
        ).withColumns(
            {
                "place": row_number().over(by_class.orderBy("residual")),
                "n": F.count("*").over(by_class),
            }
        )
        central_residuals = ranked.filter(
            "place BETWEEN (n + 39) DIV 40 AND (39 * n + 39) DIV 40"
        )
        bounds = (
            central_residuals.groupBy("sentiment_class", "n")
            .agg(F.min("residual"), F.max("residual"))
            .collect()
        )
        return cls(
            models, bounds[0].n, {name: (low, high) for name, _, low, high in bounds}
        )

    def around(self, windows: DataFrame) -> DataFrame:
        """Return the actual count, predicted count, prediction band and out-of-band flag for each window and class."""

        def build_band_columns(name: str) -> dict[str, Column]:
            predicted = self.models[name].predict()
            low, high = (predicted + residual for residual in self.ranges[name])
            return {
                "history_windows": lit(self.windows).cast("long"),
                "actual": col(name),
                "predicted": predicted,
                "band_low": low,
                "band_high": high,
                "outside": ~col(name).between(
                    low - _ROUNDING_TOLERANCE, high + _ROUNDING_TOLERANCE
                ),
            }

        return windows.select("start", explode_by_class(build_band_columns))


def save_models(
    spark: SparkSession,
    models: CountModels,
    path: str,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> None:
    """Save the models as the latest snapshot at ``path``, recording the ``windowing`` they were trained with."""
    rows = (
        {"sentiment_class": name, **asdict(model)} for name, model in models.items()
    )
    schema = ", ".join(
        [
            "sentiment_class STRING",
            *(f"{field.name} DOUBLE" for field in fields(CountModel)),
        ]
    )
    table = SnapshotTable(spark, path)
    pin_settings(table.folder, windowing.settings())
    table.replace(create_small_df(spark, rows, schema), new_write_token())


def load_models(
    spark: SparkSession, path: str, windowing: Windowing = DEFAULT_WINDOWING
) -> CountModels:
    """Load the latest models from ``path``, validating that they were trained with ``windowing``."""
    table = SnapshotTable(spark, path)
    require_settings(table.folder, windowing.settings())
    return {
        name: CountModel(*values)
        for name, *values in table.read().take(len(SENTIMENT_CLASSES))
    }
