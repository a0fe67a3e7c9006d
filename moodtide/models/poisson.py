"""Poisson count models. Each model outputs the log of the expected count, so predicted counts are never negative.

Models are initialized at the mean count and fitted by Newton's method, halving each step until the deviance decreases.
Without step halving, one high-volume window, or a class confined to one kind of window, makes the coefficients diverge.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, col, exp, lit, log, try_element_at, when

from moodtide.functions.expressions import constant
from moodtide.functions.sentiment import SENTIMENT_CLASSES, explode_by_class
from moodtide.models.count_models import (
    FEATURES,
    CountModel,
    CountModels,
    describe_models,
    drop_missing_features,
)

# A fit has converged when the next step's expected decrease in mean deviance falls below this value.
_TOLERANCE = 1e-7
_NUM_TERMS = 1 + len(FEATURES)


def _deviance(count: Column, log_mean: Column) -> Column:
    log_ratio_term = when(count > 0, count * (log(count) - log_mean)).otherwise(0.0)
    return avg(2 * (log_ratio_term - count + exp(log_mean)))


@dataclass
class _SolverState:
    """The best coefficients so far, their deviance, the next step, and its expected deviance decrease (``promise``)."""

    best: np.ndarray
    step: np.ndarray | float = 0.0
    deviance: float = math.inf
    promise: float = math.inf

    def advance(self, metrics: Row) -> None:
        """Accept or halve the step, given the deviance, gradient and Hessian at ``best + step``."""
        if not metrics.deviance < self.deviance:
            self.step, self.promise = self.step / 2, self.promise / 2
            return
        self.best, self.deviance = self.best + self.step, metrics.deviance
        hessian = np.zeros((_NUM_TERMS, _NUM_TERMS))
        hessian[np.triu_indices(_NUM_TERMS)] = hessian.T[
            np.triu_indices(_NUM_TERMS)
        ] = metrics.curvature
        self.step = np.linalg.lstsq(hessian, metrics.slope, rcond=1e-13)[0]
        self.promise = self.step @ metrics.slope


def _evaluate_trials(
    examples: DataFrame, trial_weights: dict[str, list[float]]
) -> list[Row]:
    """Compute the deviance, gradient and Hessian for all unconverged classes in a single aggregation."""
    terms = [lit(1.0), *map(col, FEATURES)]
    weights = try_element_at(
        constant(trial_weights, "MAP<STRING, ARRAY<DOUBLE>>"), "sentiment_class"
    )
    log_mean = sum(weights[i] * term for i, term in enumerate(terms))
    predictions = examples.filter(
        col("sentiment_class").isin(list(trial_weights))
    ).withColumn("log_mean", log_mean)
    count, mean = col("count"), exp("log_mean")
    aggregates = (
        _deviance(count, col("log_mean")).alias("deviance"),
        array(*(avg((count - mean) * term) for term in terms)).alias("slope"),
        array(
            *(avg(mean * a * b) for a, b in combinations_with_replacement(terms, 2))
        ).alias("curvature"),
    )
    return predictions.groupBy("sentiment_class").agg(*aggregates).collect()


def fit_poisson(windows: DataFrame, max_steps: int = 200) -> CountModels:
    """Fit a model for each observed class. ``windows`` is scanned once per iteration, so materialize it first."""
    valid_windows = drop_missing_features(windows)
    means = valid_windows.agg(*map(avg, SENTIMENT_CLASSES)).first()
    states = {
        name: _SolverState(math.log(mean) * np.eye(_NUM_TERMS)[0])
        for name, mean in zip(SENTIMENT_CLASSES, means)
        if mean
    }
    examples = valid_windows.select(
        *FEATURES, explode_by_class(lambda name: {"count": col(name)})
    )
    for _ in range(max_steps + 1):
        unconverged = {
            name: state for name, state in states.items() if state.promise > _TOLERANCE
        }
        if not unconverged:
            return {
                name: CountModel(*state.best.tolist()) for name, state in states.items()
            }
        for metrics in _evaluate_trials(
            examples,
            {name: (s.best + s.step).tolist() for name, s in unconverged.items()},
        ):
            states[metrics.sentiment_class].advance(metrics)
    raise ArithmeticError(
        f"the Poisson models of {', '.join(unconverged)} did not converge in {max_steps} steps"
    )


def describe_poisson(windows: DataFrame, models: CountModels) -> DataFrame:
    """Return each Poisson model's coefficients and mean deviance on ``windows``."""
    return describe_models(windows, models, _deviance).withColumnRenamed(
        "loss", "deviance"
    )
