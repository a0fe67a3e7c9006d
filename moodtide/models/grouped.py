"""Fit any number of three-feature elastic-net models in a single pass over the data.

``pyspark.ml`` fits one model per call, which is too slow for a model per subject, day, fold or penalty. A linear
model needs only the *moments* (sufficient statistics) of its rows: the count, sums and sums of products. Moments come
from one grouped aggregation and can be added and subtracted, so folds and expanding training sets need no extra
scans. The models are then solved from the moment rows in parallel batches, without another pass.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, arrow_udf, col, count, expr, lit

from moodtide.functions.sentiment import explode_by_class
from moodtide.models.count_models import (
    COEFFICIENTS,
    FEATURES,
    DEFAULT_PENALTY,
    Penalty,
)
from moodtide.models.elastic_net import solve_elastic_nets
from moodtide.operators.windows import Keys


def _moment_name(u: str, v: str) -> str:
    """Return the column name for the sum of products of two variables, where '' denotes the constant 1."""
    return f"sum_{min(u, v)}{max(u, v)}" if u or v else "n"


# Each training example has features a, b and c and label y.
_FEATURES = "abc"
_VARIABLES = "abcy"
_TERMS = ("", *_VARIABLES)
_PRODUCTS = ["".join(pair) for pair in combinations_with_replacement(_VARIABLES, 2)]
_GRAM_COLUMNS = [_moment_name(u, v) for u, v in product(_TERMS, repeat=2)]
_MODEL_FIELDS = ("objective", "intercept", *_FEATURES)

MOMENT_COLUMNS = ("n", *(f"sum_{term}" for term in (*_VARIABLES, *_PRODUCTS)))
MODEL_TYPE = f"STRUCT<{', '.join(f'{name}: DOUBLE' for name in _MODEL_FIELDS)}>"


def build_class_examples(windows: DataFrame, keys: Keys = ()) -> DataFrame:
    """Build three examples per window, one per ``sentiment_class``, with the sentiment statistics as features."""
    features = [col(column).alias(name) for name, column in zip(_FEATURES, FEATURES)]
    return windows.select(
        *keys, *features, explode_by_class(lambda name: {"y": col(name)})
    )


def aggregate_moments(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate moments by ``keys``, excluding examples with null features."""
    sums = [
        expr(f"sum(1D * {' * '.join(term)}) AS sum_{term}")
        for term in (*_VARIABLES, *_PRODUCTS)
    ]
    return (
        examples.filter("a IS NOT NULL")
        .groupBy(*keys)
        .agg(count("*").alias("n"), *sums)
    )


def fit_from_moments(
    moments: DataFrame,
    strength: Column | float = DEFAULT_PENALTY.strength,
    l1_ratio: Column | float = DEFAULT_PENALTY.l1_share,
) -> DataFrame:
    """Add a ``model`` struct with each row's converged ``objective``, ``intercept`` and weights ``a``, ``b``, ``c``."""

    @arrow_udf(MODEL_TYPE)
    def fit(gram: pa.Array, strength: pa.Array, l1_ratio: pa.Array) -> pa.Array:
        matrices = np.asarray(gram.flatten()).reshape(-1, len(_TERMS), len(_TERMS))
        models = solve_elastic_nets(
            matrices, np.asarray(strength), np.asarray(l1_ratio)
        )
        return pa.StructArray.from_arrays(list(models.T), _MODEL_FIELDS)

    return moments.withColumn(
        "model", fit(array(*_GRAM_COLUMNS), lit(strength), lit(l1_ratio))
    )


def fit_from_moments_row(
    moments: Row, penalty: Penalty = DEFAULT_PENALTY
) -> dict[str, float]:
    """Fit a model locally from one collected row of moments, so triggers need not wait for Python worker startup."""
    gram = np.array([moments[name] for name in _GRAM_COLUMNS]).reshape(
        1, len(_TERMS), len(_TERMS)
    )
    model = solve_elastic_nets(
        gram, np.array([penalty.strength]), np.array([penalty.l1_share])
    )[0]
    return dict(zip(_MODEL_FIELDS, model.tolist()))


def prediction() -> Column:
    """Apply each row's ``model`` to its features."""
    return expr("model.intercept + model.a * a + model.b * b + model.c * c")


def coefficient_columns() -> list[Column]:
    """Return the intercept and weights of the ``model`` struct, aliased to the ``CountModel`` field names."""
    return [
        col("model.intercept"),
        *(col("model")[u].alias(name) for u, name in zip(_FEATURES, COEFFICIENTS)),
    ]


def mean_baseline_model() -> Column:
    """Return a baseline model that always predicts the mean label, computed from the row's moments."""
    return expr("struct(sum_y / n AS intercept, 0D AS a, 0D AS b, 0D AS c)")


def sum_squared_errors(model_col: str, moments_col: str) -> Column:
    """Compute the sum of squared errors of the struct ``model_col`` on the held-out moments struct ``moments_col``."""
    weights = {
        "": f"{model_col}.intercept",
        **{u: f"{model_col}.{u}" for u in _FEATURES},
        "y": "-1",
    }
    terms = [
        f"{1 if u == v else 2} * {weights[u]} * {weights[v]} * {moments_col}.{_moment_name(u, v)}"
        for u, v in combinations_with_replacement(weights, 2)
    ]
    return expr(f"greatest({' + '.join(terms)}, 0)")
