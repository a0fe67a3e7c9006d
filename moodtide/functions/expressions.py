"""Helpers that avoid evaluating an expensive expression, or sending it to Spark, more than once."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit, transform


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse the result of ``expr`` instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do that with the output of a generator.
    """
    return explode(array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)`` as a single expression that evaluates ``expr`` once, even if it is referenced in a loop."""
    return transform(array(expr), lambda x: func(x))[0]


def constant(value: object, data_type: str) -> Column:
    """Build a nested literal of any size, sent to Spark as one JSON string and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(value, default=str)), data_type)
