"""Query registry for the CLI. Every public function defined in a query module is registered under its name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from moodtide.plans import archive, feed, history, learning, live

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (feed, history, live, archive, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def run_query(
    spark: SparkSession, name: str, data_dir: str, params: Mapping[str, str]
) -> DataFrame:
    """Run the named query, parsing the string values in ``params`` according to its type annotations."""
    query = QUERIES[name]
    param_types = dict(list(inspect.get_annotations(query).items())[2:-1])
    if unknown_params := params.keys() - param_types.keys():
        raise ValueError(
            f"{name} has no parameter {min(unknown_params)}; it has {', '.join(param_types) or 'none'}"
        )
    parsers = {datetime: _utc_time, int: int}
    return query(
        spark,
        data_dir,
        **{
            key: parsers.get(param_types[key], str)(text)
            for key, text in params.items()
        },
    )
