"""Helpers for collecting and comparing query results."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. The date defaults to 1 March 2024 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-03-01 {text}"
    ).replace(tzinfo=UTC)


def make_record_line(
    timestamp: datetime, sentiment: float | None, text: str = ""
) -> str:
    """Serialise a well-formed record as a JSON line."""
    return json.dumps(
        {
            "timestamp": str(timestamp.replace(tzinfo=None)),
            "text": text,
            "sentiment": sentiment,
        }
    )


def _arrow_to_dicts(table: pa.Table) -> list[dict]:
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        pa.field(f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return _arrow_to_dicts(df.toArrow())


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column into a list."""
    return [row[column] for row in collect_rows(df.select(column))]


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement in an in-process DuckDB, with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return _arrow_to_dicts(pa.table(connection.sql(statement)))


def _row_sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        round(value, 7) for value in row.values() if isinstance(value, float)
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns, types and values match, ignoring row order. Floats are compared with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
