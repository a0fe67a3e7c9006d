"""Encode and decode the records that collectors write and jobs read, one JSON object per line.

    {"timestamp": "2024-03-01 10:00:07", "text": "cleaned text", "sentiment": -0.4215}

A missing or invalid field is decoded as null without affecting the other fields.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from moodtide.functions.clock import format_time, parse_time
from moodtide.functions.expressions import with_pushdown_barrier
from moodtide.functions.sentiment import finite_or_null

BLANK = "blank"
MALFORMED = "malformed"
NO_TIME = "no_time"

# The timestamp is parsed in a separate step. The text is a variant because a string field would also accept numbers
# and objects.
RECORD_SCHEMA = (
    StructType()
    .add("timestamp", "string")
    .add("text", "variant")
    .add("sentiment", "double")
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
_END_FIELD = "_end"


def encode_record() -> Column:
    """Serialize the ``timestamp``, ``text`` and ``sentiment`` columns as one line of JSON."""
    record = struct(
        format_time("timestamp").alias("timestamp"),
        col("text"),
        finite_or_null(col("sentiment")).alias("sentiment"),
    )
    return to_json(record, {"ignoreNullFields": "false"})


def parse_json_object(df: DataFrame, line: Column, schema: StructType) -> DataFrame:
    """Parse ``line`` into a ``_record`` struct column, which is null unless the line is exactly one JSON object."""
    # The parser ignores content after the first value, such as the remains of a partial write. Wrapping the line in an
    # array forces a full parse, and the random sentinel is the second and last element only after exactly one value.
    sentinel = secrets.token_hex(8)
    wrapped_line = concat(lit("["), line, lit(f',{{"{_END_FIELD}":"{sentinel}"}}]'))
    values = from_json(
        wrapped_line,
        ArrayType(StructType(schema.fields.copy()).add(_END_FIELD, "string")),
        _JSON_OPTIONS,
    )
    parsed_df = df.withColumn("_values", with_pushdown_barrier(values))
    is_single_value = (size("_values") == 2) & (
        get("_values", 1)[_END_FIELD] == sentinel
    )
    return parsed_df.withColumn(
        "_record", when(is_single_value, get("_values", 0))
    ).drop("_values")


def decode_records(df: DataFrame, column: str, with_text: bool = False) -> DataFrame:
    """Parse a string or binary ``column`` of a batch or streaming DataFrame, keeping every row.

    Adds ``timestamp``, its raw string ``timestamp_text``, ``sentiment`` and ``problem``, which is null for a
    record with a valid timestamp and otherwise gives the failure reason. Most jobs do not read ``text``, so it
    is only decoded when ``with_text`` is set.
    """
    line = col(column).cast("string")
    record = col("_record")
    schema = StructType(
        [field for field in RECORD_SCHEMA if with_text or field.name != "text"]
    )
    fields = {
        "timestamp_text": record["timestamp"],
        "sentiment": finite_or_null(record["sentiment"]),
        "problem": when(record.isNotNull(), when(col("timestamp").isNull(), NO_TIME))
        .when(line.rlike(r"\S"), MALFORMED)
        .otherwise(BLANK),
    }
    if with_text:
        fields["text"] = when(
            schema_of_variant(record["text"]) == "STRING", record["text"].cast("string")
        )
    parsed_df = parse_json_object(df, line, schema).withColumn(
        "timestamp", parse_time(record["timestamp"])
    )
    return parsed_df.withColumns(fields).drop("_record")
