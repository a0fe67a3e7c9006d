"""Parse raw feed lines: one JSON object per status, interleaved with feed notices and malformed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnull,
    regexp_extract,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from moodtide.operators.records import MALFORMED, NO_TIME, parse_json_object

STATUS_SCHEMA = (
    "status_id BIGINT, created_at TIMESTAMP, user_id BIGINT, text STRING, retweeted BOOLEAN, "
    "extended_tweet STRUCT<full_text: STRING>, lang STRING"
)
# Example: 'Wed Mar 06 20:19:24 +0000 2024'.
FEED_TIME_FORMAT = "EEE MMM dd HH:mm:ss Z yyyy"

NOTICE = "notice"
PROBLEMS = (MALFORMED, NOTICE, NO_TIME)


def _parse_timestamp(text: Column, time_format: str | None) -> Column:
    """Parse a timestamp with a Spark pattern (ISO 8601 if None). Assume UTC without a zone; return null if invalid."""
    options = {"timeZone": "UTC"}
    if time_format and time_format.startswith("E"):
        # Strip the day of week, which Spark can format but cannot parse.
        text = regexp_extract(text, r"(?s)^\p{L}+,? (.*)", 1)
        time_format = time_format.partition(" ")[2]
    if time_format:
        options |= {
            "timestampFormat": time_format,
            "enableDateTimeParsingFallback": "false",
        }
    # Unlike to_timestamp, from_json can override the session time zone.
    return from_json(to_json(struct(text.alias("time"))), "time TIMESTAMP", options)[
        "time"
    ]


def decode_statuses(lines: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse each non-empty ``raw_line`` into status columns, setting ``problem`` if it lacks an ID or a timestamp.

    A line is malformed unless it is a single JSON object, and a notice if it has no ``status_id``. Missing or mistyped
    fields are null. Without a ``time_format``, both the feed's timestamp format and ISO 8601 are accepted.
    """
    schema = StructType.fromDDL(STATUS_SCHEMA.replace("TIMESTAMP", "STRING"))
    parsed = parse_json_object(
        lines.filter(col("raw_line") != ""), col("raw_line"), schema
    )
    fields = {name: col("_record")[name] for name in schema.names}
    formats = [time_format] if time_format else [FEED_TIME_FORMAT, None]
    fields["created_at"] = coalesce(
        *(_parse_timestamp(fields["created_at"], fmt) for fmt in formats)
    )
    problem = when(isnull("_record"), MALFORMED).when(isnull("status_id"), NOTICE)
    validated = parsed.withColumns(fields).withColumn(
        "problem", problem.when(isnull("created_at"), NO_TIME)
    )
    return validated.drop("_record")
