"""Streaming readers for the raw status feed, which an external social network client delivers as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from moodtide.operators.statuses import PROBLEMS, STATUS_SCHEMA, decode_statuses
from moodtide.support.files import Options, stream_files

UNUSABLE_LINES = "unusable_lines"


def stream_feed_lines(
    spark: SparkSession,
    path: str,
    time_format: str | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Stream decoded lines from a folder of JSON-lines files.

    Each micro-batch's progress reports line counts by problem in the ``unusable_lines`` observed metrics.
    """
    lines = stream_files(
        spark, path, "raw_line STRING", "text", {"lineSep": "\n", **(options or {})}
    )
    problem_counts = (
        count_if(col("problem") == problem).alias(problem) for problem in PROBLEMS
    )
    return decode_statuses(lines, time_format).observe(UNUSABLE_LINES, *problem_counts)


def stream_feed(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    options: Options | None = None,
    time_format: str | None = None,
) -> DataFrame:
    """Stream statuses from a folder of Parquet or JSON-lines files. Timestamps without a time zone are read as UTC."""
    if file_format != "json":
        return stream_files(spark, path, STATUS_SCHEMA, file_format, options)
    lines = stream_feed_lines(spark, path, time_format, options)
    return lines.filter(isnotnull("status_id")).drop("raw_line", "problem")
