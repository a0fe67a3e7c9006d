"""The archive: a typed Parquet table of older posts with their original sentiment scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtide.functions.sentiment import finite_or_null
from moodtide.support.files import read_table

ARCHIVE_SCHEMA = "record_id BIGINT, created_at TIMESTAMP, text STRING, sentiment DOUBLE"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived posts as records: ``record_id``, ``timestamp``, ``text`` and a finite or null ``sentiment``."""
    return read_table(spark, path, ARCHIVE_SCHEMA).select(
        "record_id",
        col("created_at").alias("timestamp"),
        "text",
        finite_or_null(col("sentiment")).alias("sentiment"),
    )
