"""Spark session setup and configuration. The library works in any session and leaves its settings unchanged."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MIN_EXPECTED_CORES = 8


def build_session(
    app_name: str = "moodtide", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the CLI's session, which uses UTC. Master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def expected_cores(spark: SparkSession) -> int:
    """Estimate the cluster's task slots, with a lower bound because dynamic allocation may have no executors yet."""
    return max(spark.sparkContext.defaultParallelism, _MIN_EXPECTED_CORES)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings. A stream or cache created in the block keeps a copy of the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
