"""DataFrame helpers for caching, materialization, partitioning and broadcast joins."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, inline

from moodtide.functions.expressions import constant
from moodtide.session import changed_settings
from moodtide.support.files import read_table
from moodtide.support.folder import create_scratch_folder, shared_root

BROADCAST_ROWS = 200_000

# Lets adaptive query execution coalesce small shuffle partitions in cached plans, as it does in uncached ones.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate to shared storage so that it is computed once and survives executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but for large results, which benefit from Parquet compression and column pruning."""
    path = create_scratch_folder(rows.sparkSession) / "rows"
    rows.write.parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, unless it is already cached. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with changed_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def cluster_by(rows: DataFrame, column: str) -> DataFrame:
    """Repartition aggregates by ``column`` so that writes produce few files regardless of cluster size."""
    aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return rows.hint("rebalance", column) if aqe_enabled else rows.repartition(column)


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``limit`` rows; leave larger ones to a shuffle join."""
    return broadcast(rows) if rows.count() <= limit else rows


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``, otherwise return None. Fetches at most ``limit + 1`` rows."""
    collected = rows.take(limit + 1)
    return collected if len(collected) <= limit else None


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from a few local rows without starting the Python workers that ``createDataFrame`` needs."""
    return spark.range(1, numPartitions=1).select(
        inline(constant(list(rows), f"ARRAY<STRUCT<{schema}>>"))
    )
