"""Ingest the feed's raw JSON lines into a typed table of statuses, quarantining all other lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from moodtide.sources.tables import AppendTable
from moodtide.streaming.runner import RunConfig
from moodtide.support.frames import cached

STORED = "stored"


def ingest_feed(
    lines: DataFrame,
    status_table: AppendTable,
    quarantine_table: AppendTable,
    run_config: RunConfig,
    report_counts: Callable[[dict[str, int]], None] = print,
) -> StreamingQuery:
    """Store each of the decoded ``lines`` once, either as a status or in quarantine with its raw text and problem.

    The collectors can read the ``status_table`` folder as their feed. ``report_counts`` receives each micro-batch's
    line counts by outcome.
    """

    def route_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df):
            status_table.append(
                batch_df.filter(isnull("problem")).drop("raw_line", "problem"), token
            )
            quarantine_table.append(batch_df.filter(isnotnull("problem")), token)
            report_counts(
                dict(
                    sorted(
                        batch_df.groupBy(coalesce("problem", lit(STORED)))
                        .count()
                        .collect()
                    )
                )
            )

    return run_config.start(
        lines.withColumn("raw_line", when(isnotnull("problem"), col("raw_line"))),
        route_batch,
    )
