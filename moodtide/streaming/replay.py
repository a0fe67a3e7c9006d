"""Replay stored rows in micro-batches to simulate how a streaming job would have processed them on arrival."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from moodtide.functions.clock import SECONDS_PER_DAY, floor_time
from moodtide.support.files import read_table, stream_files
from moodtide.support.folder import Folder, escape_glob, temporary_folder


class Replay:
    """Feeds stored rows to ``stream`` one batch at a time, using the integer column ``instalment`` as the batch ID.

    The rows are staged once, in parallel and without a shuffle. Each batch is then released by a single rename, so a
    trigger never sees a partial batch.
    """

    def __init__(self, rows: DataFrame, instalment: Column, folder: Folder):
        spark = rows.sparkSession
        rows.withColumn("instalment", instalment).write.partitionBy(
            "instalment"
        ).parquet(folder / "waiting")
        self._folder = folder
        self._no_rows = rows.limit(0)
        self._waiting = sorted(
            (name.partition("=")[2] for name in folder.find("waiting/instalment=*")),
            key=int,
        )
        self.stream = stream_files(
            spark, Folder(spark, folder / "arrived").create().path, rows.schema
        )

    def release(self, batch_id: object) -> None:
        """Release one batch to the stream. An empty batch is written as an empty file so that it still fires a trigger."""
        if str(batch_id) in self._waiting:
            self._folder.move(f"waiting/instalment={batch_id}", f"arrived/{batch_id}")
            self._waiting.remove(str(batch_id))
        else:
            self._no_rows.write.parquet(self._folder / f"arrived/{batch_id}")

    def play(self, query: StreamingQuery) -> None:
        """Feed the remaining batches to a running query in ascending order, one per trigger, then stop the query."""
        try:
            for batch_id in list(self._waiting) or ["nothing"]:
                self.release(batch_id)
                query.processAllAvailable()
        finally:
            query.stop()


@contextmanager
def replay(rows: DataFrame, instalment: Column) -> Iterator[Replay]:
    """Yield a ``Replay`` and delete its staged data on exit."""
    with temporary_folder(rows.sparkSession) as folder:
        yield Replay(rows, instalment, folder)


def replay_in_order(
    messages: DataFrame, batch_seconds: int = SECONDS_PER_DAY
) -> AbstractContextManager[Replay]:
    """Replay a topic in arrival order, batching ``appended_at`` into epoch-aligned intervals of ``batch_seconds``."""
    return replay(messages, unix_seconds(floor_time("appended_at", batch_seconds)))


@contextmanager
def replay_files(
    spark: SparkSession, path: str, schema: str, triggers: int
) -> Iterator[DataFrame]:
    """Stream a Parquet table in about ``triggers`` micro-batches, for jobs that do not depend on row order.

    The table is read in place. If it has fewer files than triggers, it is first repartitioned into a temporary copy.
    """
    df = read_table(spark, path, schema)
    with temporary_folder(spark) as folder:
        if (
            num_files := spark.read.load(escape_glob(path), "binaryFile").count()
        ) < triggers:
            path, num_files = (
                folder / "rows",
                triggers * spark.sparkContext.defaultParallelism,
            )
            df.repartition(num_files).write.parquet(path)
        yield stream_files(
            spark,
            path,
            schema,
            options={"maxFilesPerTrigger": math.ceil(num_files / triggers)},
        )
