"""Start streaming queries that write each micro-batch to a sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodtide.session import changed_settings, expected_cores
from moodtide.sources.tables import new_write_token
from moodtide.support.folder import Folder
from moodtide.support.frames import cached
from moodtide.support.settings import pin_settings, get_column_settings

# A sink receives a micro-batch and an idempotency token that stays the same when the batch is retried.
Sink = Callable[[DataFrame, str], None]

ZERO_TRIGGER_INTERVAL = "0 seconds"

_JOB_ID_FILE = "job-id"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"
_CORES_PER_STATE_PARTITION = 4
# On a mounted file system, the default manager spawns several shell commands for each checkpoint file it renames.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint, trigger and state settings for a streaming query.

    ``checkpoint`` is the shared folder for offsets and state. Restarting with the same checkpoint resumes the job,
    unless its window settings have changed. With a trigger ``interval`` such as "5 seconds", the job runs until
    stopped. Without one, it processes the available data and terminates.

    Each state partition writes files on every trigger. ``state_partitions`` caps the partition count, by
    default at a quarter of the cluster's cores. Spark fixes the count on the first run. The cap does not
    apply to sinks.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, stream: DataFrame, sink: Sink) -> StreamingQuery:
        """Start a stateless streaming query."""
        return self._start(stream, sink, "append")

    def start_aggregation(
        self, stream: DataFrame, sink: Sink, output_mode: str
    ) -> StreamingQuery:
        """Start a streaming aggregation with ``output_mode`` set to 'complete', 'update' or 'append'."""
        spark = stream.sparkSession
        original_conf = {
            name: spark.conf.get(name)
            for name in (_SHUFFLE_PARTITIONS, _ADAPTIVE_EXECUTION)
        }

        def process_batch(batch_df: DataFrame, token: str) -> None:
            # State is committed as a side effect of evaluating the batch. It must be fully evaluated exactly once,
            # whether the sink ignores it, reads part of it or reads it several times.
            with cached(batch_df):
                batch_df.write.format("noop").mode("append").save()
                with changed_settings(batch_df.sparkSession, original_conf):
                    sink(batch_df, token)

        max_partitions = (
            self.state_partitions or expected_cores(spark) // _CORES_PER_STATE_PARTITION
        )
        with changed_settings(
            spark,
            {
                _SHUFFLE_PARTITIONS: min(
                    int(original_conf[_SHUFFLE_PARTITIONS]), max_partitions
                )
            },
        ):
            return self._start(stream, process_batch, output_mode)

    def _start(self, stream: DataFrame, sink: Sink, output_mode: str) -> StreamingQuery:
        checkpoint = Folder(stream.sparkSession, self.checkpoint)
        pin_settings(checkpoint, get_column_settings(stream))
        # Store the job ID in the checkpoint so that a resumed job reproduces its tokens and a new job never reuses one.
        checkpoint.write_text(_JOB_ID_FILE, new_write_token())
        job_id = checkpoint.read_text(_JOB_ID_FILE)

        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
        )
        is_mounted = checkpoint.path.startswith("file:")
        with changed_settings(
            stream.sparkSession, _MOUNTED_FOLDER_SETTINGS if is_mounted else {}
        ):
            return writer.foreachBatch(
                lambda batch_df, batch_id: sink(batch_df, f"{job_id}-{batch_id:08d}")
            ).start()


def console_sink(num_rows: int = 20) -> Sink:
    """Return a sink that prints the first ``num_rows`` rows of each micro-batch."""

    def show_batch(batch_df: DataFrame, token: str) -> None:
        print(f"Trigger {token}")
        batch_df.show(num_rows, truncate=False)

    return show_batch
