"""The live topic, backed by a Kafka broker or by a folder that emulates one.

Both provide ``partition_id``, ``msg_offset``, ``appended_at``, ``message_key`` and ``payload``.
"""

from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum
from functools import reduce
from operator import and_
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from moodtide.operators.records import encode_record
from moodtide.support.files import Options, read_table, stream_files
from moodtide.support.folder import Folder, escape_glob
from moodtide.support.frames import broadcast_if_small

DEFAULT_TOPIC = "tweet"
MESSAGE_SCHEMA = "partition_id BIGINT, msg_offset BIGINT, appended_at TIMESTAMP, message_key BINARY, payload BINARY"

_KAFKA_SCHEME = "kafka://"
# Number of offsets reserved per publish call in each partition of a folder topic.
_OFFSETS_PER_PUBLICATION = 1 << 33
_NEXT_OFFSET_FILE = "_next-offset"
_PARTITION_RANGES = 64


class Start(StrEnum):
    """Starting offsets for a job's first run. A restarted job always resumes from its checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


def to_messages(records: DataFrame, key: str | None = None) -> DataFrame:
    """Serialize each record to a UTF-8 JSON ``payload``, optionally using the ``key`` column as ``message_key``."""
    message_key = col(key).cast("string") if key else lit(None)
    return records.select(
        message_key.cast("binary").alias("message_key"),
        encode_record().cast("binary").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Options = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the messages retained by the broker as a batch."""
        return self.from_broker(
            self.spark.read.load(
                format="kafka", subscribe=self.name, **self._connection()
            )
        )

    def stream(
        self, start: Start = Start.EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        """Stream messages from ``start``. Spark itself saves the starting offsets in the job's checkpoint."""
        options = {
            "subscribe": self.name,
            "startingOffsets": Start(start).value,
            **self._connection(),
        }
        return self.from_broker(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, token: str) -> None:
        """Publish messages at least once. Kafka cannot detect a repeated ``token``; consumers deduplicate by key."""
        records = messages.select(
            col("message_key").alias("key"), col("payload").alias("value")
        )
        records.write.save(format="kafka", topic=self.name, **self._connection())

    @staticmethod
    def from_broker(records: DataFrame) -> DataFrame:
        """Convert rows from Spark's Kafka source to the message schema."""
        return records.select(
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("appended_at"),
            col("key").alias("message_key"),
            col("value").alias("payload"),
        )

    def _connection(self) -> Options:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def _build_offset_pushdown_filter(end_offsets: DataFrame) -> Column:
    """Build a pushdown predicate for skipping the backlog that keeps every message after its partition's end offset.

    It compares against literals, with one clause for each of at most 64 partition ranges, whatever the partition count.
    """
    min_partition, max_partition = end_offsets.agg(
        F.min("partition_id"), F.max("partition_id")
    ).first()
    if min_partition is None:
        return lit(True)
    range_size = (max_partition - min_partition) // _PARTITION_RANGES + 1
    ranges = end_offsets.groupBy(
        floor((col("partition_id") - min_partition) / range_size)
    )
    range_stats = ranges.agg(
        F.min("partition_id"), F.max("partition_id"), count("*"), F.min("end_offset")
    ).collect()
    partition = col("partition_id")
    offset = col("msg_offset")
    clauses = [
        (partition < first_partition)
        | (partition > last_partition)
        | (offset > min_end_offset)
        for _, first_partition, last_partition, partition_count, min_end_offset in range_stats
        if partition_count == last_partition - first_partition + 1
    ]
    return reduce(and_, clauses, lit(True))


class FolderTopic:
    """A topic stored as Parquet files, such as a dump of a Kafka topic. Supports one publisher at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = DEFAULT_TOPIC,
        options: Options | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.name = name
        self.options = options

    def read(self) -> DataFrame:
        """Read all messages published so far as a batch."""
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(escape_glob(self.folder.path))

    def stream(
        self,
        start: Start = Start.EARLIEST,
        checkpoint: str | None = None,
        started_at: datetime | None = None,
    ) -> DataFrame:
        """Stream messages from ``start``. ``LATEST`` is each partition's end offset now, or as of ``started_at``.

        These offsets are saved in ``checkpoint``, so a restart does not skip messages that arrived during downtime.
        """
        messages = stream_files(
            self.spark, self.folder.path, MESSAGE_SCHEMA, options=self.options
        )
        if Start(start) is Start.EARLIEST:
            return messages
        if checkpoint is None:
            raise ValueError(
                "a job that starts at the latest message needs a checkpoint to remember where that was"
            )
        end_offsets = self._backlog_ends(Folder(self.spark, checkpoint), started_at)
        prefiltered_df = messages.filter(
            _build_offset_pushdown_filter(end_offsets)
            & (started_at is None or col("appended_at") >= started_at)
        )
        is_new = col("end_offset").isNull() | (col("msg_offset") > col("end_offset"))
        return (
            prefiltered_df.join(broadcast_if_small(end_offsets), "partition_id", "left")
            .filter(is_new)
            .drop("end_offset")
        )

    def publish(self, messages: DataFrame, token: str) -> None:
        """Append messages exactly once per ``token``. Each Spark task writes to its own topic partition."""

        def write(staging_path: str) -> None:
            offset = (
                monotonically_increasing_id() % _OFFSETS_PER_PUBLICATION
                + self._reserve_offsets()
            )
            position_cols = spark_partition_id().cast("long").alias(
                "partition_id"
            ), offset.alias("msg_offset")
            output_df = messages.select(
                *position_cols,
                current_timestamp().alias("appended_at"),
                "message_key",
                "payload",
            )
            output_df.write.parquet(staging_path)

        self.folder.publish(f"messages-{token}", write)

    def _reserve_offsets(self) -> int:
        """Reserve an offset range and return its start. Offsets are not reused, even after old messages are deleted.

        Messages are scanned only if the next-offset file is missing, as in a dump, or was left empty by a crash.
        """
        if saved_offset := self.folder.has(_NEXT_OFFSET_FILE) and self.folder.read_text(
            _NEXT_OFFSET_FILE
        ):
            start_offset = int(saved_offset)
        elif self.folder.find("[^_]*"):
            start_offset = (
                self.read().agg(zeroifnull(F.max("msg_offset") + 1)).first()[0]
            )
        else:
            start_offset = 0
        self.folder.replace_text(
            _NEXT_OFFSET_FILE, str(start_offset + _OFFSETS_PER_PUBLICATION)
        )
        return start_offset

    def _backlog_ends(
        self, checkpoint: Folder, started_at: datetime | None
    ) -> DataFrame:
        def save_end_offsets(staging_path: str) -> None:
            backlog = (
                self.read()
                if started_at is None
                else self.read().filter(col("appended_at") < started_at)
            )
            backlog.groupBy("partition_id").agg(
                F.max("msg_offset").alias("end_offset")
            ).write.parquet(staging_path)

        checkpoint.publish("backlog", save_end_offsets)
        return read_table(
            self.spark, checkpoint / "backlog", "partition_id BIGINT, end_offset BIGINT"
        )


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession, address: str, options: Options | None = None
) -> Topic:
    """Open the topic at ``address``: either ``kafka://host:port[,...][/name][?option=value&...]`` or a folder path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address, options=options)
    parsed_url = urlsplit(address)
    name = parsed_url.path.strip("/") or DEFAULT_TOPIC
    return KafkaTopic(
        spark,
        parsed_url.netloc,
        name,
        {**dict(parse_qsl(parsed_url.query)), **(options or {})},
    )
