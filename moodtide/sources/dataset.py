"""A dataset: a folder of input tables, each stored as a file or subfolder named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators.statuses import STATUS_SCHEMA
from moodtide.sources.archive import read_archive
from moodtide.sources.feed import stream_feed
from moodtide.sources.history import LINE_SCHEMA, HistoryTable
from moodtide.sources.topic import FolderTopic
from moodtide.sources.words import read_lexicon, read_modifiers, read_phrases
from moodtide.support.files import read_table

# Session config key for the feed's partition count. Set it when the feed has too few row groups to use all cores.
FEED_TASKS = "moodtide.feedTasks"


@dataclass(frozen=True)
class Dataset:
    """The input tables of the named queries."""

    spark: SparkSession
    path: str

    def statuses(self) -> DataFrame:
        """Read the raw feed as a batch."""
        return self._dealt_out(self._read("statuses", STATUS_SCHEMA))

    def feed(self) -> DataFrame:
        """Read the raw feed as a stream."""
        return self._dealt_out(stream_feed(self.spark, self.table_path("statuses")))

    def history(self) -> HistoryTable:
        """Return the table of lines from the collectors' JSON-lines files."""
        return HistoryTable(self._read("history_lines", LINE_SCHEMA))

    def topic(self) -> FolderTopic:
        """Return the live topic."""
        return FolderTopic(self.spark, self.table_path("topic_messages"))

    def messages(self) -> DataFrame:
        """Read the topic's messages as a batch."""
        return self.topic().read()

    def message_stream(self) -> DataFrame:
        """Read the topic's messages as a stream, from the earliest offset."""
        return self.topic().stream()

    def archive(self) -> DataFrame:
        """Read the archived posts as records."""
        return read_archive(self.spark, self.table_path("scored_posts"))

    def lexicon(self) -> DataFrame:
        """Read the lexicon of token valences."""
        return read_lexicon(self.spark, self.table_path("lexicon"))

    def modifiers(self) -> DataFrame:
        """Read the negators, boosters and dampeners."""
        return read_modifiers(self.spark, self.table_path("modifier_words"))

    def phrases(self) -> DataFrame:
        """Read the tracked phrases and their subjects."""
        return read_phrases(self.spark, self.table_path("track_phrases"))

    def table_path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.path}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_table(self.spark, self.table_path(name), schema)

    def _dealt_out(self, statuses: DataFrame) -> DataFrame:
        num_partitions = self.spark.conf.get(FEED_TASKS, None)
        return statuses.repartition(int(num_partitions)) if num_partitions else statuses
