"""The history: collector output, stored as a folder of JSON-lines files or as a table of lines."""

from abc import ABC, abstractmethod
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    max_by,
    monotonically_increasing_id,
    octet_length,
    substr,
    substring_index,
    when,
)

from moodtide.operators.records import BLANK, MALFORMED, decode_records, encode_record
from moodtide.support.folder import Folder, escape_glob
from moodtide.support.frames import broadcast_if_small, materialize

LINE_SCHEMA = "file_name STRING, line_no BIGINT, raw_line STRING"

# Extensions of the compression formats that Spark reads. Compressed files are written in full, not appended to.
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst|zstd)\z"


class ReadResult(NamedTuple):
    """The ``lines`` read, with their ``line_no``, and per-file end positions: ``file_name``, ``length``, ``last_line``.

    ``last_line`` is the number of the last complete line. A line after it may be only partially written.
    """

    lines: DataFrame
    ends: DataFrame


class History(ABC):
    """Lines in the record format, grouped into append-only files."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return the ``file_name`` and ``raw_line`` of every line."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return each file's ``file_name`` and a ``length`` that increases as the file grows."""

    @abstractmethod
    def read(self, file_names: list[str]) -> ReadResult:
        """Read only the given files."""

    def records(self, with_text: bool = False) -> DataFrame:
        """Return every line with its decoded fields."""
        return decode_records(self.lines(), "raw_line", with_text)


class HistoryTable(History):
    """A history stored as one row per line."""

    def __init__(self, lines: DataFrame):
        self._lines = lines

    def lines(self) -> DataFrame:
        return self._lines.select("file_name", "raw_line")

    def files(self) -> DataFrame:
        return self._lines.groupBy("file_name").agg(F.max("line_no").alias("length"))

    def read(self, file_names: list[str]) -> ReadResult:
        selected_lines = self._lines.filter(col("file_name").isin(file_names))
        return ReadResult(
            selected_lines,
            HistoryTable(selected_lines).files().withColumn("last_line", col("length")),
        )


class HistoryFolder(History):
    """A history stored as JSON-lines files at any depth under a folder. Large files are read in parallel splits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def append(self, records: DataFrame, token: str) -> None:
        """Append records as new files, leaving existing files unchanged. Idempotent per ``token``."""
        self.append_lines(records.select(encode_record().alias("raw_line")), token)

    def append_lines(self, lines: DataFrame, token: str) -> None:
        """Append lines that are already encoded."""
        self.folder.publish(token, lines.select("raw_line").write.text)

    def lines(self) -> DataFrame:
        return self._text([self.folder.path]).select(self._file_name(), "raw_line")

    def files(self) -> DataFrame:
        """Return file names and sizes in bytes from the file listing, without opening any file."""
        return self._load(
            self.spark.read.format("binaryFile"), [self.folder.path]
        ).select(self._file_name(), "length")

    def read(self, file_names: list[str]) -> ReadResult:
        """Read the given files. A last line is complete if it ends with a line feed or is a valid JSON object."""
        # Lines are numbered within each split, then offset by the line counts of preceding splits from a first pass,
        # so no task has to read a whole file. Both passes use the same file listing and so get the same splits.
        lines = self._text([self.folder / unquote(name) for name in file_names]).select(
            self._file_name(),
            col("_metadata.file_size").alias("length"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            "raw_line",
        )
        split_stats = lines.groupBy("file_name", "length", "split").agg(
            count("*").alias("lines"),
            F.sum(octet_length("raw_line") + 1).alias("bytes"),
            F.max("position").alias("last"),
            max_by("raw_line", "position").alias("tail"),
        )
        running_line_count = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("split")
        )
        split_stats = materialize(
            split_stats.withColumn("shift", running_line_count - col("last"))
        )
        joined_df = lines.join(
            broadcast_if_small(split_stats.select("file_name", "split", "shift")),
            ["file_name", "split"],
        )
        numbered_lines = joined_df.select(
            "file_name", (col("position") + col("shift")).alias("line_no"), "raw_line"
        )
        return ReadResult(numbered_lines, materialize(self._ends(split_stats)))

    @staticmethod
    def _ends(split_stats: DataFrame) -> DataFrame:
        agg_exprs = (
            F.sum("lines").alias("lines"),
            F.sum("bytes").alias("bytes"),
            max_by("tail", "split").alias("tail"),
        )
        file_stats = decode_records(
            split_stats.groupBy("file_name", "length").agg(*agg_exprs), "tail"
        )
        is_unterminated = (col("bytes") > col("length")) & ~col("file_name").rlike(
            _COMPRESSED_SUFFIX_PATTERN
        )
        partial_line_count = when(
            is_unterminated & col("problem").isin(BLANK, MALFORMED), 1
        ).otherwise(0)
        return file_stats.select(
            "file_name",
            "length",
            (col("lines") - partial_line_count).alias("last_line"),
        )

    def _text(self, paths: list[str]) -> DataFrame:
        return self._load(
            self.spark.read.format("text")
            .schema("raw_line STRING")
            .option("lineSep", "\n"),
            paths,
        )

    @staticmethod
    def _load(reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.option("recursiveFileLookup", True).load(
            [escape_glob(path) for path in paths]
        )

    def _file_name(self) -> Column:
        """Return the URL-encoded path of each row's source file, relative to the folder."""
        depth = self.folder.path.count("/") + 1
        path = col("_metadata.file_path")
        return substr(path, length(substring_index(path, "/", depth)) + 2).alias(
            "file_name"
        )
