"""Parquet result tables with atomic, idempotent writes.

Each write creates a subfolder named after an idempotency *token*; for a stream, this identifies the query and
micro-batch. A write whose token is already in the table is skipped, so a micro-batch replayed after a restart
takes effect only once. Nothing is overwritten in place. A table supports one writer at a time and rejects
windows whose length or neutral band differs from the stored data.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from moodtide.functions.clock import utc_date, utc_hour_partition
from moodtide.support.folder import Folder, OwnFolder, escape_glob
from moodtide.support.frames import cached, cluster_by
from moodtide.support.settings import pin_settings, get_column_settings

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_SCHEMA_FILE = "_schema.json"
_SOURCE_FILES = "_meta/source_files"
_SOURCE_SCHEMA = "file_name STRING, length BIGINT, last_line BIGINT"
_MAX_SPANS = 64


def new_write_token() -> str:
    """Generate a unique idempotency token for a write that is not a retry."""
    return uuid.uuid4().hex


def collect_distinct_days(df: DataFrame, day_col: Column) -> list[date | None]:
    """Collect the distinct days in ``df``. The result size is bounded by the date range, not the row count."""
    return [row[0] for row in df.select(day_col).distinct().collect()]


class Table:
    """Base class for tables with a stored schema and source file metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        """Whether anything has been written, if only an empty result."""
        return self.folder.has(_SCHEMA_FILE)

    def source_files(self) -> DataFrame:
        """Return the high-water mark of each ingested file: its ``file_name``, ``length`` and ``last_line``."""
        progress_df = self._scan(
            self.folder.find(f"*=*/{_SOURCE_FILES}"), _SOURCE_SCHEMA
        )
        return progress_df.groupBy("file_name").agg(
            F.max("length").alias("length"), F.max("last_line").alias("last_line")
        )

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(
                f"nothing has been written to {self.folder.path} yet"
            )
        return StructType.fromJson(json.loads(self.folder.read_text(_SCHEMA_FILE)))

    def _scan(
        self, relative_paths: Iterable[str], schema: StructType | str
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(escape_glob(self.folder / path) for path in relative_paths)
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        source_files: DataFrame | None = None,
    ) -> OwnFolder | None:
        def write(staging_path: str) -> None:
            df.write.partitionBy(*partition_by).parquet(staging_path)
            if source_files is not None:
                source_files.write.parquet(f"{staging_path}/{_SOURCE_FILES}")
            self.folder.write_text(_SCHEMA_FILE, df.schema.json())

        if self.exists() and self._schema().simpleString() != df.schema.simpleString():
            raise ValueError(
                f"{self.folder.path} holds a table with other columns than {df.schema.simpleString()}"
            )
        pin_settings(self.folder, get_column_settings(df))
        return self.folder.publish(name, write)


class AppendTable(Table):
    """An append-only table, stored as plain partitioned Parquet that any tool can read."""

    def append(
        self,
        df: DataFrame,
        token: str,
        partition_by: Sequence[str] = (),
        source_files: DataFrame | None = None,
    ) -> None:
        """Append ``df``, along with the high-water marks of its source files if given."""
        self._write(f"write={token}", df, partition_by, source_files)

    def read(self) -> DataFrame:
        """Read all rows. Filters on partition columns benefit from partition pruning."""
        return (
            self.spark.read.schema(self._schema())
            .parquet(escape_glob(self.folder.path))
            .drop("write")
        )


class HourTable(AppendTable):
    """An append-only table partitioned by the UTC hour of ``created_at``, for cheap timestamp lookups by its writer.

    Partitions are listed once, at initialization. After that, the instance tracks only its own writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._parts_by_hour: defaultdict[str, set[str]] = defaultdict(set)
        self._note_parts("*")

    def add(self, df: DataFrame, token: str) -> None:
        """Append ``df``, partitioned by hour. Idempotent per ``token``."""
        self.append(
            cluster_by(df.withColumn("hour", utc_hour_partition("created_at")), "hour"),
            token,
            ["hour"],
        )
        self._note_parts(token)

    def around(self, df: DataFrame) -> DataFrame:
        """Return stored rows whose ``created_at`` occurs in ``df``, including null. May also return rows in between."""
        created_at = col("created_at")
        hourly_bounds = (
            df.groupBy(utc_hour_partition(created_at))
            .agg(unix_micros(F.min(created_at)), unix_micros(F.max(created_at)))
            .collect()
        )
        existing_df = self._scan(
            (
                path
                for hour, _, _ in hourly_bounds
                for path in self._parts_by_hour[hour]
            ),
            self._schema(),
        )
        time_ranges = sorted(
            (start, end) for _, start, end in hourly_bounds if start is not None
        )
        merged_ranges = [
            (chunk[0][0], chunk[-1][1])
            for chunk in batched(time_ranges, len(time_ranges) // _MAX_SPANS + 1)
        ]
        predicates = (
            created_at.between(*(timestamp_micros(lit(bound)) for bound in bounds))
            for bounds in merged_ranges
        )
        return existing_df.filter(reduce(or_, predicates, created_at.isNull())).drop(
            "hour"
        )

    def _note_parts(self, token: str) -> None:
        for partition_path in self.folder.find(f"write={token}/hour=*"):
            self._parts_by_hour[partition_path.rpartition("=")[2]].add(partition_path)


class VersionedTable(Table):
    """A table whose later writes supersede earlier ones.

    To stop versions accumulating in a long-running job, each write deletes those that this instance created
    and that were already obsolete before the write. Readers of the previous state are therefore unaffected.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own_versions: dict[str, OwnFolder] = {}

    def _versions(self) -> list[str]:
        return self.folder.find("version=*")

    def _versions_in_use(self) -> set[str]:
        raise NotImplementedError

    def _has_token(self, token: str) -> bool:
        return any(version.partition("-")[2] == token for version in self._versions())

    def _write_version(
        self,
        df: DataFrame,
        token: str,
        partition_by: Sequence[str] = (),
        source_files: DataFrame | None = None,
    ) -> None:
        latest_version = max(
            (
                int(name.removeprefix("version=").partition("-")[0])
                for name in self._versions()
            ),
            default=0,
        )
        name = f"version={latest_version + 1:012d}-{token}"
        obsolete_versions = self._own_versions.keys() - self._versions_in_use()
        version_folder = self._write(name, df, partition_by, source_files)
        # Never clean up a version with source file metadata: it is the record that those files were merged.
        if source_files is None:
            self._own_versions[name] = version_folder
        for version in obsolete_versions:
            self._own_versions.pop(version).remove()


class SnapshotTable(VersionedTable):
    """A table that is fully replaced by each write."""

    def replace(self, df: DataFrame, token: str) -> None:
        """Replace the table's contents with ``df``."""
        if not self._has_token(token):
            self._write_version(df, token)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._scan(self._versions_in_use(), self._schema())

    def _versions_in_use(self) -> set[str]:
        return set(self._versions()[-1:])


class DayTable(VersionedTable):
    """A table partitioned by the UTC day of ``start``. Each write reads and rewrites only the affected partitions."""

    def merge(
        self,
        updates: DataFrame,
        token: str,
        merge_fn: MergeFunction,
        source_files: DataFrame | None = None,
    ) -> None:
        """Replace the day partitions affected by ``updates`` with ``merge_fn(existing rows, updates)``.

        ``merge_fn`` must return at least one row for each affected partition.
        """
        if self._has_token(token):
            return
        pin_settings(self.folder, get_column_settings(updates))
        with cached(updates):
            existing_df = (
                self.read(collect_distinct_days(updates, utc_date("start")))
                if self.exists()
                else updates.limit(0)
            )
            merged_df = merge_fn(existing_df, updates).select(
                *updates.columns, utc_date("start").alias("day")
            )
            self._write_version(
                cluster_by(merged_df, "day"), token, ["day"], source_files
            )

    def upsert(
        self, updates: DataFrame, token: str, keys: Sequence[str] = ("start",)
    ) -> None:
        """Upsert ``updates``, replacing existing rows with matching ``keys`` and inserting the rest."""
        self.merge(
            updates,
            token,
            lambda target, source: target.join(
                source, list(keys), "left_anti"
            ).unionByName(source),
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given days."""
        version_by_day = self._current_versions()
        partitions = (
            version_by_day.keys()
            if days is None
            else version_by_day.keys() & {f"day={day}" for day in days}
        )
        return self._scan(
            (f"{version_by_day[day]}/{day}" for day in sorted(partitions)),
            self._schema(),
        ).drop("day")

    def _current_versions(self) -> dict[str, str]:
        """Map each day partition's folder name to the latest version that contains it."""
        return {
            day: version
            for version, day in (
                path.split("/") for path in self.folder.find("version=*/day=*")
            )
        }

    def _versions_in_use(self) -> set[str]:
        return set(self._current_versions().values())


def open_table(
    spark: SparkSession, path: str
) -> AppendTable | SnapshotTable | DayTable:
    """Open the table at ``path``, inferring its type from the folder layout."""
    folder = Folder(spark, path)
    if folder.find("version=*/day=*"):
        return DayTable(spark, path)
    return (
        SnapshotTable(spark, path)
        if folder.find("version=*")
        else AppendTable(spark, path)
    )
