"""Tests for result tables and folders: writes are atomic, idempotent, and preserve other writers' files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from moodtide.sources.tables import (
    AppendTable,
    DayTable,
    HourTable,
    SnapshotTable,
    open_table,
)
from moodtide.support.folder import Folder, shared_root, temporary_folder
from tests.helpers import at, collect_column


@pytest.fixture
def path(tmp_path) -> str:
    """Return a path containing glob and URL special characters."""
    return str(tmp_path / "my [table] {1} 100%")


@pytest.fixture
def rows(spark):
    def make_df(*records: tuple[str, int]):
        parsed_records = [(at(start), value) for start, value in records]
        return spark.createDataFrame(
            parsed_records, "start TIMESTAMP, value INT"
        ).coalesce(1)

    return make_df


def _values(table) -> list[int]:
    return sorted(collect_column(table.read(), "value"))


def test_append_is_idempotent_per_token(spark, path, rows):
    for token, value in (("a", 1), ("b", 2), ("a", 3)):
        AppendTable(spark, path).append(rows(("10:00", value)), token)
    assert _values(open_table(spark, path)) == [1, 2]


def test_failed_write_commits_nothing_and_can_be_retried(spark, path, rows):
    table = AppendTable(spark, path)
    table.append(rows(("10:00", 1)), "a")
    with pytest.raises(PySparkException):
        table.append(
            rows(("10:00", 2), ("10:00", 0)).withColumn(
                "value", (4 / col("value")).cast("int")
            ),
            "b",
        )
    assert _values(table) == [1]
    table.append(rows(("10:00", 2)), "b")
    assert _values(table) == [1, 2]


def test_append_rejects_schema_mismatch(spark, path, rows):
    AppendTable(spark, path).append(rows(), "a")
    with pytest.raises(ValueError, match="other columns"):
        AppendTable(spark, path).append(rows().drop("value"), "b")


def test_read_before_first_write_raises(spark, path):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        open_table(spark, path).read()


def test_snapshot_table_removes_only_its_own_old_versions(spark, path, rows):
    SnapshotTable(spark, path).replace(rows(("10:00", 0)), "earlier-run")
    table = SnapshotTable(spark, path)
    for value in (1, 2, 3):
        table.replace(rows(("10:00", value)), f"token{value}")
    previous_snapshot_df = table.read()
    table.replace(rows(("10:00", 4)), "token4")
    table.replace(rows(("10:00", 5)), "token4")

    assert _values(open_table(spark, path)) == [4]
    assert collect_column(previous_snapshot_df, "value") == [3]
    tokens = sorted(
        version.name.partition("-")[2] for version in Path(path).glob("version=*")
    )
    assert tokens == ["earlier-run", "token3", "token4"]


def test_upsert_rewrites_only_affected_day_partitions(spark, path, rows):
    table = DayTable(spark, path)
    table.upsert(
        rows(("2024-03-01 10:00", 1), ("2024-03-01 23:59:30", 2), ("2024-03-02", 3)),
        "a",
    )
    table.upsert(rows(), "b")
    for token, value in (("c", 10), ("d", 11), ("e", 12), ("e", 13)):
        table.upsert(rows(("2024-03-01 10:00", value), ("1969-12-31 23:00", 4)), token)

    assert _values(open_table(spark, path)) == [2, 3, 4, 12]
    assert collect_column(
        table.read([date(2024, 3, 2), date(2024, 3, 3)]), "value"
    ) == [3]
    assert len(list(Path(path).glob("version=*/day=2024-03-02"))) == 1


def test_time_lookup_prunes_hour_partitions_and_filters_to_time_ranges(spark, path):
    def make_posts(*times: str | None):
        return spark.createDataFrame(
            [(time and at(time),) for time in times], "created_at TIMESTAMP"
        ).coalesce(1)

    HourTable(spark, path).add(
        make_posts(
            None, *(f"{hour:02}:{minute}0" for hour in range(24) for minute in range(6))
        ),
        "a",
    )
    table = HourTable(spark, path)
    table.add(make_posts("10:25", "11:25"), "b")
    result_df = table.around(make_posts("10:20", "10:30", "15:00", None))
    assert set(collect_column(result_df, "created_at")) == {
        None,
        *map(at, ["10:20", "10:25", "10:30", "15:00"]),
    }
    assert len(result_df.inputFiles()) == 4


def test_temporary_folder_is_created_under_shared_root_and_cleaned_up(spark):
    with temporary_folder(spark) as folder:
        folder.write_text("note", "é")
        assert folder.read_text("note") == "é"
    assert not folder.has("note")
    assert folder.path.startswith(Folder(spark, shared_root(spark)).path)


def _fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        shared_root(_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(_fake_cluster_session({}))
