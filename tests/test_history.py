"""Tests for reading the history folder and incrementally updating the tables derived from it."""

import gzip
from pathlib import Path

import pytest

from moodtide.batch.offline import analyze_history
from moodtide.batch.upkeep import (
    follow_history,
    load_history,
    refresh_windows,
    serve_windows,
)
from moodtide.operators.windows import Windowing, window_totals
from moodtide.sources.history import HistoryFolder
from moodtide.sources.record_table import RecordTable
from moodtide.sources.tables import DayTable
from tests.helpers import at, collect_column, collect_rows, make_record_line


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "old posts"


def _write(path: Path, *lines: str) -> None:
    """Write lines with a newline before each record, as a collector might."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"\n{line}" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def test_offline_job_counts_by_window_and_sentiment_class(spark, folder, capsys):
    _write(
        folder / "a.json",
        make_record_line(at("10:00:00"), 0.5),
        "{torn",
        make_record_line(at("10:00:29.999999"), 0.1),
    )
    _write(
        folder / "b" / "c.json.gz",
        make_record_line(at("10:00:20"), -0.1),
        make_record_line(at("10:00:30"), float("nan")),
    )
    windows = collect_rows(
        analyze_history(HistoryFolder(spark, str(folder))).orderBy("start")
    )

    assert [
        (row["start"], row["pos"], row["neutral"], row["neg"], row["max_sentiment"])
        for row in windows
    ] == [
        (at("10:00:00"), 1, 2, 0, 0.5),
        (at("10:00:30"), 0, 0, 0, None),
    ]
    stdout = capsys.readouterr().out
    assert stdout.index(":30:30|") < stdout.index(":30:00|") < stdout.index("stddev")


def test_window_length_and_neutral_band_are_configurable(spark, folder):
    _write(
        folder / "a.json",
        make_record_line(at("10:00:00"), 0.5),
        make_record_line(at("10:00:59"), -0.6),
    )
    [window] = collect_rows(
        analyze_history(
            HistoryFolder(spark, str(folder)), Windowing(seconds=60, neutral_band=0.5)
        )
    )
    assert (window["pos"], window["neutral"], window["neg"]) == (0, 1, 1)


def test_line_numbers_are_preserved_across_file_splits(spark, folder):
    _write(folder / "long.json", *(f"line {line_no}" for line_no in range(2, 2000)))
    _write(folder / "short.json", "line 2")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    rows = collect_rows(
        HistoryFolder(session, str(folder)).read(["long.json", "short.json"]).lines
    )
    assert len(rows) == 2001
    assert all(
        row["raw_line"] == (f"line {row['line_no']}" if row["line_no"] > 1 else "")
        for row in rows
    )


def test_load_is_idempotent_and_quarantines_invalid_lines(spark, folder, tmp_path):
    table = RecordTable(spark, str(tmp_path / "table"))
    _write(
        folder / "day 1 [é] 5%+.json",
        make_record_line(at("23:59:59"), 0.5, "first"),
        "{torn",
        " ",
        "{}",
    )
    load_history(HistoryFolder(spark, str(folder)), table)
    _write(
        folder / "later" / "day2.json",
        make_record_line(at("2024-03-02"), None, "second"),
    )
    for _ in range(2):
        load_history(HistoryFolder(spark, str(folder)), table)

    loaded = sorted(
        (str(row["day"]), row["line_no"], row["text"])
        for row in collect_rows(table.records())
    )
    assert loaded == [("2024-03-01", 2, "first"), ("2024-03-02", 2, "second")]
    rejected = sorted(
        (row["line_no"], row["raw_line"], row["problem"])
        for row in collect_rows(table.quarantine())
    )
    assert rejected == [(3, "{torn", "malformed"), (5, "{}", "no_time")]


def test_refresh_reads_only_new_files_and_updates_existing_windows(
    spark, folder, tmp_path
):
    def refresh() -> list[tuple]:
        table = DayTable(spark, str(tmp_path / "table"))
        refresh_windows(HistoryFolder(spark, str(folder)), table)
        return [
            (row["records"], row["files"], row["avg_sentiment"])
            for row in collect_rows(table.read())
        ]

    _write(
        folder / "a.json",
        make_record_line(at("10:00:00"), 0.5),
        make_record_line(at("10:00:01"), 0.5),
    )
    assert refresh() == [(2, 1, 0.5)]
    # A merged file is not reread unless its size changes, so this edit is not detected.
    _write(
        folder / "a.json",
        make_record_line(at("11:00:00"), 0.9),
        make_record_line(at("11:00:01"), 0.9),
    )
    _write(folder / "b.json", make_record_line(at("10:00:02"), -1.0))
    assert refresh() == refresh() == [(3, 2, 0.0)]


def test_refresh_batches_new_files_without_rereading_merged_files(
    spark, folder, tmp_path
):
    history = HistoryFolder(spark, str(folder))
    table = DayTable(spark, str(tmp_path / "table"))
    _write(
        merged_path := folder / "merged.json.gz", make_record_line(at("10:00:00"), 0.5)
    )
    refresh_windows(history, table)
    # Corrupt the file so that any attempt to reread it fails.
    merged_path.write_bytes(bytes(merged_path.stat().st_size))
    for i in range(250):
        _write(folder / f"{i}.json", make_record_line(at("10:00:01"), 0.5))
    refresh_windows(history, table, files_per_write=150)
    assert [(row["records"], row["files"]) for row in collect_rows(table.read())] == [
        (251, 251)
    ]


def test_appended_lines_are_counted_once_and_partial_lines_are_deferred(
    spark, folder, tmp_path
):
    def append_and_follow(text: str) -> tuple[list, list]:
        with (folder / "posts.json").open("a") as file:
            file.write(text)
        records = RecordTable(spark, str(tmp_path / "records"))
        windows = DayTable(spark, str(tmp_path / "windows"))
        follow_history(HistoryFolder(spark, str(folder)), records, windows)
        outcomes = collect_column(
            records.outcomes(["line_no"], "loaded").orderBy("line_no"), "outcome"
        )
        return outcomes, [
            (row["records"], row["files"]) for row in collect_rows(windows.read())
        ]

    line = make_record_line(at("10:00:00"), 0.5)
    _write(folder / "posts.json", line)
    assert (
        append_and_follow(f"\n{line[:20]}")
        == append_and_follow("")
        == (["loaded"], [(1, 1)])
    )
    assert append_and_follow(line[20:]) == (["loaded"] * 2, [(2, 1)])
    assert append_and_follow(f"\n{line}\n{{torn\n") == (
        ["loaded"] * 3 + ["malformed"],
        [(3, 1)],
    )
    _write(folder / "posts.json", line)
    with pytest.raises(ValueError, match="may only grow"):
        append_and_follow("")


def test_history_overrides_live_regardless_of_merge_order(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "table"))
    layers = {
        "history": [(at("10:00"), None), (at("11:00"), 0.5)],
        "live": [(at("10:00"), 0.9), (at("12:00"), -0.5)],
    }
    for origin in ("history", "live", "live", "history"):
        records_df = spark.createDataFrame(
            layers[origin], "timestamp TIMESTAMP, sentiment DOUBLE"
        )
        serve_windows(window_totals(records_df), origin, table)
    actual = [
        (row["origin"], row["replaced"], row["avg_sentiment"])
        for row in collect_rows(table.read().orderBy("start"))
    ]
    assert actual == [
        ("history", True, None),
        ("history", False, 0.5),
        ("live", False, -0.5),
    ]
