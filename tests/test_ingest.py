"""Tests for ingesting the JSON Lines feed, using synthetic statuses and deliberately malformed lines."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from moodtide.cli import main
from moodtide.operators.statuses import decode_statuses
from moodtide.sources.feed import stream_feed_lines
from moodtide.sources.history import HistoryFolder
from moodtide.sources.tables import AppendTable
from moodtide.streaming.ingest import ingest_feed
from moodtide.streaming.runner import RunConfig
from tests.helpers import at, collect_column, collect_rows
from tests.test_recovery import CrashingRun


def _make_status_line(created_at: object, **fields) -> str:
    return json.dumps(
        {
            "status_id": 1,
            "created_at": created_at,
            "text": 'good "a"\n😀',
            "lang": "en",
            **fields,
        }
    )


# Maps each input line to its expected (problem, created_at).
STATUS_LINE_CASES = {
    _make_status_line("Fri Mar 01 10:00:00 +0000 2024"): (None, at("10:00")),
    _make_status_line(
        "Fri Mar 01 12:30:00 +0130 2024", user_id="nobody", extended_tweet=[]
    ): (None, at("11:00")),
    _make_status_line("2024-03-01 12:00:00"): (None, at("12:00")),
    _make_status_line("2024-03-01T15:00:00.5+02:00"): (None, at("13:00:00.5")),
    _make_status_line("Fri Feb 30 10:00:00 +0000 2024"): ("no_time", None),
    _make_status_line("n/a"): ("no_time", None),
    _make_status_line(None): ("no_time", None),
    _make_status_line("2024-03-01 12:00:00")[:-1]: ("malformed", None),
    " ": ("malformed", None),
    '{"limit": {"track": 1}}': ("notice", None),
}
EXPECTED_TIMESTAMPS = sorted(
    timestamp for _, timestamp in STATUS_LINE_CASES.values() if timestamp
)


@pytest.fixture
def feed(tmp_path) -> str:
    (tmp_path / "feed").mkdir()
    for name in "abc":
        (tmp_path / "feed" / f"{name}.json").write_text("\n\n".join(STATUS_LINE_CASES))
    return str(tmp_path / "feed")


def _ingest_and_get_timestamps(spark, tmp_path, *options: str) -> list:
    (tmp_path / "lexicon.txt").write_text("good\t1.9\n")
    dir_args = (f"--{name}={tmp_path / name}" for name in ("history", "checkpoint"))
    command = [
        "collect-history",
        "--once",
        "--track=good",
        f"--lexicon={tmp_path}/lexicon.txt",
        *dir_args,
        *options,
    ]
    assert main(command, spark) == 0
    return sorted(
        filter(
            None,
            collect_column(
                HistoryFolder(spark, str(tmp_path / "history")).records(), "timestamp"
            ),
        )
    )


def test_each_line_is_validated_independently(spark):
    rows = collect_rows(
        decode_statuses(
            spark.createDataFrame(
                [(line,) for line in [*STATUS_LINE_CASES, ""]], "raw_line STRING"
            )
        )
    )
    assert {
        row["raw_line"]: (row["problem"], row["created_at"]) for row in rows
    } == STATUS_LINE_CASES
    assert all(row["text"] == 'good "a"\n😀' for row in rows if row["status_id"])


def test_custom_timestamp_format_is_parsed_as_utc(spark):
    lines_df = spark.createDataFrame(
        [
            (_make_status_line("01/03/2024 10.00"),),
            (_make_status_line("2024-03-01 12:00:00"),),
        ],
        "raw_line STRING",
    )
    assert collect_column(
        decode_statuses(lines_df, "dd/MM/yyyy HH.mm"), "created_at"
    ) == [at("10:00"), None]


def test_ingest_resumes_without_data_loss_and_output_is_readable_by_collectors(
    spark, feed, tmp_path
):
    lines_df = stream_feed_lines(spark, feed, options={"maxFilesPerTrigger": 1})
    reports = []
    tables = [
        AppendTable(spark, str(tmp_path / name)) for name in ("statuses", "quarantine")
    ]
    with pytest.raises(StreamingQueryException, match="crash for the test"):
        ingest_feed(
            lines_df, *tables, CrashingRun(str(tmp_path / "ingest")), reports.append
        ).awaitTermination()
    ingest_feed(
        lines_df, *tables, RunConfig(str(tmp_path / "ingest")), reports.append
    ).awaitTermination()

    assert reports[-1] == {"malformed": 2, "no_time": 3, "notice": 1, "stored": 4}
    rejected = sorted(
        (row["raw_line"], row["problem"]) for row in collect_rows(tables[1].read())
    )
    assert rejected == sorted(
        [(line, problem) for line, (problem, _) in STATUS_LINE_CASES.items() if problem]
        * 3
    )
    assert _ingest_and_get_timestamps(
        spark, tmp_path, f"--feed={tmp_path}/statuses"
    ) == sorted(EXPECTED_TIMESTAMPS * 3)


def test_collector_reports_rejected_lines_in_raw_feed(spark, feed, tmp_path, capsys):
    assert _ingest_and_get_timestamps(
        spark, tmp_path, f"--feed={feed}", "--feed-format=json"
    ) == sorted(EXPECTED_TIMESTAMPS * 3)
    assert "unusable lines: 6 malformed, 3 notice, 9 no_time" in capsys.readouterr().err
