"""Test the CLI end to end, from JSON feed ingestion to the comparison and reports, using synthetic statuses."""

import json
import shlex
import signal
import threading
import time
from datetime import timedelta

import pytest

from moodtide.cli import build_parser, main
from moodtide.cli.commands import COMMANDS
from moodtide.sources.tables import open_table
from tests.helpers import at, collect_column, collect_rows

COLLECT_ARGS = "--feed-format json --track zorvik 'elm vote' --languages en de --lexicon {home}/lexicon.txt"
ONCE_ARGS = "--once --checkpoint {new}/checkpoint --state-partitions 2"
LIVE_ARGS = f"--topic {{home}}/topic --start earliest {ONCE_ARGS}"
HISTORY_ARGS = "--history {home}/history"
ARCHIVE_ARGS = "--archive {data}/scored_posts.parquet"
TABLE_ARGS = "--table {new}/table"


def _write_feed(feed_dir, start_time: str, texts_by_minute: list[list[str]]) -> None:
    statuses = [
        {
            "created_at": f"{at(start_time) + timedelta(minutes=minute):%F %T}",
            "text": text,
            "lang": "en",
        }
        for minute, texts in enumerate(texts_by_minute)
        for text in [*texts, "RT @someone: Zorvik good", "good but not tracked"]
    ]
    statuses.append(statuses[0] | {"lang": "fr"})
    feed_dir.mkdir()
    lines = (
        json.dumps(status | {"status_id": status_id})
        for status_id, status in enumerate(statuses)
    )
    (feed_dir / "statuses.json").write_text("\n".join(lines))


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory containing four windows of collected history and a topic with two windows."""
    home = tmp_path_factory.mktemp("home")
    positive, negative = "Zorvik is good #up https://t.example/bad", "vote in Elm: bad"
    (home / "lexicon.txt").write_text("good\t1.9\nbad\t-2.5\n")
    _write_feed(
        home / "past",
        "10:00",
        [[positive], [positive, negative], [negative], [positive, positive]],
    )
    _write_feed(home / "present", "2024-03-02 10:00", [[positive] * 6, [negative] * 3])
    for command in (
        f"collect-history --feed {home}/past {HISTORY_ARGS}",
        f"collect-topic --feed {home}/present --topic {home}/topic",
    ):
        command_line = f"{command} {COLLECT_ARGS} {ONCE_ARGS}".format(
            home=home, new=tmp_path_factory.mktemp("job")
        )
        assert main(shlex.split(command_line), spark) == 0
    return home


@pytest.fixture
def run(spark, home, awkward_dir, tmp_path):
    """Return a function that runs a CLI command and returns its exit code."""
    return lambda command: main(
        shlex.split(command.format(home=home, data=awkward_dir, new=tmp_path)), spark
    )


@pytest.fixture
def table(spark, tmp_path):
    """Return a function that reads the output table of the command under test."""
    return lambda: open_table(spark, str(tmp_path / "table")).read()


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0
    assert f"moodtide {command}" in capsys.readouterr().out


def test_offline_prints_and_writes_windows(run, spark, tmp_path, capsys):
    assert run(f"offline {HISTORY_ARGS} --output {{new}}/windows") == 0
    assert "stddev" in capsys.readouterr().out
    windows = spark.read.parquet(str(tmp_path / "windows")).orderBy("start")
    assert collect_column(windows, "pos_tweet_count_batch") == [1, 1, 0, 2]


def test_compare_runs_history_training_and_streaming_stages_in_order(run, capsys):
    assert run(f"compare {HISTORY_ARGS} {LIVE_ARGS}") == 0
    stdout = capsys.readouterr().out
    assert (
        stdout.index("stddev")
        < stdout.index("Trigger")
        < stdout.index("neg_tweet_count_pred")
    )


def test_live_uses_models_saved_by_train(run, table, capsys):
    assert run(f"train {HISTORY_ARGS} --models {{new}}/models --strength 100") == 0
    assert (
        run(f"live {LIVE_ARGS} {HISTORY_ARGS} --models {{new}}/models {TABLE_ARGS}")
        == 0
    )
    first_window, _ = collect_rows(table().orderBy("start"))
    assert [
        first_window[f"pos_tweet_count_{suffix}"]
        for suffix in ("batch", "stream", "diff", "pred")
    ] == [1, 6, 5, 1]
    assert run(f"predict {ARCHIVE_ARGS} --models {{new}}/models") == 0
    assert "residual" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        (f"live {LIVE_ARGS} --emit changes --window 120", 1),
        (f"live {LIVE_ARGS} --emit closed", 1),
        (f"live {LIVE_ARGS} --start latest", 0),
        (
            f"collect-unique --feed {{home}}/present {COLLECT_ARGS} {ONCE_ARGS} --source-option maxFilesPerTrigger=1",
            9,
        ),
        (f"tally-feed-subjects --feed {{home}}/past {COLLECT_ARGS} {ONCE_ARGS}", 5),
        (f"tally-sliding {LIVE_ARGS} --length 60", 4),
        (f"watch-alerts {HISTORY_ARGS} {LIVE_ARGS}", 2),
        (f"watch-bands {HISTORY_ARGS} {LIVE_ARGS}", 6),
        (f"watch-same-hour {HISTORY_ARGS} {LIVE_ARGS}", 2),
        (f"watch-turns {LIVE_ARGS}", 1),
        (f"watch-errors {HISTORY_ARGS} {LIVE_ARGS}", 3),
        (f"watch-health {LIVE_ARGS}", 1),
        (f"watch-board {LIVE_ARGS}", 2),
        (f"retrain-daily {HISTORY_ARGS} {LIVE_ARGS} --models {{new}}/models", 6),
        (f"archive-topic --topic {{home}}/topic {ONCE_ARGS}", 9),
        (f"load-history {HISTORY_ARGS}", 6),
        (f"follow-history {HISTORY_ARGS} --window-table {{new}}/windows", 6),
        (
            f"ingest-feed --feed {{home}}/present {ONCE_ARGS} --quarantine {{new}}/quarantine",
            14,
        ),
        (f"refresh-windows {HISTORY_ARGS}", 4),
        (f"serve-windows {HISTORY_ARGS} --topic {{home}}/topic", 6),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_job_writes_expected_row_count(run, table, line, rows):
    assert run(f"{line} {TABLE_ARGS}") == 0
    assert table().count() == rows


def test_long_running_job_stops_gracefully_on_sigint(run, table, spark, tmp_path):
    def interrupt_after_first_commit() -> None:
        while not (tmp_path / "checkpoint" / "commits" / "0").exists():
            time.sleep(0.1)
        signal.raise_signal(signal.SIGINT)

    threading.Thread(target=interrupt_after_first_commit, daemon=True).start()
    assert run(f"live {LIVE_ARGS.replace('--once', '')} {TABLE_ARGS}") == 0
    assert table().count() == 2 and not spark.streams.active


def test_reports_read_tally_output_tables(run, capsys):
    assert run(f"tally-subjects {LIVE_ARGS} --track zorvik {TABLE_ARGS}") == 0
    assert (
        run(f"subject-bursts {TABLE_ARGS}")
        == run(f"subject-compare {TABLE_ARGS} {HISTORY_ARGS} --track zorvik")
        == 0
    )
    assert capsys.readouterr().out.count("|zorvik ") == 2
    assert (
        run(
            f"tally-hashtags {LIVE_ARGS} --checkpoint {{new}}/other --table {{new}}/tags"
        )
        == 0
    )
    assert (
        run("frequent-hashtags --table {new}/tags")
        == run("show --table {new}/tags")
        == 0
    )
    assert capsys.readouterr().out.count("|up ") == 2


def test_rescores_archive_with_learned_lexicon(run, table):
    assert run(f"learn-lexicon {ARCHIVE_ARGS} --table {{new}}/lexicon") == 0
    rules_args = "--rules full --modifiers {data}/modifier_words.parquet"
    assert (
        run(
            f"rescore {ARCHIVE_ARGS} --lexicon {{new}}/lexicon {rules_args} {TABLE_ARGS}"
        )
        == 0
    )
    assert run(f"rescore {ARCHIVE_ARGS} --lexicon {{new}}/lexicon {TABLE_ARGS}") == 0
    assert table().count() == 500


def test_streaming_windows_from_archive_replay_match_batch(run, table, spark, tmp_path):
    assert run(f"replay-archive {ARCHIVE_ARGS} --topic {{new}}/topic") == 0
    assert run(f"live {LIVE_ARGS} --topic {{new}}/topic {TABLE_ARGS}") == 0
    assert (
        run("query --name gap_filled_windows --data {data} --output {new}/result") == 0
    )
    batch_df = (
        spark.read.parquet(str(tmp_path / "result"))
        .filter("records > 0")
        .orderBy("start")
    )
    assert collect_column(
        table().orderBy("start"), "neg_tweet_count_stream"
    ) == collect_column(batch_df, "neg_tweet_count")


def test_collect_both_then_drop_resends_removes_duplicates(run, table):
    sink_args = "--history {new}/history --topic {new}/topic"
    assert (
        run(
            f"collect-both --feed {{home}}/present {COLLECT_ARGS} {ONCE_ARGS} {sink_args}"
        )
        == 0
    )
    assert (
        run(
            f"drop-resends --topic {{new}}/topic --target {{new}}/second {ONCE_ARGS} --checkpoint {{new}}/a"
        )
        == 0
    )
    assert (
        run(
            f"archive-topic --topic {{new}}/second {ONCE_ARGS} --checkpoint {{new}}/b {TABLE_ARGS}"
        )
        == 0
    )
    assert table().count() == 2


def test_query_applies_known_parameters_and_rejects_unknown(run, capsys):
    command = "query --name evaluate_count_models --data {data}"
    assert run(f"{command} --set test_from=2030-01-01") == 0
    assert "|pos " not in capsys.readouterr().out
    assert run(f"{command} --set split=2030-01-01") == 1
    assert "it has test_from" in capsys.readouterr().err


def test_invalid_input_exits_with_error_message(run, tmp_path, capsys):
    (tmp_path / "history").mkdir()
    (tmp_path / "history" / "posts.json").write_text("\n{}")
    assert run(f"compare --history {{new}}/history {LIVE_ARGS}") == 1
    assert "no window with a sentiment" in capsys.readouterr().err
    assert (
        run(
            f"rescore {ARCHIVE_ARGS} --lexicon {{home}}/lexicon.txt --rules main {TABLE_ARGS}"
        )
        == 1
    )
    assert "needs --modifiers" in capsys.readouterr().err
    assert run("offline --history {new}/nowhere") == 1
    assert "nowhere" in capsys.readouterr().err
