"""CLI commands. Each returns a running streaming query, a DataFrame to print or write, or None."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodtide.batch import upkeep
from moodtide.batch.offline import analyze_history
from moodtide.cli.options import (
    APPEND_STREAM_OPTIONS,
    ARCHIVE_OPTION,
    COLLECTOR_OPTIONS,
    FEED_OPTIONS,
    HISTORY_OPTION,
    LIVE_OPTIONS,
    MODELS_OPTION,
    PENALTY_OPTIONS,
    PHRASE_OPTIONS,
    PUBLISH_STREAM_OPTIONS,
    OUTPUT_OPTIONS,
    ROWS_OPTION,
    SCORER_OPTIONS,
    STREAM_OPTIONS,
    TABLE_OPTION,
    TOPIC_OPTION,
    WINDOWING_OPTIONS,
    Arguments,
    OptionGroup,
    key_value_option,
    option,
)
from moodtide.models import count_models
from moodtide.models.valences import to_lexicon, learn_valences
from moodtide.operators.audience import compute_subject_baseline
from moodtide.operators.baselines import Baseline
from moodtide.operators.hashtags import FrequentHashtags
from moodtide.operators.records import decode_records
from moodtide.operators.trends import bursts
from moodtide.operators.windows import select_metrics, window_totals
from moodtide.plans.catalog import QUERIES, run_query
from moodtide.sources.record_table import RecordTable
from moodtide.sources.tables import (
    AppendTable,
    DayTable,
    HourTable,
    SnapshotTable,
    new_write_token,
    open_table,
)
from moodtide.sources.topic import Start, open_topic, to_messages
from moodtide.streaming import collectors, ingest, monitors, resends, tallies
from moodtide.streaming.live import LiveJob, compare_with_history
from moodtide.streaming.retraining import DailyModels, predict_with_daily_models
from moodtide.streaming.runner import Sink, console_sink


@dataclass(frozen=True)
class Command:
    """A command handler and its CLI options."""

    run: Callable[[Arguments], StreamingQuery | DataFrame | None]
    options: tuple[OptionGroup, ...]


COMMANDS: dict[str, Command] = {}

_SINK_OPTIONS = (
    option(
        "--table",
        "folder of a table for the windows; without it, print them",
        default=None,
    ),
    ROWS_OPTION,
)


def _register_command(*options: OptionGroup) -> Callable:
    """Register a function as the command of the same name. Its docstring is used as the help text."""

    def register(handler: Callable) -> Callable:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(handler, options)
        return handler

    return register


def _build_sink(given: Arguments, emit_mode: str = "all") -> Sink:
    """Return the table sink for ``emit_mode``, or a console sink if no table is configured."""
    if not given.values.table:
        return console_sink(given.values.rows)
    if emit_mode == "closed":
        return given.table(AppendTable).append
    return (
        given.table(DayTable).upsert
        if emit_mode == "changes"
        else given.table(SnapshotTable).replace
    )


@_register_command(
    FEED_OPTIONS,
    APPEND_STREAM_OPTIONS,
    TABLE_OPTION,
    option("--quarantine", "folder of the table of unusable lines"),
)
def ingest_feed(given: Arguments) -> StreamingQuery:
    """Ingest the JSON-lines feed into a status table and print line counts by outcome for each trigger."""
    quarantine = AppendTable(given.spark, given.values.quarantine)
    return ingest.ingest_feed(
        given.feed_lines(), given.table(AppendTable), quarantine, given.run()
    )


@_register_command(COLLECTOR_OPTIONS, APPEND_STREAM_OPTIONS, HISTORY_OPTION)
def collect_history(given: Arguments) -> StreamingQuery:
    """Filter, clean and score the feed, and append the records to a JSON-lines directory."""
    return collectors.collect_history(
        given.feed(), given.collector(), given.history(), given.run()
    )


@_register_command(COLLECTOR_OPTIONS, PUBLISH_STREAM_OPTIONS, TOPIC_OPTION)
def collect_topic(given: Arguments) -> StreamingQuery:
    """Filter, clean and score the feed, and publish the records to a topic."""
    return collectors.collect_to_topic(
        given.feed(), given.collector(), given.topic(), given.run()
    )


@_register_command(
    COLLECTOR_OPTIONS, PUBLISH_STREAM_OPTIONS, HISTORY_OPTION, TOPIC_OPTION
)
def collect_both(given: Arguments) -> StreamingQuery:
    """Filter, clean and score the feed once, and write to both a JSON-lines directory and a topic."""
    return collectors.collect_both(
        given.feed(), given.collector(), given.history(), given.topic(), given.run()
    )


@_register_command(COLLECTOR_OPTIONS, APPEND_STREAM_OPTIONS, TABLE_OPTION)
def collect_unique(given: Arguments) -> StreamingQuery:
    """Filter, clean and score the feed, and write the deduplicated statuses to a table."""
    return collectors.collect_unique(
        given.feed(), given.collector(), given.table(HourTable), given.run()
    )


@_register_command(
    HISTORY_OPTION,
    WINDOWING_OPTIONS,
    option("--output", "new folder for all windows as Parquet", default=None),
)
def offline(given: Arguments) -> DataFrame | None:
    """Print the latest historical windows and a summary of the sentiment class counts."""
    windows = analyze_history(given.history(), given.windowing())
    return select_metrics(windows, "_batch") if given.values.output else None


@_register_command(
    HISTORY_OPTION, MODELS_OPTION, PENALTY_OPTIONS, WINDOWING_OPTIONS, OUTPUT_OPTIONS
)
def train(given: Arguments) -> DataFrame:
    """Fit the three count models on historical data, save them, and report their coefficients and errors."""
    windows = given.history_windows()
    models = count_models.fit_linear(windows, given.penalty())
    count_models.save_models(
        given.spark, models, given.values.models, given.windowing()
    )
    return count_models.describe_linear(windows, models)


@_register_command(ARCHIVE_OPTION, MODELS_OPTION, WINDOWING_OPTIONS, OUTPUT_OPTIONS)
def predict(given: Arguments) -> DataFrame:
    """Compute predictions and residuals for every archived window using saved models."""
    return count_models.compute_residuals(
        window_totals(given.archive(), given.windowing()), given.models()
    )


@_register_command(
    LIVE_OPTIONS,
    option("--models", "folder of saved count models, to predict with", default=None),
    option("--history", "folder of JSON-lines records, to compare with", default=None),
    option(
        "--emit",
        "the windows to emit after a trigger",
        choices=["all", "changes", "closed"],
        default="all",
    ),
    *_SINK_OPTIONS,
)
def live(given: Arguments) -> StreamingQuery:
    """Stream window metrics from the topic, optionally with historical means and predictions from saved models."""
    job = LiveJob(
        given.models() if given.values.models else None,
        Baseline.of(given.history_windows()) if given.values.history else None,
        given.windowing(),
    )
    emit = {
        "all": job.emit_all,
        "changes": job.emit_changes,
        "closed": job.emit_closed,
    }[given.values.emit]
    return emit(given.messages(), _build_sink(given, given.values.emit), given.run())


@_register_command(HISTORY_OPTION, LIVE_OPTIONS, *_SINK_OPTIONS)
def compare(given: Arguments) -> StreamingQuery:
    """Analyze and train on historical data, then compare each live window with its prediction and the historical mean."""
    return compare_with_history(
        given.history(),
        given.messages(),
        _build_sink(given),
        given.run(),
        given.windowing(),
    )


@_register_command(HISTORY_OPTION, LIVE_OPTIONS, TABLE_OPTION)
def watch_alerts(given: Arguments) -> StreamingQuery:
    """Maintain a table of live windows whose class counts are far above the historical means."""
    baseline = Baseline.of(given.history_windows())
    return monitors.raise_alerts(
        given.live_windows(), baseline, given.table(DayTable), given.run()
    )


@_register_command(HISTORY_OPTION, LIVE_OPTIONS, TABLE_OPTION)
def watch_bands(given: Arguments) -> StreamingQuery:
    """Maintain a table of live counts with prediction bands derived from historical models and residuals."""
    bands = count_models.PredictionBands.fit(given.history_windows())
    return monitors.monitor_bands(
        given.live_windows(), bands, given.table(DayTable), given.run()
    )


@_register_command(HISTORY_OPTION, LIVE_OPTIONS, TABLE_OPTION)
def watch_same_hour(given: Arguments) -> StreamingQuery:
    """Maintain a table comparing live windows with the historical means for the same hour of day."""
    return monitors.compare_by_hour(
        given.live_windows(),
        given.history_windows(),
        given.table(DayTable),
        given.run(),
    )


@_register_command(LIVE_OPTIONS, TABLE_OPTION)
def watch_turns(given: Arguments) -> StreamingQuery:
    """Maintain a table of sentiment reversals in the live stream."""
    return monitors.monitor_sentiment_reversals(
        given.live_windows(), given.table(SnapshotTable).replace, given.run()
    )


@_register_command(HISTORY_OPTION, LIVE_OPTIONS, TABLE_OPTION)
def watch_errors(given: Arguments) -> StreamingQuery:
    """Maintain a table of daily prediction errors for the historical models and the historical mean baseline."""
    history_windows = given.history_windows()
    sink = given.table(SnapshotTable).replace
    models = count_models.fit_linear(history_windows)
    baseline = Baseline.of(history_windows)
    return monitors.monitor_prediction_error(
        given.live_windows(), models, baseline, sink, given.run()
    )


@_register_command(LIVE_OPTIONS, TABLE_OPTION)
def watch_health(given: Arguments) -> StreamingQuery:
    """Maintain a table of hourly counts of malformed and late messages."""
    return monitors.monitor_topic_health(
        given.messages(), given.table(DayTable), given.run(), given.windowing()
    )


@_register_command(LIVE_OPTIONS, TABLE_OPTION)
def watch_board(given: Arguments) -> StreamingQuery:
    """Append a snapshot of the latest windows to a table after every trigger, recording what was displayed."""
    sink = given.table(AppendTable).append
    return monitors.emit_board_snapshots(
        given.messages(), sink, given.run(), windowing=given.windowing()
    )


@_register_command(HISTORY_OPTION, LIVE_OPTIONS, MODELS_OPTION, TABLE_OPTION)
def retrain_daily(given: Arguments) -> StreamingQuery:
    """Maintain a table of live counts with predictions from models that are retrained and saved daily."""
    models = DailyModels(
        given.history_windows(), AppendTable(given.spark, given.values.models)
    )
    sink = given.table(SnapshotTable).replace
    return predict_with_daily_models(
        given.messages(), models, sink, given.run(), given.windowing()
    )


@_register_command(
    LIVE_OPTIONS,
    TABLE_OPTION,
    option("--length", "length of a sliding window in seconds", type=int, default=300),
)
def tally_sliding(given: Arguments) -> StreamingQuery:
    """Maintain a table of sliding window totals, using the base window length as the slide interval."""
    table = given.table(DayTable)
    return tallies.tally_sliding(
        given.messages(), table, given.run(), given.values.length, given.windowing()
    )


@_register_command(LIVE_OPTIONS, PHRASE_OPTIONS, TABLE_OPTION)
def tally_subjects(given: Arguments) -> StreamingQuery:
    """Maintain a table of per-subject window totals from the topic."""
    table = given.table(DayTable)
    return tallies.aggregate_topic_subjects(
        given.messages(), given.tracker(), table, given.run(), given.windowing()
    )


@_register_command(COLLECTOR_OPTIONS, STREAM_OPTIONS, WINDOWING_OPTIONS, TABLE_OPTION)
def tally_feed_subjects(given: Arguments) -> StreamingQuery:
    """Maintain a table of per-subject window totals directly from the raw feed."""
    table = given.table(DayTable)
    return tallies.tally_feed_subjects(
        given.feed(), given.collector(), table, given.run(), given.windowing()
    )


@_register_command(LIVE_OPTIONS, TABLE_OPTION)
def tally_hashtags(given: Arguments) -> StreamingQuery:
    """Maintain a table of counters for each day's most frequent hashtags."""
    return tallies.tally_hashtags(
        given.messages(), FrequentHashtags(), given.table(DayTable), given.run()
    )


@_register_command(TABLE_OPTION, OUTPUT_OPTIONS)
def subject_bursts(given: Arguments) -> DataFrame:
    """Detect bursts in post volume from a table of subject totals."""
    return bursts(given.table(DayTable).read())


@_register_command(
    TABLE_OPTION, HISTORY_OPTION, PHRASE_OPTIONS, WINDOWING_OPTIONS, OUTPUT_OPTIONS
)
def subject_compare(given: Arguments) -> DataFrame:
    """Compare the windows in a table of subject totals with each subject's historical means."""
    baseline = compute_subject_baseline(
        given.history().records(with_text=True), given.tracker(), given.windowing()
    )
    return baseline.compare(given.table(DayTable).read(), ["subject", "start"])


@_register_command(TABLE_OPTION, OUTPUT_OPTIONS)
def frequent_hashtags(given: Arguments) -> DataFrame:
    """Report each day's most frequent hashtags from a table of hashtag counters."""
    return FrequentHashtags().report(given.table(DayTable).read())


@_register_command(TOPIC_OPTION, APPEND_STREAM_OPTIONS, TABLE_OPTION)
def archive_topic(given: Arguments) -> StreamingQuery:
    """Decode the topic from the earliest offset into a typed table, quarantining malformed messages."""
    return collectors.archive_topic(
        given.messages(Start.EARLIEST), given.table(RecordTable), given.run()
    )


@_register_command(
    TOPIC_OPTION,
    PUBLISH_STREAM_OPTIONS,
    option("--target", "the topic to publish to, given like --topic"),
    option(
        "--memory",
        "seconds for which a payload is remembered",
        type=int,
        default=resends.DEDUP_WINDOW_SECONDS,
    ),
)
def drop_resends(given: Arguments) -> StreamingQuery:
    """Forward the topic from the earliest offset to a target topic, dropping duplicates resent by producers."""
    target_topic = open_topic(given.spark, given.values.target)
    run_config = given.run()
    state_table = SnapshotTable(given.spark, f"{run_config.checkpoint}/payloads")
    return resends.drop_resends(
        given.messages(Start.EARLIEST),
        target_topic,
        state_table,
        run_config,
        given.values.memory,
    )


@_register_command(HISTORY_OPTION, TABLE_OPTION)
def load_history(given: Arguments) -> None:
    """Load new history lines into a typed table, quarantining malformed lines."""
    upkeep.load_history(given.history(), given.table(RecordTable))


@_register_command(HISTORY_OPTION, WINDOWING_OPTIONS, TABLE_OPTION)
def refresh_windows(given: Arguments) -> None:
    """Merge new history lines into a table of window totals."""
    upkeep.refresh_windows(given.history(), given.table(DayTable), given.windowing())


@_register_command(
    HISTORY_OPTION,
    WINDOWING_OPTIONS,
    TABLE_OPTION,
    option("--window-table", "folder of the table of window totals"),
)
def follow_history(given: Arguments) -> None:
    """Do both load-history and refresh-windows, while collectors go on appending to their files."""
    window_table = DayTable(given.spark, given.values.window_table)
    upkeep.follow_history(
        given.history(), given.table(RecordTable), window_table, given.windowing()
    )


@_register_command(HISTORY_OPTION, TOPIC_OPTION, WINDOWING_OPTIONS, TABLE_OPTION)
def serve_windows(given: Arguments) -> None:
    """Upsert historical and live windows into the serving table, with historical windows taking precedence."""
    live_records = decode_records(given.topic().read(), "payload")
    upkeep.upsert_serving_table(
        given.history().records(),
        live_records,
        given.table(DayTable),
        given.windowing(),
    )


@_register_command(ARCHIVE_OPTION, SCORER_OPTIONS, TABLE_OPTION)
def rescore(given: Arguments) -> None:
    """Overwrite a table with the rescored archive, including each post's old and new sentiment class."""
    upkeep.rescore(given.archive(), given.scorer(), given.table(SnapshotTable))


@_register_command(ARCHIVE_OPTION, TOPIC_OPTION)
def replay_archive(given: Arguments) -> None:
    """Publish the archive to a topic so that streaming jobs can run on historical records."""
    given.topic().publish(
        to_messages(given.archive(), key="record_id"), new_write_token()
    )


@_register_command(ARCHIVE_OPTION, TABLE_OPTION)
def learn_lexicon(given: Arguments) -> None:
    """Learn word valences from the archive's scores and store them as a table that --lexicon accepts."""
    given.table(SnapshotTable).replace(
        to_lexicon(learn_valences(given.archive())), new_write_token()
    )


@_register_command(TABLE_OPTION, OUTPUT_OPTIONS)
def show(given: Arguments) -> DataFrame:
    """Show the current rows of any table written by a job."""
    return given.table(open_table).read()


@_register_command(
    option("--name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="NAME"),
    option("--data", "folder that holds the input tables"),
    key_value_option(
        "--set",
        "further parameter of the query, such as test_from=2024-02-20; times are UTC",
    ),
    OUTPUT_OPTIONS,
)
def query(given: Arguments) -> DataFrame:
    """Run a named query on a dataset."""
    return run_query(
        given.spark, given.values.name, given.values.data, dict(given.values.set)
    )
