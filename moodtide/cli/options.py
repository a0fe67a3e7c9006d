"""CLI option groups and the context that builds library objects from parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moodtide.batch.offline import history_windows
from moodtide.functions.status import ENGLISH
from moodtide.models.count_models import (
    DEFAULT_PENALTY,
    CountModels,
    Penalty,
    load_models,
)
from moodtide.operators.collector import Collector
from moodtide.operators.full_rules import FullRuleScorer
from moodtide.operators.scoring import LexiconScorer, RuleScorer, Scorer
from moodtide.operators.tracking import Tracker
from moodtide.operators.windows import DEFAULT_WINDOWING, Windowing
from moodtide.sources.archive import read_archive
from moodtide.sources.feed import stream_feed, stream_feed_lines
from moodtide.sources.history import HistoryFolder
from moodtide.sources.topic import Start, Topic, open_topic
from moodtide.sources.words import (
    phrases_from_list,
    read_lexicon,
    read_modifiers,
    read_phrases,
)
from moodtide.streaming.monitors import live_windows
from moodtide.streaming.runner import ZERO_TRIGGER_INTERVAL, RunConfig

OptionGroup = Callable[[ArgumentParser], object]

_RULE_SCORERS = {"main": RuleScorer, "full": FullRuleScorer}


def option(flag: str, description: str, **kwargs) -> OptionGroup:
    """Define a single option, which is required unless it has a default."""
    if kwargs.get("default"):
        description += " (default: %(default)s)"
    return lambda parser: parser.add_argument(
        flag, help=description, required="default" not in kwargs, **kwargs
    )


def all_of(*groups: OptionGroup) -> OptionGroup:
    """Combine several option groups into one."""
    return lambda parser: [add_options(parser) for add_options in groups]


def one_of(*groups: OptionGroup) -> OptionGroup:
    """Define a mutually exclusive group in which exactly one option is required."""
    return lambda parser: all_of(*groups)(
        parser.add_mutually_exclusive_group(required=True)
    )


def key_value_option(flag: str, description: str) -> OptionGroup:
    """Define a repeatable NAME=VALUE option."""

    def assignment(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return option(
        flag,
        description,
        type=assignment,
        action="append",
        metavar="NAME=VALUE",
        default=[],
    )


def _stream_options(every: str) -> OptionGroup:
    return all_of(
        option(
            "--checkpoint",
            "shared folder for the job's progress; the same one resumes the job",
        ),
        option("--every", "time from one trigger to the next", default=every),
        option(
            "--once",
            "work off what has arrived and end",
            action="store_true",
            default=False,
        ),
        option(
            "--state-partitions",
            "most partitions for the state, at the first start",
            type=int,
            default=None,
        ),
        key_value_option(
            "--source-option",
            "option of Spark's source, such as maxFilesPerTrigger=100",
        ),
    )


ARCHIVE_OPTION = option("--archive", "Parquet table of scored posts")
HISTORY_OPTION = option("--history", "folder of JSON-lines records")
MODELS_OPTION = option("--models", "folder of the count models")
TABLE_OPTION = option("--table", "folder of the table")
TOPIC_OPTION = option(
    "--topic", "kafka://HOST:PORT/NAME, or a folder that stands in for the broker"
)
ROWS_OPTION = option("--rows", "rows to print", type=int, default=20)
OUTPUT_OPTIONS = all_of(
    option(
        "--output",
        "new folder for the result as Parquet; without it, print",
        default=None,
    ),
    ROWS_OPTION,
)

WINDOWING_OPTIONS = all_of(
    option(
        "--window",
        "window length in seconds",
        type=int,
        default=DEFAULT_WINDOWING.seconds,
    ),
    option(
        "--lateness",
        "seconds that a closing window waits",
        type=int,
        default=DEFAULT_WINDOWING.lateness_seconds,
    ),
    option(
        "--neutral-band",
        "scores up to this size are neutral",
        type=float,
        default=DEFAULT_WINDOWING.neutral_band,
    ),
)
PENALTY_OPTIONS = all_of(
    option(
        "--strength",
        "strength of the elastic-net penalty",
        type=float,
        default=DEFAULT_PENALTY.strength,
    ),
    option(
        "--l1-share",
        "share of the penalty that is L1",
        type=float,
        default=DEFAULT_PENALTY.l1_share,
    ),
)
PHRASE_OPTIONS = one_of(
    option(
        "--phrases", "Parquet table of tracked phrases and their subjects", default=None
    ),
    option(
        "--track",
        "tracked phrases, each its own subject",
        nargs="+",
        metavar="PHRASE",
        default=None,
    ),
)
SCORER_OPTIONS = all_of(
    option(
        "--lexicon",
        "Parquet table, learned lexicon, or tab-separated .txt or .tsv file",
    ),
    option(
        "--rules",
        "scoring rules on top of the lexicon",
        choices=["none", *_RULE_SCORERS],
        default="none",
    ),
    option(
        "--modifiers",
        "Parquet table of negators, boosters and dampeners, for the rules",
        default=None,
    ),
)
STREAM_OPTIONS = _stream_options(every=ZERO_TRIGGER_INTERVAL)
# Append jobs write a directory of files per trigger. Publishing latency must stay within the allowed lateness.
APPEND_STREAM_OPTIONS = _stream_options(every="1 minute")
PUBLISH_STREAM_OPTIONS = _stream_options(every="5 seconds")
FEED_OPTIONS = all_of(
    option("--feed", "folder that raw statuses arrive in"),
    option(
        "--time-format",
        "Spark pattern of the times in JSON; by default ISO or the feed's own",
        default=None,
    ),
)
COLLECTOR_OPTIONS = all_of(
    FEED_OPTIONS,
    option(
        "--feed-format",
        "format of the feed's files",
        choices=["parquet", "json"],
        default="parquet",
    ),
    option("--languages", "language codes to keep", nargs="+", default=list(ENGLISH)),
    PHRASE_OPTIONS,
    SCORER_OPTIONS,
)
LIVE_OPTIONS = all_of(
    TOPIC_OPTION,
    option(
        "--start",
        "where to begin at the first start",
        choices=list(map(str, Start)),
        default=str(Start.LATEST),
    ),
    STREAM_OPTIONS,
    WINDOWING_OPTIONS,
)


@dataclass(frozen=True)
class Arguments:
    """A command's Spark session and parsed arguments (``values``). Each method builds an object from its options."""

    spark: SparkSession
    values: Namespace

    def archive(self) -> DataFrame:
        return read_archive(self.spark, self.values.archive)

    def history(self) -> HistoryFolder:
        return HistoryFolder(self.spark, self.values.history)

    def history_windows(self) -> DataFrame:
        return history_windows(self.history(), self.windowing())

    def table[T](self, table_factory: Callable[[SparkSession, str], T]) -> T:
        return table_factory(self.spark, self.values.table)

    def topic(self) -> Topic:
        return open_topic(self.spark, self.values.topic)

    def windowing(self) -> Windowing:
        return Windowing(
            self.values.window, self.values.lateness, self.values.neutral_band
        )

    def models(self) -> CountModels:
        return load_models(self.spark, self.values.models, self.windowing())

    def penalty(self) -> Penalty:
        return Penalty(self.values.strength, self.values.l1_share)

    def tracker(self) -> Tracker:
        if self.values.track:
            return Tracker(phrases_from_list(self.spark, self.values.track))
        return Tracker(read_phrases(self.spark, self.values.phrases))

    def scorer(self) -> Scorer:
        lexicon = read_lexicon(self.spark, self.values.lexicon)
        if self.values.rules == "none":
            return LexiconScorer(lexicon)
        if not self.values.modifiers:
            raise ValueError(f"--rules {self.values.rules} needs --modifiers")
        return _RULE_SCORERS[self.values.rules](
            lexicon, read_modifiers(self.spark, self.values.modifiers)
        )

    def collector(self) -> Collector:
        return Collector(self.tracker(), self.scorer(), self.values.languages)

    def run(self) -> RunConfig:
        interval = None if self.values.once else self.values.every
        return RunConfig(self.values.checkpoint, interval, self.values.state_partitions)

    def feed(self) -> DataFrame:
        options = dict(self.values.source_option)
        return stream_feed(
            self.spark,
            self.values.feed,
            self.values.feed_format,
            options,
            self.values.time_format,
        )

    def feed_lines(self) -> DataFrame:
        return stream_feed_lines(
            self.spark,
            self.values.feed,
            self.values.time_format,
            dict(self.values.source_option),
        )

    def messages(self, start: Start | None = None) -> DataFrame:
        topic = open_topic(
            self.spark, self.values.topic, dict(self.values.source_option)
        )
        return topic.stream(start or self.values.start, self.values.checkpoint)

    def live_windows(self) -> DataFrame:
        return live_windows(self.messages(), self.windowing())
