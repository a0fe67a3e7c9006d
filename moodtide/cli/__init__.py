"""Command-line interface with one subcommand per job."""

import argparse
import signal
import sys
import threading
from collections.abc import Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodtide.cli.commands import COMMANDS
from moodtide.cli.options import Arguments
from moodtide.session import build_session
from moodtide.sources.feed import UNUSABLE_LINES


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="moodtide", description="Windowed sentiment analytics for short posts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for add_options in command.options:
            add_options(subparser)
    return parser


def _warn_malformed_lines(query: StreamingQuery, last_reported_batch_id: int) -> int:
    """Print malformed JSON line counts for unreported micro-batches and return the last reported batch id."""
    for progress in query.recentProgress:
        counts = progress.observedMetrics.get(UNUSABLE_LINES)
        if progress.batchId > last_reported_batch_id and counts and any(counts):
            summary = ", ".join(
                f"{count} {reason}"
                for reason, count in counts.asDict().items()
                if count
            )
            print(
                f"Trigger {progress.batchId} had unusable lines: {summary}",
                file=sys.stderr,
            )
            last_reported_batch_id = progress.batchId
    return last_reported_batch_id


def _run_until_stopped(query: StreamingQuery) -> None:
    """Block until the query terminates. SIGINT or SIGTERM stops it, and it can resume from its checkpoint."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        last_reported_batch_id, is_terminated = -1, False
        while not (is_terminated or stop_event.is_set()):
            is_terminated = query.awaitTermination(timeout=1)
            last_reported_batch_id = _warn_malformed_lines(
                query, last_reported_batch_id
            )
        query.stop()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command to completion and return the exit code."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session(f"moodtide {args.command}")
    try:
        result = COMMANDS[args.command].run(Arguments(spark, args))
        if isinstance(result, StreamingQuery):
            _run_until_stopped(result)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        StreamingQueryException,
    ) as error:
        print(f"moodtide {args.command}: {error}", file=sys.stderr)
        return 1

    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    return 0
