"""Offline job that computes window metrics over historical data."""

from pyspark.sql import DataFrame

from moodtide.operators.baselines import summarize_counts
from moodtide.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    select_metrics,
    sort_newest_first,
    window_totals,
)
from moodtide.sources.history import History
from moodtide.support.frames import materialize

MAX_DISPLAY_WINDOWS = 50


def history_windows(
    history: History, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Materialize historical window totals so that display, summary and model fitting share a single source scan."""
    return materialize(window_totals(history.records(), windowing))


def analyze_history(
    history: History, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Print the latest windows and a summary of the class counts, and return the totals for all windows."""
    windows = history_windows(history, windowing)
    select_metrics(sort_newest_first(windows), "_batch").show(
        MAX_DISPLAY_WINDOWS, truncate=False
    )
    summarize_counts(windows).show(truncate=False)
    return windows
