"""Tests for time series operators. They partition by day, so these cases exercise the day boundaries."""

from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException

from moodtide.operators import trends
from moodtide.operators.baselines import clipped_baseline
from moodtide.operators.series import smooth_exponentially, with_previous
from tests.helpers import at, collect_column, collect_rows

SPAN_SCHEMA = "subject STRING, first_at TIMESTAMP, last_at TIMESTAMP, records LONG, sum_sentiment DOUBLE"


def _make_contiguous_windows(spark, days: int):
    start_epoch = int(at("2024-03-01 12:00").timestamp())
    return spark.range(days * 2880).selectExpr(
        f"timestamp_seconds({start_epoch} + 30 * id) AS start", "id * id % 17 AS n"
    )


def test_with_previous_spans_empty_and_single_row_days(spark):
    times = [
        "1969-12-31 23:00",
        "2024-03-01 08:00",
        "2024-03-01 09:00",
        "2024-03-01 23:59",
        "2024-03-02",
        "2024-03-09",
    ]
    df = spark.createDataFrame(
        [(at(time), index) for index, time in enumerate(times)],
        "start TIMESTAMP, n INT",
    )
    lagged_df = with_previous(df, "start", ["n"]).orderBy("start").select("previous.n")
    assert collect_column(lagged_df, "n") == [None, 0, 1, 2, 3, 4]


@pytest.mark.parametrize("weight", [0.0005, 0.9])
def test_exponential_smoothing_matches_sequential_recurrence_on_full_days(
    spark, weight
):
    rows = collect_rows(
        smooth_exponentially(
            _make_contiguous_windows(spark, 3), {"n": "level"}, weight, 30
        ).orderBy("start")
    )
    expected = accumulate(
        (row["n"] for row in rows),
        lambda level, value: weight * value + (1 - weight) * level,
    )
    assert [row["level"] for row in rows] == pytest.approx(list(expected), rel=1e-9)


def test_burst_can_span_multiple_days(spark):
    windows = _make_contiguous_windows(spark, 3).selectExpr(
        "'storm' AS subject",
        "start AS first_at",
        "start AS last_at",
        "2L AS records",
        "1D AS sum_sentiment",
    )
    [burst] = collect_rows(trends.bursts(windows))
    assert burst["last_at"] - burst["first_at"] == timedelta(days=3, seconds=-30)
    assert (burst["posts"], burst["avg_sentiment"]) == (2 * 3 * 2880, 0.5)


def test_bursts_reject_windows_longer_than_session_gap(spark):
    windows = spark.createDataFrame(
        [("storm", at("10:00:00"), at("10:00:59"), 9, 0.0)], SPAN_SCHEMA
    )
    with pytest.raises(PySparkException, match="need windows that are no longer"):
        trends.bursts(windows).collect()


def test_sigma_clipping_keeps_count_at_exactly_three_stddevs(spark):
    # The positive counts have mean 3 and stddev 1. Clipping drops 1000 from the neutral counts first, then 30.
    counts = [(3, 1, 0)] * 17 + [(0, 30, 0), (6, 1000, 0)]
    rows = collect_rows(
        clipped_baseline(
            spark.createDataFrame(counts, "pos LONG, neutral LONG, neg LONG")
        )
    )
    assert [
        (row["kept_windows"], row["rounds"], row["stddev_count"]) for row in rows
    ] == [
        (19, 0, 1.0),
        (17, 2, 0.0),
        (19, 0, 0.0),
    ]
