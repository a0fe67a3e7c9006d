"""Test that on empty tables each query returns its fixed rows or none, or raises if it requires training history."""

import pytest

from moodtide.models.count_models import EmptyHistoryError
from moodtide.plans.catalog import QUERIES

QUERIES_REQUIRING_HISTORY = {
    "feed_to_comparison",
    "fit_count_models",
    "live_predict_counts",
    "live_prediction_bands",
    "live_prediction_error",
    "live_vs_history",
    "predict_from_saved_models",
}
FIXED_ROW_COUNTS = {
    "clipped_baseline": 3,
    "history_count_summary": 5,
    "lateness_sweep": 6,
    "learned_lexicon_accuracy": 2,
    "sentiment_distribution_drift": 16,
    "window_feature_correlations": 15,
}


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_REQUIRING_HISTORY))
def test_query_returns_expected_row_count(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_HISTORY))
def test_query_raises_empty_history_error(spark, empty_dir, name):
    with pytest.raises(EmptyHistoryError):
        QUERIES[name](spark, empty_dir)
