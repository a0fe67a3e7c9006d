"""Tests that existing checkpoints, tables and saved models reject a changed window length or neutral band."""

import pytest
from pyspark.errors import StreamingQueryException

from moodtide.batch.upkeep import serve_windows
from moodtide.models.count_models import CountModel, load_models, save_models
from moodtide.operators.windows import Windowing, window_totals
from moodtide.plans.workspace import Workspace
from moodtide.sources.tables import AppendTable, DayTable
from moodtide.streaming.live import LiveJob
from moodtide.streaming.tallies import tally_sliding

CHANGED_SETTINGS_CASES = {
    "window_length of 30, not 60": Windowing(seconds=60),
    "neutral_band of 0.1": Windowing(neutral_band=0.2),
}


@pytest.fixture
def work(spark, awkward_dir) -> Workspace:
    return Workspace(spark, awkward_dir)


@pytest.mark.parametrize("emit", [LiveJob.emit_all, LiveJob.emit_closed])
def test_checkpoint_rejects_incompatible_settings(work, emit):
    def run_job(windowing: Windowing) -> None:
        emit(
            LiveJob(windowing=windowing),
            work.message_stream(),
            lambda *_: None,
            work.run(),
        ).awaitTermination()

    run_job(Windowing())
    run_job(Windowing(lateness_seconds=20))
    for expected_error, changed_windowing in CHANGED_SETTINGS_CASES.items():
        with pytest.raises(ValueError, match=expected_error):
            run_job(changed_windowing)


def test_tables_reject_incompatible_settings(work):
    day_table = DayTable(work.spark, work.place("merged"))
    append_table = AppendTable(work.spark, work.place("appended"))
    for write in (
        lambda df: serve_windows(df, "live", day_table),
        lambda df: append_table.append(df, "token"),
    ):
        write(window_totals(work.archive()))
        for expected_error, changed_windowing in CHANGED_SETTINGS_CASES.items():
            with pytest.raises(ValueError, match=expected_error):
                write(window_totals(work.archive(), changed_windowing))


def test_sliding_aggregation_rejects_changed_span_with_new_checkpoint(work):
    table = DayTable(work.spark, work.place("sliding"))
    tally_sliding(work.message_stream(), table, work.run(), 60).awaitTermination()
    with pytest.raises(StreamingQueryException, match="span of 60, not 90"):
        tally_sliding(
            work.message_stream(), table, work.run("new"), 90
        ).awaitTermination()


def test_load_models_rejects_incompatible_settings(work):
    save_models(work.spark, {"pos": CountModel(1.0)}, work.place("models"))
    for expected_error, changed_windowing in CHANGED_SETTINGS_CASES.items():
        with pytest.raises(ValueError, match=expected_error):
            load_models(work.spark, work.place("models"), changed_windowing)
