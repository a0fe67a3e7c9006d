"""Execution context for named queries: input tables and a scratch location for job output."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from moodtide.batch.offline import history_windows
from moodtide.operators.collector import Collector
from moodtide.operators.scoring import LexiconScorer
from moodtide.operators.tracking import Tracker
from moodtide.operators.windows import window_totals
from moodtide.sources.dataset import Dataset
from moodtide.sources.history import HistoryFolder
from moodtide.sources.tables import SnapshotTable, new_write_token
from moodtide.streaming.live import LiveJob
from moodtide.streaming.runner import ZERO_TRIGGER_INTERVAL, RunConfig
from moodtide.support.folder import Folder, create_scratch_folder, temporary_folder


class Workspace(Dataset):
    """A dataset with a fresh scratch folder on shared storage."""

    @cached_property
    def _scratch(self) -> Folder:
        return create_scratch_folder(self.spark)

    def place(self, name: str) -> str:
        """Return a path in the scratch folder."""
        return self._scratch / name

    def run(self, name: str = "job") -> RunConfig:
        """Return a run config that processes available input and stops. Reusing a name resumes its checkpoint."""
        return RunConfig(self.place(f"checkpoints/{name}"))

    def steady_run(self) -> RunConfig:
        """Return a run config for a stream that runs until stopped, as required for replays."""
        return replace(self.run(), interval=ZERO_TRIGGER_INTERVAL)

    @cached_property
    def tracker(self) -> Tracker:
        """The tracker for the dataset's phrases."""
        return Tracker(self.phrases())

    @cached_property
    def scorer(self) -> LexiconScorer:
        """The basic scorer, using the dataset's lexicon."""
        return LexiconScorer(self.lexicon())

    @cached_property
    def collector(self) -> Collector:
        """The collector for English statuses, using the dataset's phrases and lexicon."""
        return Collector(self.tracker, self.scorer)

    @contextmanager
    def history_folder(self) -> Iterator[HistoryFolder]:
        """Yield the history as a temporary folder of JSON-lines files, in the collectors' output format."""
        with temporary_folder(self.spark) as folder:
            history = HistoryFolder(self.spark, folder.path)
            history.append_lines(self.history().lines(), new_write_token())
            yield history

    def history_windows(self) -> DataFrame:
        """Return the history's window totals, materialized for reuse."""
        return history_windows(self.history())

    def archive_windows(self) -> DataFrame:
        """Return the archive's window totals."""
        return window_totals(self.archive())

    def final_board(self, job: LiveJob, messages: DataFrame) -> DataFrame:
        """Run a live job until the stream is consumed and return the final snapshot of all windows."""
        snapshot_table = SnapshotTable(self.spark, self.place("board"))
        job.emit_all(messages, snapshot_table.replace, self.run()).awaitTermination()
        return snapshot_table.read()
