"""Queries on the JSON Lines history: window metrics, baselines, data quality, and derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, sha1, substring_index, xxhash64

from moodtide.batch.offline import analyze_history
from moodtide.batch.upkeep import load_history, refresh_windows, upsert_serving_table
from moodtide.operators import baselines, distributions
from moodtide.operators.quality import build_file_report
from moodtide.operators.records import decode_records
from moodtide.operators.trends import find_outages
from moodtide.operators.windows import select_metrics, window_totals
from moodtide.plans.workspace import Workspace
from moodtide.sources.history import HistoryFolder
from moodtide.sources.record_table import RecordTable
from moodtide.sources.tables import DayTable
from moodtide.support.folder import Folder, temporary_folder


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_totals(Workspace(spark, data_dir).history().records())


def history_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the offline job on the history folder to compute sentiment statistics and class counts per window."""
    with Workspace(spark, data_dir).history_folder() as history:
        return select_metrics(analyze_history(history), "_batch")


def history_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, minimum and maximum of historical per-window class counts."""
    return baselines.summarize_counts(_windows(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline class counts excluding outlier windows, so news-driven spikes do not inflate them."""
    return baselines.clipped_baseline(_windows(spark, data_dir))


def window_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the count models' features and labels over historical windows."""
    return distributions.compute_feature_correlations(_windows(spark, data_dir))


def sentiment_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between live scores and the history used to fit the baseline and models."""
    ws = Workspace(spark, data_dir)
    return distributions.drift(
        ws.history().records(), decode_records(ws.messages(), "payload")
    )


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines the offline job skips in each history file, by reason."""
    return build_file_report(Workspace(spark, data_dir).history().lines())


def collection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than ten minutes with no records in either the archive or the history."""
    ws = Workspace(spark, data_dir)
    return find_outages(
        ws.archive()
        .select("timestamp")
        .union(ws.history().records().select("timestamp"))
    )


def load_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a typed, day-partitioned table and quarantine invalid lines; return rows from both."""
    ws = Workspace(spark, data_dir)
    table = RecordTable(spark, ws.place("history"))
    load_history(ws.history(), table)
    return table.outcomes(["file_name", "line_no"], accepted="loaded")


def refresh_window_table(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Build the historical window table incrementally over several runs, each reading only new files."""
    ws = Workspace(spark, data_dir)
    table = DayTable(spark, ws.place("windows"))
    run_no_col = pmod(xxhash64("file_name"), lit(runs)).alias("run_no")
    lines = (
        ws.history()
        .lines()
        .select(run_no_col, sha1("file_name").alias("file"), "raw_line")
    )
    with temporary_folder(spark) as temp_dir:
        # Write each source file as a directory of part files, so no single task has to write a whole large file.
        lines.write.partitionBy("run_no", "file").text(temp_dir / "waiting")
        history = HistoryFolder(
            spark, Folder(spark, temp_dir / "history").create().path
        )
        for run_no in range(runs):
            if temp_dir.has(f"waiting/run_no={run_no}"):
                temp_dir.move(f"waiting/run_no={run_no}", f"history/{run_no}")
            refresh_windows(
                history, table, counted_as=substring_index("file_name", "/", 2)
            )
    return select_metrics(table.read(), "_batch", ["start", "records", "files"])


def merge_history_and_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both layers into one serving table, where historical windows override provisional live windows."""
    ws = Workspace(spark, data_dir)
    table = DayTable(spark, ws.place("windows"))
    upsert_serving_table(
        ws.history().records(), decode_records(ws.messages(), "payload"), table
    )
    return select_metrics(table.read(), leading=["start", "origin", "replaced"])
