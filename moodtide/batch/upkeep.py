"""Idempotent table maintenance jobs. Rerunning a job, even after an interruption, never duplicates data."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from moodtide.functions.sentiment import classify
from moodtide.operators.records import decode_records
from moodtide.operators.scoring import Scorer
from moodtide.operators.windows import (
    DEFAULT_WINDOWING,
    Windowing,
    merge_totals,
    window_totals,
)
from moodtide.sources.history import History, ReadResult
from moodtide.sources.record_table import RecordTable
from moodtide.sources.tables import DayTable, SnapshotTable, Table, new_write_token
from moodtide.support.frames import broadcast_if_small, materialize

FILES_PER_WRITE = 10_000


def _read_incremental_batches(
    history: History, table: Table, files_per_write: int, batch_key: Column
) -> Iterator[ReadResult]:
    """Read only the files that are new to ``table`` or have grown, in batches of about ``files_per_write`` files.

    Each batch contains the complete lines of its files, with ``is_new`` flagging those not yet in the table. Files
    with the same ``batch_key`` are assigned to the same batch.
    """
    tracked_files = table.source_files().toDF("file_name", "known_length", "known_line")
    joined_files = history.files().join(tracked_files, "file_name", "left")
    changed_files = materialize(
        joined_files.filter(~col("length").eqNullSafe(col("known_length")))
    )
    num_files, truncated_file = changed_files.selectExpr(
        "count(*)", "min(file_name) FILTER (WHERE length < known_length)"
    ).first()
    if truncated_file is not None:
        raise ValueError(
            f"{truncated_file} is shorter than when it was read; history files may only grow"
        )

    num_batches = math.ceil(num_files / files_per_write) or int(not table.exists())
    for batch_index in range(num_batches):
        batch_files = changed_files.filter(
            pmod(xxhash64(batch_key), lit(num_batches)) == batch_index
        ).select("file_name", "known_line")
        lines, end_offsets = history.read(
            [row.file_name for row in batch_files.collect()]
        )
        lines_with_offsets = lines.join(
            broadcast_if_small(end_offsets.join(batch_files, "file_name")), "file_name"
        )
        is_new = coalesce(col("line_no") > col("known_line"), lit(True)).alias("is_new")
        yield ReadResult(
            lines_with_offsets.filter("line_no <= last_line").select(
                *lines.columns, is_new
            ),
            end_offsets,
        )


def load_history(
    history: History, table: RecordTable, files_per_write: int = FILES_PER_WRITE
) -> None:
    """Incrementally load new records into day partitions, quarantining malformed lines and skipping blank ones."""
    for lines, end_offsets in _read_incremental_batches(
        history, table, files_per_write, col("file_name")
    ):
        new_lines = lines.filter(col("is_new") & col("raw_line").rlike(r"\S")).drop(
            "is_new"
        )
        table.store(new_lines, "raw_line", new_write_token(), source_files=end_offsets)


def refresh_windows(
    history: History,
    table: DayTable,
    windowing: Windowing = DEFAULT_WINDOWING,
    counted_as: Column | None = None,
    files_per_write: int = FILES_PER_WRITE,
) -> None:
    """Incrementally merge new records into a table of window totals.

    Merged day partitions are committed with each file's read offset, so no line is counted twice. ``files`` is the
    number of source files per window. File parts that arrive together and share a ``counted_as`` key count as one.
    """

    def merge_window_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return merge_totals(
            existing_df.unionByName(updates_df),
            ["start"],
            [F.sum("files").alias("files")],
        )

    file_key = col("file_name") if counted_as is None else counted_as
    for lines, end_offsets in _read_incremental_batches(
        history, table, files_per_write, file_key
    ):
        file_totals = window_totals(
            decode_records(lines, "raw_line"),
            windowing,
            keys=[file_key.alias("file"), "is_new"],
        )
        flagged_totals = file_totals.withColumn(
            "is_first", bool_and("is_new").over(Window.partitionBy("start", "file"))
        )
        new_totals = merge_totals(
            flagged_totals.filter("is_new"),
            ["start"],
            [count_if("is_first").alias("files")],
        )
        table.merge(
            new_totals, new_write_token(), merge_window_totals, source_files=end_offsets
        )


def follow_history(
    history: History,
    record_table: RecordTable,
    window_table: DayTable,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> None:
    """Update the typed record table and the window table. Safe to run while collectors append to their files."""
    load_history(history, record_table)
    refresh_windows(history, window_table, windowing)


def serve_windows(windows: DataFrame, origin: str, table: DayTable) -> None:
    """Upsert windows from the 'history' or 'live' layer into the serving table.

    Live windows are provisional: historical windows overwrite them, never the reverse. ``replaced`` is true
    once both layers have produced the window.
    """
    if origin not in ("history", "live"):
        raise ValueError(f"the origin must be 'history' or 'live', not {origin!r}")

    def prefer_history(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            updates_df.withColumn("is_new", lit(True))
        )
        preferred_row = max_by(
            struct(*windows.columns, "origin"),
            struct(col("origin") == "history", "is_new"),
        )
        is_replaced = bool_or("replaced") | (F.min("origin") != F.max("origin"))
        merged_df = combined_df.groupBy("start").agg(
            preferred_row.alias("winner"), is_replaced.alias("replaced")
        )
        return merged_df.select("winner.*", "replaced")

    table.merge(
        windows.withColumns({"origin": lit(origin), "replaced": lit(False)}),
        new_write_token(),
        prefer_history,
    )


def upsert_serving_table(
    history_df: DataFrame,
    live_df: DataFrame,
    table: DayTable,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> None:
    """Upsert the window totals of the records in ``live_df``, followed by those of ``history_df``."""
    serve_windows(window_totals(live_df, windowing), "live", table)
    serve_windows(window_totals(history_df, windowing), "history", table)


def rescore(archive: DataFrame, scorer: Scorer, table: SnapshotTable) -> None:
    """Overwrite ``table`` with the rescored archive, including each post's old and new sentiment class."""
    unscored = archive.select(
        "record_id", "timestamp", "text", classify(col("sentiment")).alias("old_class")
    )
    rescored = scorer.score(unscored, "text").withColumn(
        "new_class", classify(col("sentiment"))
    )
    table.replace(
        rescored.withColumnRenamed("timestamp", "created_at"), new_write_token()
    )
