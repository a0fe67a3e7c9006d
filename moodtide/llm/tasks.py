"""Helpers for running Python on executors. The package ships with the job, and tasks deserialize small batches."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import moodtide
from moodtide.support.folder import create_scratch_folder

SLICE_BYTES = 2 << 20

_ARCHIVE_NAME = "moodtide-tasks.zip"
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64

# Objects cached by the current and previous tasks in this worker process.
_current_task_cache: dict[tuple, object] = {}
_previous_task_cache: dict[tuple, object] = {}


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless the session already configures it.

    Both the JVM and Python hold each batch off-heap, and Spark's default limit is 64 MB of text.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES)
    package_dir = Path(moodtide.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark)
    folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(folder / _ARCHIVE_NAME)


def get_or_build_cached[T](factory: Callable[[Hashable], T], config: Hashable) -> T:
    """Return ``factory(config)``, cached on the worker for as long as consecutive tasks request it."""
    key = factory, config
    if key not in _current_task_cache:
        _current_task_cache[key] = _previous_task_cache.pop(key, None) or factory(
            config
        )
    return _current_task_cache[key]


def _run_with_cleanup[T](results: Iterator[T]) -> Iterator[T]:
    """Run a task and then release its memory, because the reused Python worker holds it outside the executor heap.

    Using the system allocator lets Arrow and NumPy reuse each other's freed memory.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield from results
    _previous_task_cache.clear()
    _previous_task_cache.update(_current_task_cache)
    _current_task_cache.clear()
    pa.system_memory_pool().release_unused()


def to_arrow_data_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL string to an Arrow type. A list of fields becomes a struct."""
    return to_arrow_type(DataType.fromDDL(ddl))


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to the UTF-8 bytes that tasks expect, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def batched_by[T](
    items: Iterable[T], size_func: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Yield batches of consecutive items, closing each batch once its total size reaches or exceeds ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_func(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _slice_batches[T: (pa.Array, pa.RecordBatch)](batches: Iterable[T]) -> Iterator[T]:
    for batch in batches:
        step = len(batch) // max(round(batch.nbytes / SLICE_BYTES), 1) + 1
        yield from (batch.slice(start, step) for start in range(0, len(batch), step))


def apply_slice_udf(
    column: Column,
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply a function to Arrow slices of ``column``. ``factory`` builds the function once per task."""
    prepare_session(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _run_with_cleanup(map(factory(), _slice_batches(batches)))

    return arrow_udf(apply, DataType.fromDDL(result_type))(column)


def apply_text_udf(
    text: Column | str,
    factory: Callable[[], Callable[[bytes], object]],
    result_type: str,
) -> Column:
    """Apply a function to the full text of each row. ``factory`` builds the function once per task."""
    arrow_type = to_arrow_data_type(result_type)

    def build_slice_func() -> Callable[[pa.Array], pa.Array]:
        func = factory()
        return lambda texts: pa.array(
            [func(content) for content in texts.to_pylist()], arrow_type
        )

    return apply_slice_udf(text_bytes(text), build_slice_func, result_type)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator that consumes and yields row tuples."""
    prepare_session(df.sparkSession)
    arrow_type = to_arrow_data_type(schema)

    def estimate_row_size(row: tuple) -> int:
        return _ROW_BYTES + sum(
            len(value) for value in row if hasattr(value, "__len__")
        )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in _slice_batches(batches)
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in _run_with_cleanup(
            batched_by(func(rows), estimate_row_size, SLICE_BYTES)
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order_by: Iterable[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Stream each group through a generator, which gets the key and then the other columns of its rows in ``order``.

    Give ``tasks`` where a few bytes cause much work, so that Spark does not merge the partitions.
    """
    num_keys = len(keys)

    def apply(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:num_keys]):
            yield from func(key, (row[num_keys:] for row in group))

    reordered_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    partitioned_df = (
        reordered_df.repartition(num_partitions, *keys)
        if num_partitions
        else reordered_df.repartition(*keys)
    )
    return map_rows(
        partitioned_df.sortWithinPartitions(*keys, *order_by), apply, schema
    )
