"""Batch and streaming file readers with explicit schemas. Schemas are never inferred."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodtide.support.folder import Folder, escape_glob

# Spark source options, such as ``maxFilesPerTrigger``, which prevents a backlog from being read in one micro-batch.
Options = Mapping[str, str | int]


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or folder with the given schema."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    options: Options | None = None,
) -> DataFrame:
    """Stream a single file, or all existing and new files in a folder and its subfolders."""
    source = Folder(spark, path)
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("timeZone", "UTC")
        .options(**options or {})
    )
    if source.is_file():
        # The file source requires a folder or a glob pattern, so use a pattern that matches only this file.
        parent, _, name = escape_glob(source.path).rpartition("/")
        return reader.load(f"{parent}/{{{name}}}")
    return reader.option("recursiveFileLookup", True).load(escape_glob(source.path))
