"""Streaming readers over folders where sheet-row files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path``, a folder or a pattern, as a stream.

    The schema is taken from the files already present, so required columns can
    be checked before the first batch runs.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of a source folder read as a stream, whether it is one file or a folder of part files."""
    return file_stream(spark, f"{source_dir.rstrip('/')}/{table}*.parquet", max_files_per_trigger)
