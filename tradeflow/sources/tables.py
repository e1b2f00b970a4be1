"""Batch and streaming scans of the stored tables with declared schemas.

Every read names its schema, so nothing is inferred and a stream can be
started over the same folder.  Column pruning and filter pushdown reach the
Parquet scan because every job selects and filters declaratively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table as a batch DataFrame with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None,
                 file_name: str | None = None) -> DataFrame:
    """Read a landing folder of Parquet files of one table's layout as a stream.

    ``file_name`` picks matching files only (a glob on the file name), so one
    stored file inside a shared folder can be streamed too.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(folder)


def stream_stored_table(spark: SparkSession, base_dir: str, name: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one stored table (``<base_dir>/<name>.parquet``), which may be one file or a folder of files.

    The braces make the path a pattern with one match: Spark streams a plain path only if it is a folder.
    """
    return stream_table(spark, table_path(base_dir, f"{{{name}}}"), name, max_files_per_trigger)


def trade_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_log")


def feed_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_frames")


def raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_records")


def mirror_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mirror_records")


def bar_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bar_records")


def partial_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "partial_bars")
