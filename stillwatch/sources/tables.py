"""Readers for the stored tables, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillwatch import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table (a file or a folder of files)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream can watch for one table.

    A stream source must watch a folder or a glob; a glob of one alternative
    also lets it take a single Parquet file.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its files, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(tables_dir, name))


def read_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frames").select(*S.FRAME_COLUMNS)
