"""Intermediate tables in the shared checkpoint folder, and readers for the corpus tables."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stillwatch.session import run_folder, ship_package


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table; Python workers get this package at the same time."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    The written table cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    a table that several steps use is computed once.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def wide_rows(spark: SparkSession, rows: int):
    """Python workers get at most ``rows`` rows at a time from jobs run inside, as long texts and large values need."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
