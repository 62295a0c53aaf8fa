"""Streaming sinks: append-only Parquet with checkpoints, console and memory views, and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillwatch.sources import store


def run_to_parquet(df: DataFrame, output: str, checkpoint: str, trigger_once: bool = True, partition_by=None):
    """Append a stream to a Parquet folder with a checkpoint; returns the started query.

    Spark's file sink records committed batches in the output's metadata log,
    so a restart from the checkpoint neither loses nor repeats rows.
    """
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="1 second")
    return w.start(output)


def run_to_view(df: DataFrame, name: str, fmt: str = "memory", checkpoint: str | None = None):
    """Append a stream to a console (for viewing) or an in-memory table (for tests)."""
    w = df.writeStream.format(fmt).outputMode("append")
    if fmt == "memory":
        w = w.queryName(name)
    else:
        w = w.option("truncate", "true")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True).start()


def merge_batches(spark: SparkSession, table: str, keys: list[str], columns: list[str], prepare=None):
    """A foreachBatch function that merges each micro-batch into a versioned table by key.

    Re-running a batch merges the same rows again, which changes nothing.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        store.merge_by_key(spark, table, rows, keys, columns)

    return run


def finish(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
