"""Versioned Parquet tables with all-or-nothing commits.

A table is a folder of versions ``v00000001``, ``v00000002``, ... Spark's
file committer writes ``_SUCCESS`` into a version only when the whole job has
committed, so readers take the newest version that has it: they see the old
table or the whole new one, never a part. A failed write leaves an
uncommitted version that readers ignore. Old versions stay for time travel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX) and name[1:].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(name[1:]), done))
    return sorted(out)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark job has written all of a folder."""
    fs, path, jvm = _fs(spark, folder)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def current_version(spark: SparkSession, table: str) -> int | None:
    done = [v for v, ok in _versions(spark, table) if ok]
    return done[-1] if done else None


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of a table, or None when there is none."""
    v = current_version(spark, table)
    return None if v is None else spark.read.parquet(version_path(table, v))


def commit(spark: SparkSession, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table's next version and return it as read back.

    Rows are first brought together by ``partition_by``, in parts of about equal size, so that the number of
    files follows the size of the data and not the number of tasks.
    """
    versions = _versions(spark, table)
    nxt = (versions[-1][0] + 1) if versions else 1
    path = version_path(table, nxt)
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def _empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def replace_where(
    spark: SparkSession, table: str, rows: DataFrame, predicate: Column, columns: list[str], partition_by=None
) -> DataFrame:
    """New version: the current rows outside ``predicate``, plus ``rows``."""
    rows = rows.select(*columns)
    cur = read_current(spark, table)
    base = _empty_like(spark, rows) if cur is None else cur.select(*columns).where(~F.coalesce(predicate, F.lit(False)))
    return commit(spark, table, base.unionByName(rows), partition_by)


def merge_by_key(
    spark: SparkSession, table: str, incoming: DataFrame, keys: list[str], columns: list[str], partition_by=None
) -> DataFrame:
    """New version: incoming rows replace stored rows of the same key; other keys stay.

    ``incoming`` must hold at most one row per key. The merge is a
    left-anti join plus a union, shuffled on the key.
    """
    incoming = incoming.select(*columns)
    cur = read_current(spark, table)
    if cur is None:
        merged = incoming
    else:
        cur = cur.select(*columns)
        inc_keys = incoming.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        cond = reduce(lambda a, b: a & b, [cur[k].eqNullSafe(inc_keys[f"_k_{k}"]) for k in keys])
        merged = cur.join(inc_keys, cond, "left_anti").unionByName(incoming)
    return commit(spark, table, merged, partition_by)
