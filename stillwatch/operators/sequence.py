"""Ordering within groups that stays parallel when one group is huge.

A window partitioned by camera alone puts every frame of a camera in one
task. These helpers first count rows per (group, bucket), where the bucket is
a coarse, order-preserving key, turn the small table of counts into offsets,
and then rank rows only within their bucket. The result is the exact global
position, with work spread over buckets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def with_position(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    bucket: Column,
    name: str = "pos",
) -> DataFrame:
    """Add ``name``: the zero-based position of each row within ``group`` by ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a group (for
    instance ``frame_no div 4096``); rows are ranked within buckets and offset
    by the row counts of earlier buckets.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = _null_safe_join(b, offsets, [*group, "_bucket"])
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return joined.withColumn(name, (F.col("_offset") + F.row_number().over(within) - 1).cast("long")).drop(
        "_bucket", "_offset"
    )


def with_next(
    df: DataFrame,
    group: list[str],
    value: str,
    bucket: Column,
    name: str = "next_value",
) -> DataFrame:
    """Add ``name``: the next larger ``value`` of the same group (null for the last).

    ``value`` must be unique within a group. The next value lies in the same
    bucket or in the first later non-empty one; the latter comes from a small
    per-bucket table of minima.
    """
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*group, "_bucket").orderBy(value)
    b = b.withColumn("_lead", F.lead(value).over(within))
    mins = b.groupBy(*group, "_bucket").agg(F.min(value).alias("_min"))
    later = Window.partitionBy(*group).orderBy("_bucket")
    mins = mins.select(*group, "_bucket", F.lead("_min").over(later).alias("_next_bucket_min"))
    joined = _null_safe_join(b, mins, [*group, "_bucket"])
    return joined.withColumn(name, F.coalesce("_lead", "_next_bucket_min")).drop("_bucket", "_lead", "_next_bucket_min")


def with_later_min(
    df: DataFrame,
    group: list[str],
    order: str,
    value: str,
    bucket: Column,
    name: str = "later_min",
) -> DataFrame:
    """Add ``name``: the minimum of ``value`` over rows of the group with a strictly larger integer ``order``.

    Within a bucket a range window does the work; later buckets contribute
    through a small per-bucket table of minima.
    """
    b = df.withColumn("_bucket", bucket).withColumn("_neg", -F.col(order))
    within = Window.partitionBy(*group, "_bucket").orderBy("_neg").rangeBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.min(value).over(within))
    mins = b.groupBy(*group, "_bucket").agg(F.min(value).alias("_bmin"))
    after = Window.partitionBy(*group).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    mins = mins.select(*group, "_bucket", F.min("_bmin").over(after).alias("_after"))
    joined = _null_safe_join(b, mins, [*group, "_bucket"])
    return joined.withColumn(name, F.least("_in", "_after")).drop("_bucket", "_neg", "_in", "_after")


def with_earlier_max(
    df: DataFrame, group: list[str], order: str, value: str, bucket: Column, name: str = "earlier_max"
) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over rows of the group with a strictly smaller integer ``order``."""
    turned = df.withColumns({"_order": -F.col(order), "_value": -F.col(value)})
    return with_later_min(turned, group, "_order", "_value", -bucket, name).withColumn(name, -F.col(name)).drop("_order", "_value")


def with_sum_before(
    df: DataFrame,
    group: list[str],
    order: str,
    value: str,
    bucket: Column,
    name: str = "sum_before",
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the group by ``order`` (unique per group).

    Sums run within buckets; earlier buckets contribute through a small table of bucket totals.
    """
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.coalesce(F.sum(value).over(within), F.lit(0)))
    totals = b.groupBy(*group, "_bucket").agg(F.sum(value).alias("_tot"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, "_bucket", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_before"))
    joined = _null_safe_join(b, totals, [*group, "_bucket"])
    return joined.withColumn(name, F.col("_in") + F.col("_before")).drop("_bucket", "_in", "_before")
