"""Frame validation: clean frames, the quarantine side, and repeat removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch import schema as S

# Sample types the pixel jobs accept, and the bytes one sample takes.
PIXEL_DTYPE = "uint8"
SAMPLE_BYTES = {"uint8": 1, "uint16": 2}


def expected_bytes(height: Column, width: Column, channels: Column, sample_bytes: Column | int = 1) -> Column:
    """height * width * channels * sample_bytes as bigint; null on overflow."""
    hw = F.try_multiply(height.cast("long"), width.cast("long"))
    hwc = F.try_multiply(hw, channels.cast("long"))
    if isinstance(sample_bytes, int):
        sample_bytes = F.lit(sample_bytes)
    return F.try_multiply(hwc, sample_bytes.cast("long"))


def reject_reason(
    camera_id: str = "camera_id",
    frame_no: str = "frame_no",
    dtype: str = "dtype",
    height: str = "height",
    width: str = "width",
    channels: str = "channels",
    data: str = "data",
) -> Column:
    """The first rule a frame row breaks, or null when the pixel jobs can use it."""
    camera_id, frame_no, dtype = F.col(camera_id), F.col(frame_no), F.col(dtype)
    height, width, channels, data = F.col(height), F.col(width), F.col(channels), F.col(data)
    n_bytes = F.length(data).cast("long")
    return (
        F.when(camera_id.isNull() | frame_no.isNull(), F.lit("null_key"))
        .when(frame_no < 0, F.lit("negative_frame_no"))
        .when(dtype.isNull() | (dtype != F.lit(PIXEL_DTYPE)), F.lit("bad_dtype"))
        .when(
            height.isNull() | width.isNull() | (height < 1) | (width < 1) | channels.isNull() | ~channels.isin(1, 3),
            F.lit("bad_shape"),
        )
        .when(data.isNull(), F.lit("missing_data"))
        .when(F.coalesce(n_bytes != expected_bytes(height, width, channels), F.lit(True)), F.lit("length_mismatch"))
    )


def valid_frames(frames: DataFrame) -> DataFrame:
    """One clean frame per (camera_id, frame_no).

    Keeps rows that pass every rule. Of several valid rows of one key, the
    earliest ts wins (nulls last), then the smallest data in unsigned byte
    order. The choice is a min over a struct, so Spark combines map-side
    before the shuffle by key.
    """
    ok = frames.where(reject_reason().isNull())
    pick = F.min(
        F.struct(
            F.col("ts").isNull().alias("ts_null"),
            F.col("ts").alias("ts"),
            F.col("data").alias("data"),
            F.col("height").alias("height"),
            F.col("width").alias("width"),
            F.col("channels").alias("channels"),
            F.col("dtype").alias("dtype"),
        )
    ).alias("_pick")
    return ok.groupBy("camera_id", "frame_no").agg(pick).select(
        "camera_id",
        "frame_no",
        "_pick.ts",
        "_pick.height",
        "_pick.width",
        "_pick.channels",
        "_pick.dtype",
        "_pick.data",
    )


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Every frame row the pixel jobs cannot use, each copy, with its first failed rule."""
    return (
        frames.withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select(
            "camera_id",
            "frame_no",
            "ts",
            "dtype",
            "reason",
            F.length("data").cast("long").alias("data_length"),
        )
    )


def dedupe_frames(frames: DataFrame) -> DataFrame:
    """Rows equal in every column, nulls included, count once."""
    return frames.select(*S.FRAME_COLUMNS).dropDuplicates()


def clean_keys(frames: DataFrame) -> DataFrame:
    """(camera_id, frame_no, ts) of the clean frames, without moving pixel bytes.

    The clean frame of a key is its valid row with the earliest ts (nulls
    last), so its ts is the smallest valid ts of the key. The bytes are read
    only to check their length; the shuffle carries keys and times alone.
    """
    ok = frames.where(reject_reason().isNull())
    return ok.groupBy("camera_id", "frame_no").agg(F.min("ts").alias("ts"))
