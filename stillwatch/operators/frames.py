"""Jobs over clean frames that need only keys and times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.operators.sequence import with_next, with_position

# Frame numbers per ordering bucket: bounds the rows one window task ranks.
BUCKET_FRAMES = 4096
MICROS_PER_HOUR = 3_600_000_000


def frame_bucket(col: str = "frame_no", width: int = BUCKET_FRAMES):
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def hour_start(ts: str = "ts"):
    """The UTC hour a timestamp falls in, independent of the session time zone."""
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def number_frames(clean: DataFrame) -> DataFrame:
    """seq: zero-based position of a clean frame in its camera by ts (nulls last), then frame_no."""
    ts_null = F.col("ts").isNull()
    bucket = F.struct(
        ts_null.alias("n"),
        F.when(ts_null, F.floor(F.col("frame_no") / F.lit(BUCKET_FRAMES))).otherwise(
            F.floor(F.unix_micros(F.col("ts")) / F.lit(MICROS_PER_HOUR))
        ).alias("b"),
    )
    keys = clean.select("camera_id", "frame_no", "ts")
    return with_position(
        keys,
        ["camera_id"],
        [F.col("ts").asc_nulls_last(), F.col("frame_no").asc()],
        bucket,
        name="seq",
    ).select("camera_id", "frame_no", "ts", "seq")


def cap_frames(clean: DataFrame, cap: int = 100) -> DataFrame:
    """Frames numbered 0 to ``cap`` inclusive, per camera: one capture run."""
    return clean.where((F.col("frame_no") >= 0) & (F.col("frame_no") <= cap))


def frame_gaps(clean: DataFrame) -> DataFrame:
    """Maximal runs of frame numbers missing between a camera's first and last clean frame."""
    keys = clean.select("camera_id", "frame_no")
    nxt = with_next(keys, ["camera_id"], "frame_no", frame_bucket(), name="next_no")
    return nxt.where(F.col("next_no") > F.col("frame_no") + 1).select(
        "camera_id",
        (F.col("frame_no") + 1).alias("gap_from"),
        (F.col("next_no") - 1).alias("gap_to"),
        (F.col("next_no") - F.col("frame_no") - 1).alias("missing"),
    )


def frame_digests(clean: DataFrame) -> DataFrame:
    """MD5, byte count and 'HxWxC' shape of each clean frame."""
    return clean.select(
        "camera_id",
        "frame_no",
        F.md5("data").alias("md5"),
        F.length("data").cast("long").alias("n_bytes"),
        F.concat_ws("x", F.col("height").cast("string"), F.col("width").cast("string"), F.col("channels").cast("string")).alias(
            "shape"
        ),
    )


def camera_registry_check(cameras: DataFrame, clean: DataFrame) -> DataFrame:
    """Registry against frames: unregistered senders, silent cameras, shape mismatches."""
    reg = cameras.select(
        "camera_id",
        F.col("width").alias("reg_w"),
        F.col("height").alias("reg_h"),
        F.col("channels").alias("reg_c"),
        F.lit(True).alias("in_registry"),
    )
    shapes = clean.groupBy("camera_id", "width", "height", "channels").agg(F.count(F.lit(1)).alias("n"))
    with_reg = shapes.join(reg, "camera_id", "left")
    per_cam = with_reg.groupBy("camera_id").agg(
        F.sum("n").alias("frames"),
        F.count(F.lit(1)).cast("int").alias("shapes"),
        F.max(
            F.when(
                F.col("in_registry"),
                ~(
                    F.col("width").eqNullSafe(F.col("reg_w"))
                    & F.col("height").eqNullSafe(F.col("reg_h"))
                    & F.col("channels").eqNullSafe(F.col("reg_c"))
                ),
            )
        ).alias("shape_mismatch"),
    )
    out = reg.select("camera_id", "in_registry").join(per_cam, "camera_id", "full")
    return out.select(
        "camera_id",
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        F.coalesce("frames", F.lit(0)).cast("long").alias("frames"),
        F.coalesce("shapes", F.lit(0)).cast("int").alias("shapes"),
        "shape_mismatch",
    )


def row_digest():
    """A 128-bit digest of a whole frames row: equal rows, nulls included, give equal digests.

    The scalar columns are serialised as JSON (nulls explicit, times in microseconds), the bytes
    by their own MD5, so
    counting distinct digests moves 16 bytes per row instead of the pixels.
    """
    fields = [
        F.col("camera_id"),
        F.col("frame_no"),
        F.unix_micros("ts").alias("ts"),
        F.col("height"),
        F.col("width"),
        F.col("channels"),
        F.col("dtype"),
    ]
    scalars = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    pixels = F.coalesce(F.md5("data"), F.lit("null"))
    return F.md5(F.concat_ws("|", scalars, pixels))


def feed_quality_report(frames: DataFrame, clean: DataFrame, rejected: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per-camera health of the stored frames.

    Every part is a per-camera aggregate (combined map-side), so the joins
    below are between tables with one row per camera.
    """
    raw = frames.where(F.col("camera_id").isNotNull())
    arrived = raw.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("frame_no").alias("keys"),
    )
    distinct = (
        raw.select("camera_id", row_digest().alias("_d"))
        .groupBy("camera_id")
        .agg(F.countDistinct("_d").alias("distinct_rows"))
    )
    good = clean.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("clean_frames"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    bad = rejected.where(F.col("camera_id").isNotNull()).groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )
    missing = gaps.groupBy("camera_id").agg(F.sum("missing").alias("missing_frames"))
    out = arrived.join(distinct, "camera_id", "left").join(good, "camera_id", "left")
    out = out.join(bad, "camera_id", "left").join(missing, "camera_id", "left")
    return out.select(
        "camera_id",
        F.col("n_rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        F.col("keys").cast("long"),
        F.coalesce("clean_frames", F.lit(0)).cast("long").alias("clean_frames"),
        F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
        F.coalesce("missing_frames", F.lit(0)).cast("long").alias("missing_frames"),
        "first_ts",
        "last_ts",
    )


def camera_frame_rates(clean_keys: DataFrame, cameras: DataFrame) -> DataFrame:
    """Measured frame rate of each camera from its capture times, against the registry's declared fps."""
    timed = clean_keys.where(F.col("ts").isNotNull())
    per = timed.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("frames"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    span = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1e6)
    per = per.withColumn("span_seconds", span)
    per = per.withColumn(
        "measured_fps", F.when(F.col("span_seconds") > 0, (F.col("frames") - 1) / F.col("span_seconds"))
    )
    reg = cameras.select("camera_id", F.col("fps").alias("declared_fps"))
    out = per.join(reg, "camera_id", "left")
    return out.select(
        "camera_id",
        F.col("frames").cast("long"),
        "first_ts",
        "last_ts",
        "span_seconds",
        "measured_fps",
        "declared_fps",
        F.when(F.col("declared_fps") > 0, F.col("measured_fps") / F.col("declared_fps")).alias("fps_ratio"),
    )


def black_frames(clean: DataFrame) -> DataFrame:
    """Clean frames whose every byte is zero (a covered lens or a dead feed), found JVM-side."""
    zeros = F.unhex(F.repeat(F.lit("00"), F.length("data")))
    return clean.where(F.col("data") == zeros).select(
        "camera_id", "frame_no", "ts", F.length("data").cast("long").alias("n_bytes")
    )
