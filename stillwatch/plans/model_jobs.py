"""Jobs around the background model: annotation, export, snapshots, resumption and backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.operators import annotate as an
from stillwatch.operators import background as bg
from stillwatch.operators import motion as mo
from stillwatch.operators import pixels as px
from stillwatch.params import MotionParams
from stillwatch.plans.frame_jobs import clean_frames
from stillwatch.plans.motion_jobs import detect_motion_frames, motion_records
from stillwatch.session import run_folder, tune_for_frames
from stillwatch.sources import store

WORKING = MotionParams()
RESULT_COLUMNS = ["camera_id", "frame_no", "ts", "boxes", "contours_len", "is_movement_present", "is_warmup"]


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    tune_for_frames(spark)
    return clean_frames(spark, tables_dir)


def annotate_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean frame with its movement boxes drawn in red."""
    clean = _clean(spark, tables_dir)
    rec = detect_motion_frames(clean, WORKING)
    return an.annotate_frames(clean, rec, WORKING).select(
        "camera_id", "frame_no", "height", "width", "channels", "data", "boxes_drawn"
    )


def export_annotated_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write annotated movement frames to a review folder partitioned by camera; return what was written."""
    found = motion_records(spark, tables_dir).where("is_movement_present").select("camera_id", "frame_no", "boxes")
    # Stored, so that motion is detected once however often Spark reads the verdicts.
    moving = store.commit(spark, run_folder(spark, "movement"), found)
    out = an.annotate_frames(_clean(spark, tables_dir), moving, WORKING, only_recorded=True).select(
        "camera_id",
        "frame_no",
        "ts",
        F.array("height", "width", "channels").alias("shape"),
        "data",
        "boxes",
    )
    folder = run_folder(spark, "review")
    out.hint("rebalance", "camera_id").write.mode("overwrite").partitionBy("camera_id").parquet(folder)
    back = spark.read.parquet(folder)
    return back.select(
        F.col("camera_id").cast("long"),
        "frame_no",
        F.size("boxes").cast("int").alias("boxes_drawn"),
        F.length("data").cast("long").alias("n_bytes"),
    )


def model_snapshot(clean: DataFrame, params: MotionParams = WORKING) -> DataFrame:
    """Each camera's model after its last frame: the last samples as working frames, and frames seen."""
    keys = clean.select("camera_id", "frame_no")
    keyed, _, samples = bg.sample_plan(keys, params)
    per_cam = keyed.groupBy("camera_id").agg(F.count(F.lit(1)).cast("long").alias("frames_seen"))
    total = samples.groupBy("camera_id").agg((F.max("sidx") + 1).alias("n_total"))
    last = (
        samples.join(total, "camera_id")
        .where(F.col("sidx") >= F.col("n_total") - params.n_samples)
        .select(
            "camera_id",
            "frame_no",
            (F.col("sidx") - F.greatest(F.col("n_total") - params.n_samples, F.lit(0))).cast("int").alias("slot"),
        )
    )
    picked = clean.join(last, ["camera_id", "frame_no"])
    working = px.preprocess_frames(picked.select("camera_id", "frame_no", "ts", "height", "width", "channels", "data"), params)
    return (
        working.join(last, ["camera_id", "frame_no"])
        .join(per_cam, "camera_id")
        .select("camera_id", "slot", "frame_no", "data", "frames_seen")
    )


def background_model_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save every camera's background model at the end of its frames; return the saved rows."""
    snap = model_snapshot(_clean(spark, tables_dir), WORKING)
    folder = run_folder(spark, "model-snapshot")
    snap.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def resume_motion(clean: DataFrame, split: int, params: MotionParams = WORKING, snapshot_folder: str | None = None):
    """Motion of frames numbered from ``split`` on, from a model saved over the frames before it."""
    spark = clean.sparkSession
    snap = model_snapshot(clean.where(F.col("frame_no") < split), params)
    if snapshot_folder:
        snap.write.mode("overwrite").parquet(snapshot_folder)
        snap = spark.read.parquet(snapshot_folder)
    later = clean.where(F.col("frame_no") >= split)
    return mo.motion_records(bg.run_background(later, params, mode="motion", prior=snap))


def resume_motion_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect motion from frame 60 on, starting from each camera's saved model."""
    rec = resume_motion(_clean(spark, tables_dir), 60, WORKING, run_folder(spark, "model-snapshot"))
    return rec.select("camera_id", "frame_no", "boxes", "contours_len", "is_movement_present", "is_warmup")


def utc_micros(when: dt.datetime) -> int:
    return int(when.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def backfill_rows(clean: DataFrame, from_ts: dt.datetime, to_ts: dt.datetime, params: MotionParams = WORKING) -> DataFrame:
    """Motion records of frames with from_ts <= ts < to_ts, with the full history before them.

    Frames after a camera's last in-range frame cannot change the result and
    are left out; only chunks holding in-range frames are processed.
    """
    lo, hi = F.timestamp_micros(F.lit(utc_micros(from_ts))), F.timestamp_micros(F.lit(utc_micros(to_ts)))
    marked = clean.withColumn("in_range", F.coalesce((F.col("ts") >= lo) & (F.col("ts") < hi), F.lit(False)))
    last = marked.where("in_range").groupBy("camera_id").agg(F.max("frame_no").alias("last_no"))
    bounded = marked.join(last, "camera_id").where(F.col("frame_no") <= F.col("last_no")).drop("last_no")
    out = bg.run_background(bounded, params, mode="motion", emit="in_range")
    return mo.motion_records(out)


BACKFILL_FROM = dt.datetime(2026, 3, 4)
BACKFILL_TO = dt.datetime(2026, 3, 5)


def backfill_table(clean: DataFrame, table: str, from_ts: dt.datetime, to_ts: dt.datetime) -> DataFrame:
    """Recompute a time range and replace its rows in the motion table at ``table``; returns them.

    Rows outside the range stay as they are. A table without a version starts with the range.
    """
    rows = backfill_rows(clean, from_ts, to_ts, WORKING).select(*RESULT_COLUMNS)
    lo, hi = F.timestamp_micros(F.lit(utc_micros(from_ts))), F.timestamp_micros(F.lit(utc_micros(to_ts)))
    in_range = (F.col("ts") >= lo) & (F.col("ts") < hi)
    return store.replace_where(clean.sparkSession, table, rows, in_range, RESULT_COLUMNS).where(in_range)


def backfill_motion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute 2026-03-04 (UTC) and replace those rows in a motion table."""
    return backfill_table(_clean(spark, tables_dir), run_folder(spark, "motion"), BACKFILL_FROM, BACKFILL_TO)
