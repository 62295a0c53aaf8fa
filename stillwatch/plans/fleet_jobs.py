"""Jobs over all cameras at once, whichever way their frames arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch import schema as S
from stillwatch.operators import validate as va
from stillwatch.operators.reports import normalized_site
from stillwatch.operators.sequence import with_earlier_max, with_next, with_position, with_sum_before
from stillwatch.operators.tracks import tracks
from stillwatch.params import MotionParams
from stillwatch.plans import ingest_jobs, motion_jobs
from stillwatch.session import run_folder, tune_for_frames
from stillwatch.sources import frame_files as ff
from stillwatch.sources import store
from stillwatch.sources.tables import read_frames, read_table

MOTION = ["camera_id", "frame_no", "ts", "boxes", "contours_len", "is_movement_present", "is_warmup"]


def track_moving_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow moving regions from frame to frame: what passed each camera, when, and over which part of the picture."""
    return tracks(motion_jobs.detect_motion(spark, tables_dir))


def fleet_motion(frames: DataFrame, cameras: DataFrame, base: str, params: MotionParams = MotionParams()) -> DataFrame:
    """Detect motion over the frames of all feeds together and report it for every camera.

    Frames that share a key count once, by the rule for clean frames, before any history is built; so a camera
    that sends through two feeds has one history. Writes the tables ``motion`` and ``rejected`` below ``base``.
    The report has one row for each registered camera and each camera that sent a clean frame.
    """
    spark = frames.sparkSession
    store.commit(spark, f"{base}/rejected", va.rejected_frames(frames))
    found = motion_jobs.detect_motion_frames(frames.where(va.reject_reason().isNull()), params).select(*MOTION)
    motion = store.commit(spark, f"{base}/motion", found)
    moving = F.col("is_movement_present")
    totals = motion.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(moving).alias("movement_frames"),
        F.sum("contours_len").alias("regions"),
        F.max(F.when(moving, F.col("ts"))).alias("last_movement_ts"),
    )
    report = cameras.select("camera_id", "name").join(totals, "camera_id", "full")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("frames", "movement_frames", "regions")]
    return report.select("camera_id", "name", *counts, "last_movement_ts")


def fleet_motion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One motion run over stored frames, frame files and messages, reported against the camera registry."""
    tune_for_frames(spark)
    feeds = [
        read_frames(spark, tables_dir),
        ingest_jobs.ingest_frame_files(spark, tables_dir),
        ingest_jobs.ingest_frame_messages(spark, tables_dir),
    ]
    frames = feeds[0].unionByName(feeds[1].select(*S.FRAME_COLUMNS)).unionByName(feeds[2].select(*S.FRAME_COLUMNS))
    return fleet_motion(frames, read_table(spark, tables_dir, "cameras"), run_folder(spark, "fleet-motion"))


def incidents(records: DataFrame, cameras: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Movement that a site's cameras see at about the same time, as one incident.

    Frames with movement belong together when at most ``gap_seconds`` lie between them, directly or through others;
    a camera without a site is a place of its own. Times are put in order hour by hour, so a site that is busy
    for days spreads over many tasks.
    """
    sites = cameras.select("camera_id", normalized_site().alias("site"))
    moving = records.where(F.col("is_movement_present") & F.col("ts").isNotNull()).select("camera_id", "ts")
    place = F.coalesce(F.concat(F.lit("site "), "site"), F.concat(F.lit("camera "), "camera_id"))
    rows = moving.join(sites, "camera_id", "left").withColumns({"place": place, "at": F.unix_micros("ts")})
    hour = F.floor(F.col("at") / 3_600_000_000)
    times = with_next(rows.select("place", "at").distinct(), ["place"], "at", hour, "next")
    ends = F.coalesce(F.col("next") - F.col("at") > gap_seconds * 1_000_000, F.lit(True)).cast("long")
    times = with_sum_before(times.withColumn("ends", ends), ["place"], "at", "ends", hour, "incident")
    found = rows.join(times.select("place", "at", "incident"), ["place", "at"]).groupBy("place", "incident")
    return found.agg(
        F.min(F.struct("ts", "camera_id")).alias("first"),
        F.max("ts").alias("end_ts"),
        F.first("site").alias("site"),
        F.count_distinct("camera_id").alias("cameras"),
        F.count(F.lit(1)).alias("movement_frames"),
    ).select(F.col("first.camera_id").alias("first_camera_id"), F.col("first.ts").alias("start_ts"), "end_ts", "site", "cameras", "movement_frames")


def site_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incident per site instead of an alert per camera."""
    return incidents(motion_jobs.detect_motion(spark, tables_dir), read_table(spark, tables_dir, "cameras"))


def on_time_files(files: DataFrame) -> DataFrame:
    """Decoded files whose frame number is above those of all files that their camera wrote before."""
    written = F.floor(F.unix_micros("modificationTime") / 3_600_000_000)
    keys = files.select("path", "camera_id", "frame_no", "modificationTime")
    keys = with_position(keys, ["camera_id"], [F.col("modificationTime"), F.col("path")], written, "place")
    keys = with_earlier_max(keys, ["camera_id"], "place", "frame_no", F.floor(F.col("place") / 65_536), "before")
    return files.join(keys.where("before is null or frame_no > before").select("path"), "path", "left_semi")


def repaired_motion(files: DataFrame, table: str, params: MotionParams = MotionParams()) -> DataFrame:
    """Motion as it would be had no file been late, and what that changes in the live run's results.

    ``files`` are decoded frame files. The live run's results are written to ``table``, then its wrong and missing
    rows are replaced in a new version. Of several files of one frame the last one written counts.
    """
    columns = ["camera_id", "frame_no", "boxes", "contours_len", "is_movement_present", "is_warmup"]
    timed = files.withColumn("ts", F.col("modificationTime"))
    live = motion_jobs.detect_motion_frames(on_time_files(timed).select(*S.FRAME_COLUMNS), params)
    live = store.commit(files.sparkSession, table, live.select(*columns))
    latest = ingest_jobs.latest_per_key(timed, ["modificationTime", "path"])
    found = motion_jobs.detect_motion_frames(latest.select(*S.FRAME_COLUMNS), params).select(*columns)
    old = live.select("camera_id", "frame_no", F.struct("boxes", "is_warmup").alias("old"))
    missing = F.col("old").isNull()
    compared = found.join(old, ["camera_id", "frame_no"], "left").select(
        *columns, missing.alias("was_missing"), (missing | (F.struct("boxes", "is_warmup") != F.col("old"))).alias("is_changed")
    )
    compared = store.commit(files.sparkSession, f"{table}-repair", compared)
    store.merge_by_key(files.sparkSession, table, compared.where("is_changed"), ["camera_id", "frame_no"], columns)
    return compared


def repair_live_motion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give late frame files their verdict and correct those reached without them."""
    tune_for_frames(spark)
    decoded = ff.import_frames(read_table(spark, tables_dir, "frame_files"), keep=("modificationTime",))
    good = decoded.where(F.col("ok") & va.reject_reason().isNull())
    columns = ["path", "modificationTime", *[c for c in S.FRAME_COLUMNS if c != "ts"]]
    base = run_folder(spark, "live-repair")
    return repaired_motion(store.commit(spark, f"{base}/decoded", good.select(*columns)), f"{base}/motion")
