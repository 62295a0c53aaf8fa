"""Summaries of motion records: per camera, per hour, per site, episodes and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stillwatch.operators.frames import frame_bucket, hour_start
from stillwatch.operators.sequence import with_position


def frames_by_movement(records: DataFrame) -> DataFrame:
    """Per camera and movement flag, the ascending list of frame numbers.

    Lists are sorted per bucket of frame numbers first, so the sort work is
    spread over tasks; the final step only concatenates sorted pieces.
    """
    parts = records.groupBy("camera_id", "is_movement_present", frame_bucket().alias("b")).agg(
        F.array_sort(F.collect_list("frame_no")).alias("part"), F.count(F.lit(1)).alias("n")
    )
    whole = parts.groupBy("camera_id", "is_movement_present").agg(
        F.array_sort(F.collect_list(F.struct("b", "part"))).alias("parts"), F.sum("n").cast("long").alias("n")
    )
    return whole.select(
        "camera_id",
        "is_movement_present",
        F.flatten(F.transform("parts", lambda p: p["part"])).alias("frame_nos"),
        "n",
    )


def motion_summary_by_camera(records: DataFrame) -> DataFrame:
    """Per camera: frames, warm-up frames, movement frames, regions, share and time span."""
    s = records.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if("is_warmup").alias("warmup_frames"),
        F.count_if("is_movement_present").alias("movement_frames"),
        F.sum("contours_len").cast("long").alias("regions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    analysed = F.col("frames") - F.col("warmup_frames")
    return s.select(
        "camera_id",
        F.col("frames").cast("long"),
        F.col("warmup_frames").cast("long"),
        F.col("movement_frames").cast("long"),
        F.coalesce("regions", F.lit(0)).cast("long").alias("regions"),
        F.when(analysed > 0, F.col("movement_frames") / analysed).alias("movement_share"),
        "first_ts",
        "last_ts",
    )


def motion_episodes(records: DataFrame) -> DataFrame:
    """Maximal runs of consecutive movement rows per camera, in frame order.

    A row's position among all rows minus its position among movement rows
    is constant along a run (gaps and islands), so runs are found with two
    bucketed rankings and one aggregation, never a window over a whole camera.
    """
    keys = records.select("camera_id", "frame_no", "ts", "contours_len", "is_movement_present")
    ranked = with_position(keys, ["camera_id"], [F.col("frame_no")], frame_bucket(), name="pos")
    moving = ranked.where("is_movement_present")
    moving = with_position(moving, ["camera_id"], [F.col("frame_no")], frame_bucket(), name="mpos")
    runs = moving.groupBy("camera_id", (F.col("pos") - F.col("mpos")).alias("run")).agg(
        F.min("frame_no").alias("first_frame_no"),
        F.max("frame_no").alias("last_frame_no"),
        F.count(F.lit(1)).alias("frames"),
        F.max("contours_len").alias("max_regions"),
        F.min_by("ts", "frame_no").alias("start_ts"),
        F.max_by("ts", "frame_no").alias("end_ts"),
    )
    numbered = with_position(runs, ["camera_id"], [F.col("first_frame_no")], frame_bucket("first_frame_no"), name="episode_no")
    return numbered.select(
        "camera_id",
        F.col("episode_no").cast("int"),
        "first_frame_no",
        "last_frame_no",
        F.col("frames").cast("long"),
        F.col("max_regions").cast("int"),
        "start_ts",
        "end_ts",
    )


def busiest_cameras(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k cameras with the most movement frames; ties by camera_id."""
    top = summary.orderBy(F.col("movement_frames").desc(), F.col("camera_id").asc()).limit(k)
    w = Window.orderBy(F.col("movement_frames").desc(), F.col("camera_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("place"), "camera_id", "movement_frames", "frames")


def hourly_motion_counts(records: DataFrame) -> DataFrame:
    """Per camera and UTC hour of capture: frames and movement frames."""
    return (
        records.where(F.col("ts").isNotNull())
        .groupBy("camera_id", hour_start().alias("window_start"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("frames"),
            F.count_if("is_movement_present").cast("long").alias("movement_frames"),
        )
    )


def normalized_site(col: str = "site"):
    """Site name trimmed of surrounding white space and lower-cased; blank is null."""
    s = F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))
    return F.when(s == "", F.lit(None)).otherwise(s)


def site_motion_summary(summary: DataFrame, cameras: DataFrame) -> DataFrame:
    """Cameras, frames and movement frames per site of the registry."""
    sites = cameras.select("camera_id", normalized_site().alias("site"))
    j = summary.join(sites, "camera_id", "left")
    out = j.groupBy("site").agg(
        F.count(F.lit(1)).cast("long").alias("cameras"),
        F.sum("frames").cast("long").alias("frames"),
        F.sum("movement_frames").cast("long").alias("movement_frames"),
    )
    return out.withColumn(
        "movement_share", F.when(F.col("frames") > 0, F.col("movement_frames") / F.col("frames"))
    )


def contour_area_quantiles(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of kept areas per camera.

    ``percentile_approx`` keeps a mergeable sketch per camera, so busy
    cameras are summarised map-side; rank error is at most n / accuracy.
    """
    q = kept.groupBy("camera_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("area", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "camera_id",
        "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def moving_cameras_per_hour_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: estimated distinct cameras with movement (HyperLogLog++), and exact movement frames."""
    return (
        records.where(F.col("ts").isNotNull() & F.col("is_movement_present"))
        .groupBy(hour_start().alias("window_start"))
        .agg(
            F.approx_count_distinct("camera_id", rsd).cast("long").alias("cameras_estimate"),
            F.count(F.lit(1)).cast("long").alias("movement_frames"),
        )
    )




def illumination_changes(luma: DataFrame, min_delta: float = 20.0) -> DataFrame:
    """Frames whose mean gray level differs from the camera's previous clean frame by at least ``min_delta``.

    Such jumps (lights switching, exposure changes) turn whole masks into
    foreground; flagging them separates them from real movement. The
    previous frame comes from a bucketed next-value lookup and a join of the
    small per-frame table, never a window over a whole camera.
    """
    from stillwatch.operators.sequence import with_next

    keyed = with_next(luma.select("camera_id", "frame_no"), ["camera_id"], "frame_no", frame_bucket(), name="next_no")
    pairs = keyed.where(F.col("next_no").isNotNull()).join(
        luma.select("camera_id", "frame_no", F.col("mean_luma").alias("prev_mean_luma")), ["camera_id", "frame_no"]
    )
    cur = luma.select(
        "camera_id", F.col("frame_no").alias("next_no"), "ts", "mean_luma"
    )
    j = pairs.select("camera_id", F.col("frame_no").alias("prev_frame_no"), "next_no", "prev_mean_luma").join(
        cur, ["camera_id", "next_no"]
    )
    delta = F.col("mean_luma") - F.col("prev_mean_luma")
    return j.where(F.abs(delta) >= F.lit(float(min_delta))).select(
        "camera_id",
        F.col("next_no").alias("frame_no"),
        "ts",
        "prev_frame_no",
        "prev_mean_luma",
        "mean_luma",
        delta.alias("delta"),
    )
