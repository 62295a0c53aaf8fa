"""Motion detection jobs over the stored frames table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillwatch.operators import background as bg
from stillwatch.operators import motion as mo
from stillwatch.operators import pixels as px
from stillwatch.operators import reports as rp
from stillwatch.params import MotionParams
from stillwatch.plans.frame_jobs import clean_frames, rejected_frames
from stillwatch.session import run_folder, tune_for_frames
from stillwatch.sources import store
from stillwatch.operators.validate import reject_reason
from stillwatch.sources.tables import read_frames, read_table

WORKING = MotionParams()


def detect_motion_frames(clean: DataFrame, params: MotionParams = WORKING) -> DataFrame:
    """Batch motion detection over clean frames: one motion record per frame."""
    return mo.motion_records(bg.run_background(clean, params, mode="motion"))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    tune_for_frames(spark)
    return clean_frames(spark, tables_dir)


def _valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame rows that pass validation, copies included; the background stage resolves copies."""
    tune_for_frames(spark)
    return read_frames(spark, tables_dir).where(reject_reason().isNull())


def resize_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean frames scaled to 640 x 480."""
    return px.resize_frames(_clean(spark, tables_dir), WORKING.work_height, WORKING.work_width)


def grayscale_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean frames as one luma channel."""
    return px.grayscale_frames(_clean(spark, tables_dir))


def blur_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean frames blurred with the 21 x 21 kernel."""
    return px.blur_frames(_clean(spark, tables_dir), WORKING.blur_size)


def preprocess_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working frames: resized, gray, blurred."""
    return px.preprocess_frames(_clean(spark, tables_dir), WORKING)


def subtract_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Background masks of every clean frame against its camera's history."""
    return bg.run_background(_valid_rows(spark, tables_dir), WORKING, mode="mask")


def mask_pixel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Background, shadow and foreground pixel counts of every mask."""
    from pyspark.sql import functions as F

    counts = bg.run_background(_valid_rows(spark, tables_dir), WORKING, mode="counts")
    total = WORKING.work_width * WORKING.work_height
    return counts.select(
        "camera_id",
        "frame_no",
        "n_background",
        "n_shadow",
        "n_foreground",
        ((F.col("n_shadow") + F.col("n_foreground")) / F.lit(float(total))).alias("fg_share"),
        "is_warmup",
    )


def motion_activity_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and working pixel: frames in which it was foreground (and shadow)."""
    return bg.run_background(_valid_rows(spark, tables_dir), WORKING, mode="activity")


def _contours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.contours_table(bg.run_background(_valid_rows(spark, tables_dir), WORKING, mode="contours"))


def extract_contours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outer contour of every mask, with area and box."""
    return _contours(spark, tables_dir)


def contour_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygon area of every contour."""
    return _contours(spark, tables_dir).select("camera_id", "frame_no", "contour_no", "area")


def bounding_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upright box of every contour."""
    return _contours(spark, tables_dir).select("camera_id", "frame_no", "contour_no", "box")


def filter_contours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contours of at least 2000 square pixels."""
    return mo.filter_contours(_contours(spark, tables_dir), WORKING.min_area).select(
        "camera_id", "frame_no", "contour_no", "area", "box"
    )


def detect_motion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch motion detection over the stored frames, written as a motion table; rejected rows are set aside."""
    rejected_frames(spark, tables_dir)
    return store.commit(spark, run_folder(spark, "motion"), motion_records(spark, tables_dir))


def motion_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat per-frame motion record."""
    return detect_motion_frames(_valid_rows(spark, tables_dir), WORKING)


def flag_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement flag of every clean frame."""
    return mo.flag_movement(motion_records(spark, tables_dir))


def movement_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with movement, with their log lines."""
    return mo.movement_alerts(motion_records(spark, tables_dir))


def detect_motion_no_shadows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motion detection where shadow pixels count as background."""
    params = WORKING.with_(shadows_as_motion=False)
    rec = detect_motion_frames(_valid_rows(spark, tables_dir), params)
    return rec.select("camera_id", "frame_no", "boxes", "contours_len", "is_movement_present", "is_warmup")


def frames_by_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera, frame numbers with and without movement."""
    return rp.frames_by_movement(motion_records(spark, tables_dir))


def motion_summary_by_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-camera motion totals."""
    return rp.motion_summary_by_camera(motion_records(spark, tables_dir))


def motion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive movement frames per camera."""
    verdicts = motion_records(spark, tables_dir).select("camera_id", "frame_no", "ts", "contours_len", "is_movement_present")
    # Putting frames in order reads the verdicts several times; stored, they are reached once.
    return rp.motion_episodes(store.commit(spark, run_folder(spark, "verdicts"), verdicts))


def busiest_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cameras with the most movement frames."""
    return rp.busiest_cameras(motion_summary_by_camera(spark, tables_dir), 10)


def hourly_motion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames and movement frames per camera and UTC hour."""
    return rp.hourly_motion_counts(motion_records(spark, tables_dir))


def site_motion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement per registry site."""
    return rp.site_motion_summary(
        motion_summary_by_camera(spark, tables_dir), read_table(spark, tables_dir, "cameras")
    )


def contour_area_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distribution of kept contour areas per camera."""
    return rp.contour_area_quantiles(filter_contours(spark, tables_dir))


def moving_cameras_per_hour_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct moving cameras per UTC hour."""
    return rp.moving_cameras_per_hour_approx(motion_records(spark, tables_dir))


def illumination_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames where the scene's overall brightness jumps against the previous frame of the camera."""
    return rp.illumination_changes(px.mean_luma(_clean(spark, tables_dir)))


def detect_motion_knn_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motion detection with a KNN background model whose samples are refreshed at random.

    Each chunk starts its banks from the deterministic history samples before it and seeds its
    random refresh from camera and chunk, so runs and retries give the same verdicts.
    """
    params = WORKING.with_(model="knn")
    return detect_motion_frames(_valid_rows(spark, tables_dir), params)
