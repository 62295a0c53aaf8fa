"""Contours, movement flags and motion records from what the background stage returns.

The background stage measures the area and box of every contour where it finds them. What
follows (one row per contour, the area filter, counts and flags) is plain Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def contours_table(motion: DataFrame) -> DataFrame:
    """One row per contour: contour_no, points, area and box."""
    each = F.posexplode(F.arrays_zip("contours", "areas", "boxes")).alias("contour_no", "c")
    return motion.select("camera_id", "frame_no", each).select(
        "camera_id",
        "frame_no",
        F.col("contour_no").cast("int"),
        F.col("c.contours").alias("points"),
        F.col("c.areas").alias("area"),
        F.col("c.boxes").alias("box"),
    )


def filter_contours(contours: DataFrame, min_area: float = 2000.0) -> DataFrame:
    """Contours large enough to count as movement; the bound is included."""
    return contours.where(F.col("area") >= F.lit(float(min_area)))


def motion_records(motion: DataFrame) -> DataFrame:
    """The per-frame motion record from the background stage's ``motion`` output."""
    return motion.select(
        "camera_id",
        "frame_no",
        "ts",
        F.array("height", "width", "channels").alias("frame_shape"),
        F.col("dtype").alias("frame_dtype"),
        "contours",
        "boxes",
        F.size("boxes").cast("int").alias("contours_len"),
        (F.size("boxes") > 0).alias("is_movement_present"),
        "is_warmup",
    )


def log_line(frame_no: Column, contours_len: Column) -> Column:
    """The console log line of a verdict."""
    return F.when(
        contours_len > 0,
        F.format_string("[%d] Movement Noticed: %d", frame_no, contours_len),
    ).otherwise(F.format_string("[%d] No movements Noticed: 0", frame_no))


def movement_alerts(records: DataFrame) -> DataFrame:
    """Frames with movement and their region counts, as the log prints them."""
    return records.where("is_movement_present").select(
        "camera_id", "frame_no", "ts", "contours_len", log_line(F.col("frame_no"), F.col("contours_len")).alias("log_line")
    )


def flag_movement(records: DataFrame) -> DataFrame:
    return records.select("camera_id", "frame_no", "contours_len", "is_movement_present", "is_warmup")
