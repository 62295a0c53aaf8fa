"""Jobs over archived video: recordings searched for movement, and archives cut down to it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stillwatch.functions.arrow import binary_values
from stillwatch.functions.contours import contour_geometry
from stillwatch.functions.motion_kernel import RawFrame, mask_contours, new_model, prepare
from stillwatch.operators.validate import reject_reason, valid_frames
from stillwatch.params import MotionParams
from stillwatch.plans.motion_jobs import WORKING, detect_motion
from stillwatch.session import run_folder, ship_package, tune_for_frames
from stillwatch.sources import store
from stillwatch.sources.tables import read_frames, read_table

#: Frame numbers kept on either side of movement: five seconds at two frames per second.
FOOTAGE_MARGIN = 10

SEGMENT_COLUMNS = ["recording_id", "camera_id", "segment_no", "first_frame_no", "last_frame_no", "max_regions", "start_seconds"]


def footage_near_movement(frames: DataFrame, records: DataFrame, margin: int = FOOTAGE_MARGIN) -> DataFrame:
    """Clean frames of ``frames`` within ``margin`` frame numbers of a movement frame of their camera.

    The wanted keys are worked out from ``records`` alone, so only footage that is kept has its
    copies compared.
    """
    around = F.explode(F.sequence(F.col("frame_no") - margin, F.col("frame_no") + margin))
    wanted = records.where("is_movement_present").select("camera_id", around.alias("frame_no")).distinct()
    near = frames.where(reject_reason().isNull()).join(wanted, ["camera_id", "frame_no"], "left_semi")
    return valid_frames(near)


def keep_movement_footage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the frames with movement, and those shortly before and after, as a new archive; return it."""
    records = detect_motion(spark, tables_dir)
    kept = footage_near_movement(read_frames(spark, tables_dir), records)
    return store.commit(spark, run_folder(spark, "movement-footage"), kept)


def unreadable_recording():
    """Why a recording cannot be searched; null for one that can."""
    # An absurd declared size has no product; it is longer than any data.
    frame_bytes = F.try_multiply(F.col("height").cast("long") * F.col("width"), F.col("channels"))
    return (
        F.when(F.col("data").isNull(), "no data")
        .when(F.coalesce(F.least("height", "width") < 1, F.lit(True)) | F.col("height").isNull() | F.col("width").isNull(), "bad size")
        .when(~F.coalesce(F.col("channels").isin(1, 3), F.lit(False)), "bad channels")
        .when(F.coalesce(F.octet_length("data") < frame_bytes, F.lit(True)), "shorter than one frame")
    )


def recorded_frames(recordings: DataFrame) -> DataFrame:
    """One row per whole frame of readable ``recordings``, those of a recording in order and together."""
    size = F.try_multiply(F.try_multiply("height", "width"), F.col("channels"))
    last = F.floor(F.octet_length("data") / size).cast("int") - 1
    numbered = recordings.where(unreadable_recording().isNull()).select(
        "recording_id", "height", "width", "channels", "data", F.explode(F.sequence(F.lit(0), last)).alias("frame_no")
    )
    return numbered.select(
        "recording_id",
        F.col("frame_no").cast("long").alias("frame_no"),
        "height",
        "width",
        "channels",
        F.substring("data", F.col("frame_no") * size + 1, size).alias("data"),
    )


def _searched(params: MotionParams):
    """Moving regions of every frame; the model starts anew with each recording's frame 0."""

    def run(batches):
        model = None
        for batch in batches:
            names = ("recording_id", "frame_no", "height", "width", "channels")
            ids, numbers, heights, widths, channels = (batch.column(c).to_pylist() for c in names)
            views = binary_values(batch.column("data"))
            regions = []
            for k, number in enumerate(numbers):
                if number == 0:
                    model = new_model(params)
                (working,) = prepare([RawFrame(number, heights[k], widths[k], channels[k], views[k])], params)
                mask, warm = model.apply(working, number)
                areas, _ = contour_geometry([] if warm and params.suppress_warmup else mask_contours(mask, params))
                regions.append(int((areas >= params.min_area).sum()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()), pa.array(regions, pa.int32())],
                names=["recording_id", "frame_no", "regions"],
            )

    return run


def movement_segments(recordings: DataFrame, params: MotionParams = WORKING) -> DataFrame:
    """Runs of consecutive frames with movement in every recording.

    A recording is one row of bounded size and has a background model of its own, so it is searched
    where it is read: frames go through one at a time and only their counts of regions leave the task.
    """
    ship_package(recordings.sparkSession)
    found = recorded_frames(recordings).mapInArrow(_searched(params), "recording_id long, frame_no long, regions int")
    moving = found.where("regions > 0")
    by_recording = Window.partitionBy("recording_id")
    run = F.col("frame_no") - F.row_number().over(by_recording.orderBy("frame_no"))
    runs = moving.withColumn("run", run).groupBy("recording_id", "run").agg(
        F.min("frame_no").alias("first_frame_no"), F.max("frame_no").alias("last_frame_no"), F.max("regions").alias("max_regions")
    )
    numbered = runs.withColumn("segment_no", F.row_number().over(by_recording.orderBy("first_frame_no")) - 1)
    fps = F.when((F.col("fps") > 0) & ~F.isnan("fps"), F.col("fps"))
    return (
        numbered.join(recordings.select("recording_id", "camera_id", "fps"), "recording_id")
        .withColumn("start_seconds", F.col("first_frame_no") / fps)
        .select(*SEGMENT_COLUMNS)
    )


def index_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the index of stretches with movement in archived recordings; unreadable ones are set aside."""
    tune_for_frames(spark)
    recordings = read_table(spark, tables_dir, "recordings")
    base = run_folder(spark, "recording-index")
    unreadable = recordings.select("recording_id", "camera_id", unreadable_recording().alias("reason")).where("reason is not null")
    store.commit(spark, f"{base}/unreadable", unreadable)
    return store.commit(spark, f"{base}/segments", movement_segments(recordings))
