"""Streaming jobs over frames, frame files and frame messages.

Each job reads a table as a stream (the listing of the inbox folder for
files, the feed for messages), writes a durable result with a checkpoint
under a fresh run folder, and returns the committed result as a batch
DataFrame. Downstream dashboards read the durable motion records as a
stream of their own, so aggregation state lives in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch import schema as S
from stillwatch.operators import validate as va
from stillwatch.operators.motion import log_line
from stillwatch.params import MotionParams
from stillwatch.session import run_folder, tune_for_frames
from stillwatch.sources import frame_files as ff
from stillwatch.sources import frame_messages as fm
from stillwatch.plans.ingest_jobs import latest_per_key
from stillwatch.sources import store
from stillwatch.sources.tables import stream_table
from stillwatch.streaming import sinks
from stillwatch.streaming.late_files import flag_late_files
from stillwatch.streaming.motion_batches import BATCHES, read_records, start_motion, stream_records

WORKING = MotionParams()

DETECT_STREAM_COLUMNS = [
    "camera_id",
    "frame_no",
    "ts",
    "frame_shape",
    "frame_dtype",
    "contours",
    "boxes",
    "contours_len",
    "is_movement_present",
    "is_warmup",
    "is_late",
]


def start_frame_motion(frames: DataFrame, base: str, params: MotionParams = WORKING, then=None, once: bool = True):
    """Motion detection over a stream of stored frames, valid rows only; see ``start_motion``."""
    valid = frames.select(*S.FRAME_COLUMNS).where(va.reject_reason().isNull())
    return start_motion(valid, base, "frames", params, then=then, once=once)


def _frames_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """``max_files`` per micro-batch; none takes all there are, so results don't hang on the number of files."""
    tune_for_frames(spark)
    return stream_table(spark, tables_dir, "frames", S.FRAMES, max_files)


def _files_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    tune_for_frames(spark)
    return stream_table(spark, tables_dir, "frame_files", S.BINARY_FILE, max_files)


def _messages_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    tune_for_frames(spark)
    return stream_table(spark, tables_dir, "frame_messages", S.FRAME_MESSAGES, max_files)


def _to_parquet(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    base = run_folder(spark, job)
    sinks.finish(sinks.run_to_parquet(df, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def _frame_motion(spark: SparkSession, tables_dir: str, job: str, then=None) -> str:
    """Run motion detection over all frames and return the folder of its results."""
    base = run_folder(spark, job)
    sinks.finish(start_frame_motion(_frames_stream(spark, tables_dir), base, then=then and then(base)))
    return base


def detect_motion_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental motion detection over arriving frames, appended with a checkpoint."""
    return read_records(spark, _frame_motion(spark, tables_dir, "detect-motion-stream")).select(*DETECT_STREAM_COLUMNS)


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each motion record appended once, frames without movement included."""
    rows = stream_records(spark, _frame_motion(spark, tables_dir, "motion-records")).select(
        "camera_id", "frame_no", "contours_len", "is_movement_present", "is_warmup", "is_late"
    )
    return _to_parquet(spark, rows, "motion-append")


def sink_checkpointed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durable, restartable Parquet output of the motion records."""
    return read_records(spark, _frame_motion(spark, tables_dir, "motion-checkpointed")).select(
        "camera_id", "frame_no", "ts", "boxes", "contours_len", "is_movement_present", "is_warmup", "is_late"
    )


def live_movement_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for arriving frames with movement, with their log lines."""
    records = stream_records(spark, _frame_motion(spark, tables_dir, "motion-records"))
    rows = records.where(F.col("is_movement_present")).select(
        "camera_id", "frame_no", "ts", "contours_len", log_line(F.col("frame_no"), F.col("contours_len")).alias("log_line")
    )
    return _to_parquet(spark, rows, "live-alerts")


def kept_current(base: str, summed_up, added, shown=None):
    """A function for ``start_motion`` that brings a summary of all records up to date after every micro-batch.

    ``summed_up(records)`` makes the summary of one micro-batch and ``added(both)`` merges it, in one table
    with the summary before it. The result, as ``shown`` turns it, is the table ``base/current`` (read it with
    ``store.read_current``). A micro-batch that runs again starts from the same summary, so it counts once.
    """

    def then(records: DataFrame, batch_id: int) -> None:
        spark, total = records.sparkSession, summed_up(records)
        schema = total.schema
        if batch_id:
            total = added(total.unionByName(spark.read.schema(schema).parquet(f"{base}/summary/batch={batch_id - 1}")))
        total.write.mode("overwrite").parquet(f"{base}/summary/batch={batch_id}")
        total = spark.read.schema(schema).parquet(f"{base}/summary/batch={batch_id}")
        store.commit(spark, f"{base}/current", shown(total) if shown else total)

    return then


def stream_motion_by_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-camera totals over the motion stream, brought up to date after every micro-batch."""
    totals = ["frames", "movement_frames", "regions"]

    def summed_up(records: DataFrame) -> DataFrame:
        return records.where(~F.col("is_late")).groupBy("camera_id").agg(
            F.count(F.lit(1)).alias("frames"),
            F.count_if("is_movement_present").alias("movement_frames"),
            F.sum("contours_len").alias("regions"),
        )

    def added(both: DataFrame) -> DataFrame:
        return both.groupBy("camera_id").agg(*[F.sum(c).alias(c) for c in totals])

    base = _frame_motion(spark, tables_dir, "motion-by-camera", lambda base: kept_current(base, summed_up, added))
    return store.read_current(spark, f"{base}/current")


def stream_frames_by_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame-number lists per camera and movement flag, written whole after every micro-batch."""
    group = ["camera_id", "is_movement_present"]

    def summed_up(records: DataFrame) -> DataFrame:
        lists = records.where(~F.col("is_late")).groupBy(*group)
        return lists.agg(F.array_sort(F.collect_list("frame_no")).alias("frame_nos"), F.count(F.lit(1)).alias("n"))

    def added(both: DataFrame) -> DataFrame:
        numbers = F.array_sort(F.flatten(F.collect_list("frame_nos")))
        return both.groupBy(*group).agg(numbers.alias("frame_nos"), F.sum("n").alias("n"))

    base = _frame_motion(spark, tables_dir, "frames-by-movement", lambda base: kept_current(base, summed_up, added))
    return store.read_current(spark, f"{base}/current")


def stream_motion_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly movement counts per camera by capture time, with a 10-minute watermark."""
    base = _frame_motion(spark, tables_dir, "motion-windows")
    on_time = stream_records(spark, base).where(~F.col("is_late") & F.col("ts").isNotNull())
    recs = on_time.withWatermark("ts", "10 minutes")
    counts = recs.groupBy("camera_id", F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("frames"), F.count_if("is_movement_present").alias("movement_frames")
    )
    cols = ["camera_id", "window_start", "frames", "movement_frames"]

    def prepare(b: DataFrame) -> DataFrame:
        return b.select(
            "camera_id", F.col("w.start").alias("window_start"), F.col("frames").cast("long"), F.col("movement_frames").cast("long")
        )

    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/windows-checkpoint")
        .foreachBatch(sinks.merge_batches(spark, f"{base}/windows", ["camera_id", "window_start"], cols, prepare))
        .trigger(availableNow=True)
        .start()
    )
    sinks.finish(q)
    return store.read_current(spark, f"{base}/windows")


def upsert_motion_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One motion table by frame key: every micro-batch adds its own rows, and readers take the latest of each key."""
    cols = ["ts", "boxes", "contours_len", "is_movement_present", "is_warmup"]
    base = _frame_motion(spark, tables_dir, "motion-upsert")
    rows = spark.read.parquet(f"{base}/records").where(~F.col("is_late"))
    latest = rows.groupBy("camera_id", "frame_no").agg(F.max_by(F.struct(*cols), "batch").alias("row"))
    return latest.select("camera_id", "frame_no", "row.*")


def stream_frame_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the inbox once, with the declared binaryFile schema."""
    return _to_parquet(spark, _files_stream(spark, tables_dir), "frame-files-stream")


def stream_import_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving files decoded into frame rows or error rows, once each."""
    return _to_parquet(spark, ff.import_frames(_files_stream(spark, tables_dir)), "import-frames-stream")


def stream_import_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving messages parsed into frame rows or error rows, once each."""
    rows = fm.import_frame_messages(_messages_stream(spark, tables_dir)).drop("value_chars")
    return _to_parquet(spark, rows, "import-messages-stream")


def stream_late_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded files flagged late when a larger frame number of the camera came first."""
    ok = ff.import_frames(_files_stream(spark, tables_dir), keep=("modificationTime",)).where("ok")
    return _to_parquet(spark, flag_late_files(ok), "late-frames-stream")


FILE_MOTION = ["path", "camera_id", "frame_no", "is_late", "boxes", "contours_len", "is_movement_present", "is_warmup", "error"]


def _checked(rows: DataFrame) -> DataFrame:
    """Decoded rows with the reason for which a frame is rejected as their error."""
    rejected = F.when(va.reject_reason().isNotNull(), F.concat(F.lit("rejected: "), va.reject_reason()))
    return rows.withColumn("error", F.coalesce("error", rejected))


def start_file_motion(files: DataFrame, base: str, params: MotionParams = WORKING, then=None, once: bool = True):
    """Motion detection over a stream of frame files with the binaryFile schema; see ``start_motion``."""
    decoded = _checked(ff.import_frames(files, keep=("modificationTime",))).withColumn("ts", F.col("modificationTime"))
    keep = ("path", "modificationTime")
    return start_motion(decoded.select(*S.FRAME_COLUMNS, "error", *keep), base, "files", params, keep, then, once)


def stream_motion_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job: one motion record (or error row) per arriving frame file."""
    base = run_folder(spark, "motion-from-files")
    sinks.finish(start_file_motion(_files_stream(spark, tables_dir), base))
    return read_records(spark, base).select(*FILE_MOTION)


def camera_totals(records: DataFrame) -> DataFrame:
    """Files of each camera by outcome, with its latest frame and that frame's verdict as ``latest``."""
    on_time = F.col("error").isNull() & ~F.col("is_late")
    return records.groupBy("camera_id").agg(
        F.count_if(F.col("error").isNotNull()).alias("failed_files"),
        F.count_if(F.col("error").isNull() & F.col("is_late")).alias("late_files"),
        F.count_if(on_time).alias("frames"),
        F.count_if(on_time & F.col("is_movement_present")).alias("movement_frames"),
        F.max(F.when(on_time, F.struct("frame_no", "is_movement_present"))).alias("latest"),
    )


def start_dashboard(files: DataFrame, base: str, params: MotionParams = WORKING, once: bool = False):
    """Start live motion detection over a stream of frame files with a dashboard beside it.

    Every micro-batch adds its motion records and then brings the table ``base/current`` up to date (read it
    with ``store.read_current``).
    """
    counts = ["failed_files", "late_files", "frames", "movement_frames"]

    def added(both: DataFrame) -> DataFrame:
        return both.groupBy("camera_id").agg(*[F.sum(c).alias(c) for c in counts], F.max("latest").alias("latest"))

    def shown(totals: DataFrame) -> DataFrame:
        latest = [F.col("latest.frame_no").alias("last_frame_no"), F.col("latest.is_movement_present").alias("moving_now")]
        return totals.select("camera_id", *counts, *latest)

    return start_file_motion(files, base, params, kept_current(base, camera_totals, added, shown), once)


def live_motion_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every camera's totals and latest verdict, brought up to date after each micro-batch of files."""
    base = run_folder(spark, "dashboard")
    sinks.finish(start_dashboard(_files_stream(spark, tables_dir), base, once=True))
    return store.read_current(spark, f"{base}/current")


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per committed micro-batch of the live file job, one row per batch id."""
    base = run_folder(spark, "batch-counts")
    sinks.finish(start_file_motion(_files_stream(spark, tables_dir), base))
    return spark.read.schema(BATCHES).parquet(f"{base}/batches").select("batch_id", "n_rows")


def start_message_motion(messages: DataFrame, base: str, params: MotionParams = WORKING, then=None, once: bool = True):
    """Motion detection over a stream of frame messages (msg_offset, received_at, value); see ``start_motion``."""
    parsed = _checked(fm.import_frame_messages(messages)).select(*S.FRAME_COLUMNS, "error", "msg_offset")
    return start_motion(parsed, base, "messages", params, ("msg_offset",), then, once)


def stream_motion_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message-feed live job: one motion record (or error row) per message."""
    base = run_folder(spark, "motion-from-messages")
    sinks.finish(start_message_motion(_messages_stream(spark, tables_dir), base))
    return read_records(spark, base).select("msg_offset", *FILE_MOTION[1:])


def merged_frames(spark: SparkSession, base: str) -> DataFrame:
    """The frames store below ``base``: of each key the latest write over all micro-batches."""
    changes = spark.read.parquet(f"{base}/changes").drop("batch")
    latest = latest_per_key(changes, ["modificationTime", "path"]).withColumnRenamed("modificationTime", "ts")
    return latest.select(*S.FRAME_COLUMNS)


def ingest_file_stream(files: DataFrame, base: str) -> DataFrame:
    """Merge a stream of frame files into the store below ``base`` and return the store.

    A micro-batch writes only its own changes, with the time and path of each file, and readers
    take the latest per key; so neither the split into batches nor the order of arrival matters,
    and a batch that runs again replaces its own folder.
    """
    imported = ff.import_frames(files, keep=("modificationTime", "length"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        errors = batch.where(~F.col("ok")).select(
            F.lit("file").alias("source"), F.col("path").alias("ref"), "camera_id", "error", F.col("length").alias("size")
        )
        errors.write.mode("overwrite").parquet(f"{base}/errors/batch={batch_id}")
        ok = batch.where("ok").select("camera_id", "frame_no", "modificationTime", "path", "height", "width", "channels", "dtype", "data")
        latest_per_key(ok, ["modificationTime", "path"]).write.mode("overwrite").parquet(f"{base}/changes/batch={batch_id}")
        batch.unpersist()

    q = imported.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(write).trigger(availableNow=True).start()
    sinks.finish(q)
    return merged_frames(files.sparkSession, base)


def stream_ingest_frame_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving files merged into the frames store by key; failed files appended to an error table."""
    return ingest_file_stream(_files_stream(spark, tables_dir), run_folder(spark, "ingest-files-stream"))
