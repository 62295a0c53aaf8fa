"""Motion detection on streams, each micro-batch as a batch job that continues the saved models.

A stream hands each micro-batch to the batch job of ``operators.background``, so even one busy camera's
frames are spread over many tasks. What must last between micro-batches is kept in tables below the
stream's folder, with one partition for every micro-batch:

* ``records``: the motion record of every row that arrived. Frames that are history samples carry their
  working frame, so a micro-batch writes only the samples that it adds.
* ``batches``: how many rows the micro-batch had, counted by the job that wrote them.
* ``cameras``: for each camera, how many frames it has sent, the largest frame number taken, and where its
  last samples are.

A micro-batch reads what the one before it left and replaces its own partitions, unless they are complete:
so a restart neither loses nor repeats a row, and readers never see a finished partition change.

A frame whose number is at or below the largest one taken before for its camera is late: it is recorded
without a verdict and leaves the model alone. Rows with an ``error`` are recorded and otherwise ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stillwatch.operators.background import run_background
from stillwatch.operators.sequence import with_earlier_max
from stillwatch.params import MotionParams
from stillwatch.sources import store

#: How the rows of one frame are ordered: the first of them counts.
ORDERS = {
    "frames": ("ts",),  # stored frames; copies are dropped, as in the batch job
    "files": ("modificationTime", "path"),  # frame files; copies are late
    "messages": ("msg_offset",),  # messages are taken in feed order, and frames behind an earlier one are late
}
CAMERAS = "camera_id long, frames_seen long, last_frame_no long, samples array<struct<frame_no:long,batch:long>>"
#: Rows that every micro-batch wrote.
BATCHES = "batch_id long, n_rows long"
#: Frame numbers and messages that are put in order in one task.
BUCKET = 65_536


def _rank(rows: DataFrame, order: list[Column]) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("camera_id", "frame_no").orderBy(*order)))


def on_time_and_late(rows: DataFrame, cameras: DataFrame, order: str) -> tuple[DataFrame, DataFrame]:
    """Keys of the frames that continue their camera's history, and the rows that come too late for it."""
    rows = rows.join(cameras.select("camera_id", "last_frame_no"), "camera_id", "left")
    follows = F.coalesce(F.col("frame_no") > F.col("last_frame_no"), F.lit(True))
    if order == "frames":
        first = _rank(rows.where(~follows), [F.col("ts").asc_nulls_last(), *map(F.col, ("height", "width", "channels", "dtype"))])
        return rows.where(follows), first.where("rank = 1")
    if order == "messages":
        bucket = F.floor(F.col("msg_offset") / BUCKET)
        rows = with_earlier_max(rows, ["camera_id"], "msg_offset", "frame_no", bucket, "before")
        follows &= F.coalesce(F.col("frame_no") > F.col("before"), F.lit(True))
    ranked = _rank(rows, [F.col(c) for c in ORDERS[order]]).withColumn("taken", follows & (F.col("rank") == 1))
    return ranked.where("taken"), ranked.where("not taken")


def _saved_model(cameras: DataFrame, present: DataFrame, records: str, n_samples: int) -> DataFrame | None:
    """The last samples of the cameras that are present, or None when none has any."""
    known = cameras.join(present.select("camera_id").distinct(), "camera_id", "left_semi")
    last = known.select("camera_id", "frames_seen", F.posexplode(F.array_sort("samples")).alias("slot", "s"))
    # At most as many batches as the cameras have samples: older partitions are never listed or read.
    batches = [r[0] for r in last.select("s.batch").distinct().collect()]
    if not batches:
        return None
    stored = cameras.sparkSession.read.schema("camera_id long, frame_no long, sample binary").parquet(
        *[f"{records}/batch={b}" for b in batches]
    )
    last = last.select("camera_id", "frames_seen", "slot", "s.frame_no")
    return last.join(stored.where(F.col("sample").isNotNull()), ["camera_id", "frame_no"]).select(
        "camera_id", "slot", "frame_no", "frames_seen", F.col("sample").alias("data"), F.lit("packed").alias("codec")
    )


def _cameras_after(before: DataFrame, records: DataFrame, batch_id: int, n_samples: int) -> DataFrame:
    """The cameras table with a micro-batch's records added."""

    def newest(samples: Column) -> Column:
        return F.slice(F.sort_array(samples, asc=False), 1, n_samples).alias("samples")

    taken = records.where(~F.col("is_late") & F.col("error").isNull())
    sample = F.when(F.col("is_sample"), F.struct("frame_no", F.lit(batch_id).cast("long").alias("batch")))
    # Long batches are summed up in parts, so that no list of samples grows with them.
    added = taken.groupBy("camera_id", F.floor(F.col("frame_no") / BUCKET)).agg(
        F.count(F.lit(1)).alias("frames_seen"), F.max("frame_no").alias("last_frame_no"), newest(F.collect_list(sample))
    )
    return before.unionByName(added.select(before.columns)).groupBy("camera_id").agg(
        F.sum("frames_seen").alias("frames_seen"),
        F.max("last_frame_no").alias("last_frame_no"),
        newest(F.flatten(F.collect_list("samples"))),
    )


def motion_columns(raw: DataFrame) -> DataFrame:
    """Kept contours, boxes, counts and flags; null for late rows and rows with an error."""
    live = F.col("contours").isNotNull()
    return raw.select(
        *[c for c in raw.columns if c not in ("contours", "areas", "boxes")],
        F.array("height", "width", "channels").alias("frame_shape"),
        F.col("dtype").alias("frame_dtype"),
        "contours",
        "boxes",
        F.when(live, F.size("boxes")).cast("int").alias("contours_len"),
        F.when(live, F.size("boxes") > 0).alias("is_movement_present"),
    )


def detect_batch(rows: DataFrame, base: str, batch_id: int, order: str, params: MotionParams, keep: tuple[str, ...]) -> None:
    """Write the motion records of one micro-batch and the cameras table after it."""
    spark = rows.sparkSession
    records = f"{base}/records"
    cameras = spark.read.schema(CAMERAS).parquet(f"{base}/cameras/batch={batch_id - 1}") if batch_id else spark.createDataFrame([], CAMERAS)
    good = rows.where(F.col("error").isNull())
    live, late = on_time_and_late(good.drop("data", "error"), cameras, order)
    prior = _saved_model(cameras, good, records, params.n_samples)
    found = run_background(good, params, mode="motion", prior=prior, live=live, first_by=ORDERS[order], keep=keep, samples=True)
    columns = ["camera_id", "frame_no", "ts", "height", "width", "channels", "dtype", *keep]
    columns = list(dict.fromkeys(columns))
    every = found.withColumns({"is_late": F.lit(False), "error": F.lit(None).cast("string")})
    every = every.unionByName(late.select(*columns, F.lit(True).alias("is_late")), allowMissingColumns=True)
    failed = rows.where(F.col("error").isNotNull()).select(*columns, "error", F.lit(False).alias("is_late"))
    every = every.unionByName(failed, allowMissingColumns=True).withColumn("is_sample", F.col("sample").isNotNull())
    own = f"{records}/batch={batch_id}"
    made = motion_columns(every)
    written = Observation()
    made.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(own)
    counted = spark.createDataFrame([(batch_id, written.get["rows"])], BATCHES)
    counted.coalesce(1).write.mode("overwrite").parquet(f"{base}/batches/batch={batch_id}")
    after = _cameras_after(cameras, spark.read.schema(made.schema).parquet(own), batch_id, params.n_samples)
    after.write.mode("overwrite").parquet(f"{base}/cameras/batch={batch_id}")


def start_motion(
    rows: DataFrame,
    base: str,
    order: str = "frames",
    params: MotionParams = MotionParams(),
    keep: tuple[str, ...] = (),
    then: Callable[[DataFrame, int], None] | None = None,
    once: bool = True,
):
    """Start motion detection over a stream of frame rows and return the query.

    ``rows`` has the frame columns, an optional ``error``, and the columns named by ``order`` and
    ``keep``. All results and the checkpoint go below ``base``; starting again with the same folder goes
    on where the last run stopped. ``then(records, batch_id)`` runs after every micro-batch, again if a
    restart repeats it. With ``once`` the query ends when all rows that are there have been read.
    """
    spark = rows.sparkSession
    if "error" not in rows.columns:
        rows = rows.withColumn("error", F.lit(None).cast("string"))

    def step(batch: DataFrame, batch_id: int) -> None:
        if not store.is_committed(spark, f"{base}/cameras/batch={batch_id}"):
            batch.persist()
            detect_batch(batch, base, batch_id, order, params, keep)
            batch.unpersist()
        if then:
            then(_shown(spark.read.parquet(f"{base}/records/batch={batch_id}")), batch_id)

    writer = rows.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(step)
    return (writer.trigger(availableNow=True) if once else writer).start()


def _shown(records: DataFrame) -> DataFrame:
    return records.drop("sample", "is_sample", "batch")


def read_records(spark: SparkSession, base: str) -> DataFrame:
    """All motion records of a stream so far."""
    return _shown(spark.read.parquet(f"{base}/records"))


def stream_records(spark: SparkSession, base: str) -> DataFrame:
    """The motion records as a stream of their own, for further sinks: each record once."""
    return _shown(spark.readStream.schema(spark.read.parquet(f"{base}/records").schema).parquet(f"{base}/records"))
