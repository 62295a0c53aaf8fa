"""Batch background subtraction, parallel within one camera.

A camera's frames are cut into chunks of ``chunk_len`` frames. A chunk needs
only three things to be processed on its own: its frames, the number of the
camera's frames before it (for the warm-up rule), and the last ``n_samples``
history samples before it. Which frames a chunk needs is worked out on frame
keys alone, as a small table of routes: for each camera and range of frame
numbers, the chunks that use frames of that range. Frames find their chunks
through it in one scan, by broadcast while the table is small, and are shuffled
once, to their chunk; sample frames are copied to the few later chunks that
use them.

The chunk function runs in ``applyInArrow``; it prepares the frames itself, so
the shuffle moves stored frames rather than the larger working frames.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stillwatch import schema as S
from stillwatch.functions.arrow import binary_values, contour_columns, pack_binary
from stillwatch.functions.background import is_sample
from stillwatch.functions.motion_kernel import RawFrame, mask_contours, mask_counts, new_model
from stillwatch.functions.packing import pack, unpack
from stillwatch.functions.still import LazyFrame, SavedFrame, StillModel
from stillwatch.operators.sequence import with_position, with_sum_before
from stillwatch.params import MotionParams
from stillwatch.session import run_folder, ship_package

MASK_SCHEMA = T.StructType(
    [
        T.StructField("camera_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("is_warmup", T.BooleanType()),
    ]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("camera_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("n_background", T.LongType()),
        T.StructField("n_shadow", T.LongType()),
        T.StructField("n_foreground", T.LongType()),
        T.StructField("is_warmup", T.BooleanType()),
    ]
)
CONTOURS_SCHEMA = T.StructType(
    [
        T.StructField("camera_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("is_warmup", T.BooleanType()),
        T.StructField("contours", T.ArrayType(S.CONTOUR)),
        T.StructField("areas", T.ArrayType(T.DoubleType())),
        T.StructField("boxes", T.ArrayType(S.BOX)),
    ]
)
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("camera_id", T.LongType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("fg_frames", T.LongType()),
        T.StructField("shadow_frames", T.LongType()),
    ]
)
SCHEMAS = {
    "mask": MASK_SCHEMA,
    "counts": COUNTS_SCHEMA,
    "contours": CONTOURS_SCHEMA,
    "motion": CONTOURS_SCHEMA,
    "activity": ACTIVITY_SCHEMA,
}

#: Frame numbers in one range of the routes table.
RANGE = 1024


def sample_plan(keys: DataFrame, params: MotionParams, prior_counts: DataFrame | None = None):
    """Key-only tables of the model's history.

    ``keys`` holds (camera_id, frame_no) of clean frames. A chunk is
    ``chunk_len`` consecutive frames of a camera by position, so chunks stay
    full however sparse the frame numbers are. Returns ``keyed`` (keys with
    position, chunk and sample flag), ``chunks`` (per chunk: the
    position of its first frame and the samples before it) and ``samples``
    (sample keys with their index in the camera's sample sequence).
    ``prior_counts`` (camera_id, frames_seen, prior_samples) continues a
    saved model.
    """
    p = params
    order_bucket = F.floor(F.col("frame_no") / F.lit(4096)).cast("long")
    keyed = with_position(keys, ["camera_id"], [F.col("frame_no")], order_bucket, name="pos")
    if prior_counts is not None:
        keyed = keyed.join(prior_counts, "camera_id", "left").withColumn(
            "pos", F.col("pos") + F.coalesce("frames_seen", F.lit(0))
        )
    else:
        keyed = keyed.withColumn("prior_samples", F.lit(0).cast("long"))
    keyed = keyed.withColumn("chunk", F.floor(F.col("pos") / F.lit(p.chunk_len)).cast("long"))
    keyed = keyed.withColumn("is_sample", (F.col("pos") < p.k) | (F.col("frame_no") % p.stride == 0))
    per_chunk = keyed.groupBy("camera_id", "chunk").agg(
        F.min("pos").alias("offset"),
        F.sum(F.col("is_sample").cast("long")).alias("n_chunk_samples"),
        F.max(F.coalesce("prior_samples", F.lit(0))).alias("prior_samples"),
    )
    chunk_bucket = F.floor(F.col("chunk") / F.lit(4096)).cast("long")
    chunks = with_sum_before(per_chunk, ["camera_id"], "chunk", "n_chunk_samples", chunk_bucket, name="s_before")
    chunks = chunks.withColumn("s_before", F.col("s_before") + F.col("prior_samples")).drop("n_chunk_samples")
    # Sample index: samples before the chunk plus the running count within it. The window runs on
    # the join's (camera_id, chunk) partitioning, so it adds no exchange.
    running = Window.partitionBy("camera_id", "chunk").orderBy("frame_no").rowsBetween(Window.unboundedPreceding, 0)
    keyed = keyed.join(chunks.select("camera_id", "chunk", "s_before"), ["camera_id", "chunk"]).withColumn(
        "sidx",
        F.when(F.col("is_sample"), F.col("s_before") + F.sum(F.col("is_sample").cast("long")).over(running) - 1),
    ).drop("s_before")
    samples = keyed.where("is_sample").select("camera_id", "frame_no", "chunk", "sidx")
    return keyed, chunks, samples


def history_pairs(chunks: DataFrame, params: MotionParams) -> DataFrame:
    """(camera_id, chunk, sidx) of the last ``n_samples`` samples before each chunk."""
    lo = F.greatest(F.col("s_before") - params.n_samples, F.lit(0))
    return chunks.where(F.col("s_before") > 0).select(
        "camera_id", "chunk", F.explode(F.sequence(lo, F.col("s_before") - 1)).alias("sidx")
    )


def routes(keys: DataFrame, params: MotionParams, seen: DataFrame | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """Which chunks use the frames of each range of ``RANGE`` frame numbers of a camera.

    One row per (camera_id, range, chunk), with the position ``offset`` of the chunk's first frame, its
    frame numbers ``own``, those of its history samples ``history``, and ``first_slot``, the first sample of
    a saved model that it uses (null when it uses none). ``wanted`` (camera_id, frame_no) leaves
    only the chunks that hold one of these frames.
    """
    keyed, chunks, samples = sample_plan(keys, params, seen)
    if wanted is not None:
        kept = keyed.join(wanted, ["camera_id", "frame_no"], "left_semi").select("camera_id", "chunk").distinct()
        chunks = chunks.join(kept, ["camera_id", "chunk"], "left_semi")
    own = keyed.groupBy("camera_id", "chunk").agg(F.collect_list("frame_no").alias("own"))
    history = history_pairs(chunks, params).join(samples.drop("chunk"), ["camera_id", "sidx"])
    history = history.groupBy("camera_id", "chunk").agg(F.collect_list("frame_no").alias("history"))
    plan = chunks.join(own, ["camera_id", "chunk"]).join(history, ["camera_id", "chunk"], "left")
    first = F.greatest(F.col("s_before") - params.n_samples, F.lit(0))
    plan = plan.select(
        "camera_id",
        "chunk",
        F.col("offset").cast("long").alias("offset"),
        "own",
        F.coalesce("history", F.array().cast("array<long>")).alias("history"),
        F.when(first < F.col("prior_samples"), first).alias("first_slot"),
    )
    ranges = F.array_distinct(F.transform(F.concat("own", "history"), lambda n: F.floor(n / RANGE)))
    return plan.withColumn("range", F.explode(ranges))


def first_per_frame(table: pa.Table, first_by: tuple[str, ...] = ("ts",)) -> pa.Table:
    """One row per frame_no: the first by ``first_by`` (nulls last), then by data; by default the clean frame."""
    if table.num_rows == 0:
        return table
    order = [(name, "ascending") for name in ("frame_no", *first_by, "data")]
    idx = pc.sort_indices(table, sort_keys=order, null_placement="at_end")
    table = table.take(idx)
    fnos = table.column("frame_no").to_numpy(zero_copy_only=False)
    keep = np.ones(len(fnos), dtype=bool)
    keep[1:] = fnos[1:] != fnos[:-1]
    return table.filter(pa.array(keep))


def _raw_frames(table: pa.Table) -> list[RawFrame]:
    hs, ws, cs, fnos = (table.column(c).to_pylist() for c in ("height", "width", "channels", "frame_no"))
    return [RawFrame(*row) for row in zip(fnos, hs, ws, cs, binary_values(table.column("data")), strict=True)]


def _history(table: pa.Table, params: MotionParams, first_by: tuple[str, ...]) -> list[LazyFrame | SavedFrame]:
    """A chunk's history samples, oldest first; those of a saved model are working frames already."""
    saved = table.filter(pc.is_valid(table.column("codec")))
    raw = _raw_frames(first_per_frame(table.filter(pc.is_null(table.column("codec"))), first_by))
    hist = [(f.frame_no, LazyFrame(f, params)) for f in raw]
    for f, codec in zip(_raw_frames(saved), saved.column("codec").to_pylist(), strict=True):
        working = np.frombuffer(unpack(f.data, codec), dtype=np.uint8).reshape(f.height, f.width)
        hist.append((f.frame_no, SavedFrame(working)))
    hist.sort(key=lambda t: t[0])
    return [w for _, w in hist][-params.n_samples :]


def _chunk_function(params: MotionParams, mode: str, schema: T.StructType, emit_only: bool, first_by: tuple[str, ...]):
    empty = schema_empty(schema)
    with_contours = mode in ("contours", "motion")
    min_area = params.min_area if mode == "motion" else 0.0
    made = ("is_warmup", "contours", "areas", "boxes", "sample")
    copied = [f.name for f in schema.fields if f.name not in made] if with_contours else []

    def run(table: pa.Table) -> pa.Table:
        left = first_per_frame(table.filter(table.column("is_own")), first_by)
        if left.num_rows == 0:
            return empty
        hist = _history(table.filter(pc.invert(table.column("is_own"))), params, first_by)
        camera, chunk, offset = (left.column(c)[0].as_py() for c in ("camera_id", "chunk", "offset"))
        seed = (int(camera) * 1_000_003 + int(chunk)) % (2**63)
        lazy = params.model == "samples"
        if lazy:
            model = StillModel(params, hist, offset)
        else:
            model = new_model(params, samples=[f.whole for f in hist], frames_seen=offset, seed=seed)
        frames = _raw_frames(left)
        emit = left.column("emit").to_pylist() if emit_only else [True] * len(frames)
        rows: dict = {name: [] for name in schema.names}
        heat_fg = heat_sh = None
        taken: list = []
        for i, raw in enumerate(frames):
            fno, frame = raw.frame_no, LazyFrame(raw, params)
            sampled = is_sample(model.frames_seen, fno, params.k, params.stride)
            if lazy and not emit[i]:
                model.take(frame, fno)
                continue
            mask, warm = model.apply(frame if lazy else frame.whole, fno)
            if not emit[i]:
                continue
            if mode == "activity":
                if warm:
                    continue
                if heat_fg is None:
                    heat_fg = np.zeros(mask.shape, np.int32)
                    heat_sh = np.zeros(mask.shape, np.int32)
                heat_fg += mask != 0
                heat_sh += mask == 127
                continue
            rows["camera_id"].append(camera)
            rows["frame_no"].append(fno)
            rows["is_warmup"].append(warm)
            if mode == "mask":
                rows["height"].append(mask.shape[0])
                rows["width"].append(mask.shape[1])
                rows["channels"].append(1)
                rows["data"].append(mask)
            elif mode == "counts":
                bg, sh, fg = mask_counts(mask)
                rows["n_background"].append(bg)
                rows["n_shadow"].append(sh)
                rows["n_foreground"].append(fg)
            else:
                cont = [] if (warm and params.suppress_warmup) else mask_contours(mask, params, min_area=min_area)
                rows["contours"].append(cont)
                if "sample" in rows:
                    rows["sample"].append(pack(frame.whole.tobytes()) if sampled else None)
                taken.append(i)
        if mode == "activity":
            if heat_fg is None:
                return empty
            ys, xs = np.nonzero(heat_fg)
            return pa.table(
                {
                    "camera_id": pa.array(np.full(len(xs), camera, np.int64)),
                    "x": pa.array(xs.astype(np.int32)),
                    "y": pa.array(ys.astype(np.int32)),
                    "fg_frames": pa.array(heat_fg[ys, xs].astype(np.int64)),
                    "shadow_frames": pa.array(heat_sh[ys, xs].astype(np.int64)),
                }
            )
        shapes = contour_columns(rows["contours"], min_area) if with_contours else {}
        cols = {}
        for f in schema.fields:
            if f.name in copied:
                src = left.column(f.name).take(pa.array(taken, pa.int64()))
                # Times arrive in the session's time zone and must leave in UTC.
                cols[f.name] = src.cast(arrow_type(f.dataType))
            elif f.name in ("data", "sample"):
                cols[f.name] = pack_binary(rows[f.name])
            elif f.name in shapes:
                cols[f.name] = shapes[f.name]
            else:
                cols[f.name] = pa.array(rows[f.name], type=arrow_type(f.dataType))
        return pa.table(cols)

    return run


def arrow_type(dt: T.DataType) -> pa.DataType:
    return {
        T.LongType(): pa.int64(),
        T.IntegerType(): pa.int32(),
        T.BooleanType(): pa.bool_(),
        T.StringType(): pa.string(),
        T.BinaryType(): pa.binary(),
        T.TimestampType(): pa.timestamp("us", tz="UTC"),
    }[dt]


def schema_empty(schema: T.StructType) -> pa.Table:
    shapes = contour_columns([])
    return pa.schema(
        [pa.field(f.name, shapes[f.name].type if f.name in shapes else arrow_type(f.dataType)) for f in schema.fields]
    ).empty_table()


def chunk_partitions(spark) -> int:
    """Partitions for chunk groups: the shuffle setting, and at least four per core.

    A chunk takes seconds, so a few chunks more in one task are felt where there are few in all: up to 1,000
    partitions, there are 16 per core.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cores = spark.sparkContext.defaultParallelism
    return max(configured, 4 * cores, min(16 * cores, 1000))


def run_background(
    clean: DataFrame,
    params: MotionParams = MotionParams(),
    mode: str = "contours",
    emit: str | None = None,
    prior: DataFrame | None = None,
    live: DataFrame | None = None,
    first_by: tuple[str, ...] = ("ts",),
    keep: tuple[str, ...] = (),
    samples: bool = False,
) -> DataFrame:
    """Run the background model over frames and return one row per frame (or heat map cell).

    ``clean`` holds frame rows that pass validation; several rows of one key
    are allowed and resolved inside each chunk: the first by ``first_by``, then
    by data, counts. So no separate shuffle of the pixel data is needed to
    remove copies.

    ``mode`` picks the output: ``mask``, ``counts``, ``contours`` (all outer
    contours of each mask with their areas and boxes), ``motion`` (only those of at
    least ``params.min_area``) or ``activity``. ``emit`` names
    a boolean column of ``clean``: only chunks holding such rows are
    processed and only those rows are returned, while every frame still
    counts as history. ``prior`` is a saved model (camera_id, slot,
    frame_no, data, frames_seen, and ``codec`` where data is compressed) of
    working frames that precede ``clean``. ``live`` (camera_id, frame_no) names
    the frames that count at all; by default all do. With contours,
    ``keep`` names further columns to return, and with ``samples`` the column
    ``sample`` has the compressed working frame of every history sample.
    """
    p = params
    spark = clean.sparkSession
    ship_package(spark)
    cols = list(dict.fromkeys(["camera_id", "frame_no", "ts", "height", "width", "channels", "dtype", "data", *first_by, *keep]))
    frames = clean.select(*cols, *([F.col(emit).alias("emit")] if emit else []))
    seen = None
    if prior is not None:
        seen = prior.groupBy("camera_id").agg(
            F.max("frames_seen").cast("long").alias("frames_seen"), F.count(F.lit(1)).cast("long").alias("prior_samples")
        )
    keys = (frames if live is None else live).select("camera_id", "frame_no").distinct()
    wanted = frames.where("emit").select("camera_id", "frame_no") if emit else None
    # Written to the shared folder and read back: that cuts the lineage, and Spark knows the table's
    # size, so it is broadcast while small. The frames themselves are re-read rather than kept.
    folder = f"{run_folder(spark, 'background-routes')}/routes"
    planned = routes(keys, p, seen, wanted)
    planned.write.parquet(folder)
    planned = spark.read.schema(planned.schema).parquet(folder)

    is_own = F.array_contains("own", F.col("frame_no"))
    routed = (
        frames.withColumn("range", F.floor(F.col("frame_no") / RANGE))
        .join(planned, ["camera_id", "range"])
        .where(is_own | F.array_contains("history", F.col("frame_no")))
        .select(*frames.columns, "chunk", "offset", is_own.alias("is_own"), F.lit(None).cast("string").alias("codec"))
    )
    if prior is not None:
        users = planned.where(F.col("first_slot").isNotNull()).select("camera_id", "chunk", "offset", "first_slot").distinct()
        codec = F.col("codec") if "codec" in prior.columns else F.lit("raw")
        saved = prior.select("camera_id", "slot", "frame_no", "data", codec.alias("codec")).join(users, "camera_id")
        shape = (p.work_height, p.work_width, 1)
        saved = saved.where(F.col("slot") >= F.col("first_slot")).select(
            *["camera_id", "chunk", "offset", "frame_no", "data", "codec", F.lit(False).alias("is_own")],
            *[F.lit(n).alias(c) for n, c in zip(shape, ("height", "width", "channels"), strict=True)],
        )
        routed = routed.unionByName(saved, allowMissingColumns=True)
    schema = SCHEMAS[mode]
    if mode in ("contours", "motion"):
        more = [clean.schema[c] for c in keep if c not in schema.names]
        more += [T.StructField("sample", T.BinaryType())] if samples else []
        schema = T.StructType(schema.fields + more)
    # Chunks cost CPU, not bytes: hash them into a fixed number of partitions, which adaptive execution
    # keeps as they are; grouping adds no exchange.
    routed = routed.repartition(chunk_partitions(spark), "camera_id", "chunk")
    out = routed.groupBy("camera_id", "chunk").applyInArrow(_chunk_function(p, mode, schema, bool(emit), first_by), schema)
    if mode == "activity":
        out = out.groupBy("camera_id", "x", "y").agg(
            F.sum("fg_frames").cast("long").alias("fg_frames"), F.sum("shadow_frames").cast("long").alias("shadow_frames")
        )
    return out
