"""Import, ingest and storage jobs for frame files and frame messages.

The ``frame_files`` table holds what Spark's binaryFile source gives for the
inbox folder (path, modificationTime, length, content); ``frame_messages``
holds the message feed (msg_offset, received_at, value). The jobs decode both
safely, keep one frame per key and write versioned, partitioned stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch import schema as S
from stillwatch.operators import validate as va
from stillwatch.operators.frames import frame_bucket
from stillwatch.operators.motion import log_line
from stillwatch.operators.sequence import with_later_min, with_position
from stillwatch.params import MotionParams
from stillwatch.plans.motion_jobs import detect_motion_frames
from stillwatch.session import run_folder, tune_for_frames
from stillwatch.sources import frame_files as ff
from stillwatch.sources import frame_messages as fm
from stillwatch.sources import store
from stillwatch.sources.tables import read_frames, read_table

WORKING = MotionParams()

# Stored frames from the feed: of the ok messages of a key, the latest received, then the largest offset.
INGEST_FRAME_MESSAGES_SQL = f"""
WITH parsed AS ({fm.IMPORT_FRAME_MESSAGES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY camera_id, frame_no ORDER BY received_at DESC, msg_offset DESC) AS rn
  FROM parsed WHERE ok)
SELECT camera_id, frame_no, ts, height, width, channels, dtype, data FROM ranked WHERE rn = 1"""

SCAN_FRAME_FILES_SQL = "SELECT path, modificationTime, length, content FROM frame_files"

# Camera from the last 'cam-<n>/' folder of the path; number prefix of the file name.
REPLAY_ORDER_SQL = """
WITH f AS (
  SELECT path,
         TRY_CAST(regexp_extract(path, '.*/cam-([0-9]+)/', 1) AS BIGINT) AS camera_id,
         regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([^_]*)', 1) AS prefix
  FROM frame_files),
n AS (
  SELECT path, camera_id,
         CASE WHEN regexp_matches(prefix, '^[0-9]+$') THEN TRY_CAST(prefix AS BIGINT) END AS name_no
  FROM f)
SELECT path, camera_id, name_no,
       CAST(row_number() OVER (PARTITION BY camera_id ORDER BY name_no ASC NULLS LAST, path) - 1 AS INTEGER)
         AS replay_rank
FROM n"""


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frame_files").select(*S.BINARY_FILE.names)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frame_messages").select(*S.FRAME_MESSAGES.names)


def scan_frame_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored listing of the frame folder, one row per file, binaryFile schema."""
    return _files(spark, tables_dir)


def import_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded frame files: frame rows, or error rows for unreadable or unsafe files."""
    return ff.import_frames(_files(spark, tables_dir))


def import_frame_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed frame messages: frame rows, or error rows for malformed messages."""
    return fm.import_frame_messages(_messages(spark, tables_dir)).drop("value_chars")


def error_rows(files: DataFrame | None, imported_files: DataFrame | None, parsed_messages: DataFrame | None) -> DataFrame:
    """The quarantine table: failed files and failed messages with where they came from."""
    parts = []
    if files is not None:
        sizes = files.select("path", F.col("length").alias("size"))
        parts.append(imported_files.where(~F.col("ok")).join(sizes, "path").select(
            F.lit("file").alias("source"), F.col("path").alias("ref"), "camera_id", "error", F.col("size").cast("long")
        ))
    if parsed_messages is not None:
        parts.append(parsed_messages.where(~F.col("ok")).select(
        F.lit("message").alias("source"),
        F.col("msg_offset").cast("string").alias("ref"),
        F.lit(None).cast("long").alias("camera_id"),
        "error",
        F.col("value_chars").alias("size"),
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def import_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of failed files and messages; return its rows."""
    files = _files(spark, tables_dir)
    errors = error_rows(files, ff.import_frames(files), fm.import_frame_messages(_messages(spark, tables_dir)))
    return store.commit(spark, run_folder(spark, "import-errors"), errors)


def replay_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera, files ranked by the number at the start of their names."""
    files = _files(spark, tables_dir).select("path", ff.camera_of_path().alias("camera_id"))
    prefix = F.regexp_extract(ff.name_of_path(), r"^([^_]*)", 1)
    files = files.withColumn("name_no", F.when(prefix.rlike(r"^[0-9]+$"), prefix.try_cast("long")))
    bucket = F.struct(F.col("name_no").isNull().alias("n"), F.floor(F.col("name_no") / F.lit(4096)).alias("b"))
    ranked = with_position(files, ["camera_id"], [F.col("name_no").asc_nulls_last(), F.col("path")], bucket, "replay_rank")
    return ranked.select("path", "camera_id", "name_no", F.col("replay_rank").cast("int"))


def late_frame_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files written after a file of the same camera with a higher frame number."""
    files = _files(spark, tables_dir)
    ok = ff.import_frames(files).where("ok").select("path", "camera_id", "frame_no")
    ok = ok.join(files.select("path", "modificationTime"), "path")
    ok = ok.withColumn("mt", F.unix_micros("modificationTime"))
    later = with_later_min(ok, ["camera_id"], "frame_no", "mt", frame_bucket(), name="later_mt")
    late = F.coalesce(F.col("later_mt") < F.col("mt"), F.lit(False))
    return later.select(
        "path",
        "camera_id",
        "frame_no",
        "modificationTime",
        late.alias("is_late"),
        F.when(late, (F.col("mt") - F.col("later_mt")) / F.lit(1e6)).alias("lateness_seconds"),
    )


def latest_per_key(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per (camera_id, frame_no): the greatest by ``order`` (combined map-side)."""
    fields = [c for c in rows.columns if c not in ("camera_id", "frame_no")]
    pick = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in fields if c not in order])).alias("_p")
    return rows.groupBy("camera_id", "frame_no").agg(pick).select("camera_id", "frame_no", "_p.*")


def decoded_file_frames(files: DataFrame, imported: DataFrame) -> DataFrame:
    """Ok file rows as frames, one per key: the latest write wins; ts is the file time."""
    ok = imported.where("ok").join(files.select("path", "modificationTime"), "path")
    latest = latest_per_key(ok.select("camera_id", "frame_no", "modificationTime", "path", "height", "width", "channels", "dtype", "data"),
                            ["modificationTime", "path"])
    return latest.select(F.col("modificationTime").alias("ts"), *[c for c in latest.columns if c != "modificationTime"]).select(
        *S.FRAME_COLUMNS
    )


def _read_store(df: DataFrame) -> DataFrame:
    return df.select(F.col("camera_id").cast("long"), *[c for c in S.FRAME_COLUMNS if c != "camera_id"])


def ingest_files(spark: SparkSession, files: DataFrame, store_dir: str, errors_dir: str) -> DataFrame:
    """Decode a batch of files into the frames store; failed files go to the error table."""
    imported = ff.import_frames(files)
    store.commit(spark, errors_dir, error_rows(files, imported, None))
    written = store.merge_by_key(
        spark, store_dir, decoded_file_frames(files, imported), ["camera_id", "frame_no"], S.FRAME_COLUMNS, ["camera_id"]
    )
    return _read_store(written)


def ingest_frame_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame files into a new frames store partitioned by camera, failed files set aside."""
    base = run_folder(spark, "ingest-files")
    return ingest_files(spark, _files(spark, tables_dir), f"{base}/frames", f"{base}/errors")


def ingest_frame_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message feed into a frames store, redeliveries dropped, bad messages set aside."""
    base = run_folder(spark, "ingest-messages")
    parsed = fm.import_frame_messages(_messages(spark, tables_dir))
    store.commit(spark, f"{base}/errors", error_rows(None, None, parsed))
    ok = parsed.where("ok").select("camera_id", "frame_no", "received_at", "msg_offset", "ts", "height", "width", "channels", "dtype", "data")
    latest = latest_per_key(ok, ["received_at", "msg_offset"]).select(*S.FRAME_COLUMNS)
    written = store.merge_by_key(spark, f"{base}/frames", latest, ["camera_id", "frame_no"], S.FRAME_COLUMNS, ["camera_id"])
    return _read_store(written)


def write_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean frames written as a new version of a store partitioned by camera; return it read back."""
    clean = va.valid_frames(read_frames(spark, tables_dir))
    written = store.commit(spark, run_folder(spark, "frames-store"), clean, ["camera_id"])
    return _read_store(written)


def upsert_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge decoded frame files into a store that starts as the clean frames."""
    table = run_folder(spark, "frames-store")
    store.commit(spark, table, va.valid_frames(read_frames(spark, tables_dir)), ["camera_id"])
    files = _files(spark, tables_dir)
    incoming = decoded_file_frames(files, ff.import_frames(files))
    merged = store.merge_by_key(spark, table, incoming, ["camera_id", "frame_no"], S.FRAME_COLUMNS, ["camera_id"])
    return _read_store(merged)


def replay_motion_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay stored frame files 0 to 100 per camera with a verdict and log line per frame."""
    tune_for_frames(spark)
    files = _files(spark, tables_dir)
    imported = ff.import_frames(files)
    usable = imported.where(F.col("ok") & va.reject_reason().isNull())
    ok = usable.join(files.select("path", "modificationTime"), "path")
    chosen = latest_per_key(
        ok.select("camera_id", "frame_no", "modificationTime", "path", "height", "width", "channels", "dtype", "data"),
        ["modificationTime", "path"],
    ).where((F.col("frame_no") >= 0) & (F.col("frame_no") <= 100))
    frames = chosen.select(F.col("modificationTime").alias("ts"), *[c for c in chosen.columns if c != "modificationTime"])
    rec = detect_motion_frames(frames.select(*S.FRAME_COLUMNS), WORKING)
    prefix = F.regexp_extract(ff.name_of_path(), r"^([^_]*)", 1)
    names = chosen.select("camera_id", "frame_no", "path").withColumn(
        "name_no", F.when(prefix.rlike(r"^[0-9]+$"), prefix.try_cast("long"))
    )
    bucket = F.struct(F.col("name_no").isNull().alias("n"), F.floor(F.col("name_no") / F.lit(4096)).alias("b"))
    ranked = with_position(names, ["camera_id"], [F.col("name_no").asc_nulls_last(), F.col("path")], bucket, "replay_rank")
    return rec.join(ranked.select("camera_id", "frame_no", "replay_rank"), ["camera_id", "frame_no"]).select(
        "camera_id",
        "frame_no",
        F.col("replay_rank").cast("int"),
        "contours_len",
        "is_movement_present",
        log_line(F.col("frame_no"), F.col("contours_len")).alias("log_line"),
    )
