"""Jobs over the stored frames table that need no pixel work.

Each job takes a session and the folder holding the tables and returns a
DataFrame. The SQL constants state the same results over views named after
the tables, for checking the jobs with another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillwatch.operators import frames as fr
from stillwatch.operators import validate as va
from stillwatch.session import run_folder
from stillwatch.sources import store
from stillwatch.sources.tables import read_frames, read_table

# Clean frames: the rows the pixel jobs can use, one per key.
CLEAN_FRAMES_CTE = """
ok_rows AS (
  SELECT * FROM frames
  WHERE camera_id IS NOT NULL AND frame_no IS NOT NULL AND frame_no >= 0
    AND dtype = 'uint8' AND height >= 1 AND width >= 1 AND channels IN (1, 3)
    AND data IS NOT NULL
    AND octet_length(data) = CAST(height AS BIGINT) * width * channels
),
clean AS (
  SELECT camera_id, frame_no, ts, height, width, channels, dtype, data FROM (
    SELECT *, row_number() OVER (
      PARTITION BY camera_id, frame_no ORDER BY ts ASC NULLS LAST, data ASC) AS rn
    FROM ok_rows)
  WHERE rn = 1
)"""

VALID_FRAMES_SQL = f"WITH {CLEAN_FRAMES_CTE} SELECT * FROM clean"

REJECTED_FRAMES_SQL = """
SELECT camera_id, frame_no, ts, dtype, reason, CAST(octet_length(data) AS BIGINT) AS data_length
FROM (
  SELECT *, CASE
    WHEN camera_id IS NULL OR frame_no IS NULL THEN 'null_key'
    WHEN frame_no < 0 THEN 'negative_frame_no'
    WHEN dtype IS NULL OR dtype <> 'uint8' THEN 'bad_dtype'
    WHEN height IS NULL OR width IS NULL OR height < 1 OR width < 1
         OR channels IS NULL OR channels NOT IN (1, 3) THEN 'bad_shape'
    WHEN data IS NULL THEN 'missing_data'
    WHEN octet_length(data) <> CAST(height AS BIGINT) * width * channels THEN 'length_mismatch'
  END AS reason
  FROM frames)
WHERE reason IS NOT NULL"""

DEDUPE_FRAMES_SQL = "SELECT DISTINCT camera_id, frame_no, ts, height, width, channels, dtype, data FROM frames"

NUMBER_FRAMES_SQL = f"""WITH {CLEAN_FRAMES_CTE}
SELECT camera_id, frame_no, ts,
       row_number() OVER (PARTITION BY camera_id ORDER BY ts ASC NULLS LAST, frame_no) - 1 AS seq
FROM clean"""

CAP_FRAMES_SQL = f"""WITH {CLEAN_FRAMES_CTE}
SELECT camera_id, frame_no, ts FROM clean WHERE frame_no BETWEEN 0 AND 100"""

# Gaps from the clean CTE: runs of missing numbers between consecutive frames.
GAPS_FROM_CLEAN = """
SELECT camera_id, frame_no + 1 AS gap_from, next_no - 1 AS gap_to, next_no - frame_no - 1 AS missing
FROM (SELECT camera_id, frame_no,
             lead(frame_no) OVER (PARTITION BY camera_id ORDER BY frame_no) AS next_no
      FROM clean)
WHERE next_no > frame_no + 1"""

FRAME_GAPS_SQL = f"WITH {CLEAN_FRAMES_CTE} {GAPS_FROM_CLEAN}"

FRAME_DIGESTS_SQL = f"""WITH {CLEAN_FRAMES_CTE}
SELECT camera_id, frame_no, md5(data) AS md5, CAST(octet_length(data) AS BIGINT) AS n_bytes,
       CAST(height AS VARCHAR) || 'x' || CAST(width AS VARCHAR) || 'x' || CAST(channels AS VARCHAR) AS shape
FROM clean"""

CAMERA_REGISTRY_CHECK_SQL = f"""WITH {CLEAN_FRAMES_CTE},
per_cam AS (
  SELECT c.camera_id, count(*) AS frames,
         count(DISTINCT (c.width, c.height, c.channels)) AS shapes,
         CASE WHEN max(r.camera_id) IS NULL THEN NULL
              ELSE bool_or(c.width IS DISTINCT FROM r.width OR c.height IS DISTINCT FROM r.height
                           OR c.channels IS DISTINCT FROM r.channels) END AS shape_mismatch
  FROM clean c LEFT JOIN cameras r ON c.camera_id = r.camera_id
  GROUP BY c.camera_id)
SELECT coalesce(r.camera_id, p.camera_id) AS camera_id,
       r.camera_id IS NOT NULL AS in_registry,
       coalesce(p.frames, 0) AS frames,
       CAST(coalesce(p.shapes, 0) AS INTEGER) AS shapes,
       p.shape_mismatch
FROM cameras r FULL OUTER JOIN per_cam p ON r.camera_id = p.camera_id"""

FEED_QUALITY_REPORT_SQL = f"""WITH {CLEAN_FRAMES_CTE},
gaps AS ({GAPS_FROM_CLEAN}),
arrived AS (SELECT camera_id, count(*) AS n_rows, count(DISTINCT frame_no) AS keys
            FROM frames WHERE camera_id IS NOT NULL GROUP BY camera_id),
dist AS (SELECT camera_id, count(*) AS distinct_rows
         FROM (SELECT DISTINCT * FROM frames WHERE camera_id IS NOT NULL) GROUP BY camera_id),
good AS (SELECT camera_id, count(*) AS clean_frames, min(ts) AS first_ts, max(ts) AS last_ts
         FROM clean GROUP BY camera_id),
bad AS (SELECT camera_id, count(*) AS rejected_rows FROM ({REJECTED_FRAMES_SQL})
        WHERE camera_id IS NOT NULL GROUP BY camera_id),
miss AS (SELECT camera_id, sum(missing) AS missing_frames FROM gaps GROUP BY camera_id)
SELECT a.camera_id, a.n_rows, d.distinct_rows, a.keys,
       coalesce(g.clean_frames, 0) AS clean_frames,
       coalesce(b.rejected_rows, 0) AS rejected_rows,
       CAST(coalesce(m.missing_frames, 0) AS BIGINT) AS missing_frames,
       g.first_ts, g.last_ts
FROM arrived a
LEFT JOIN dist d USING (camera_id) LEFT JOIN good g USING (camera_id)
LEFT JOIN bad b USING (camera_id) LEFT JOIN miss m USING (camera_id)"""


CAMERA_FRAME_RATES_SQL = f"""WITH {CLEAN_FRAMES_CTE},
per AS (
  SELECT camera_id, count(*) AS frames, min(ts) AS first_ts, max(ts) AS last_ts,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span_seconds
  FROM clean WHERE ts IS NOT NULL GROUP BY camera_id)
SELECT p.camera_id, p.frames, p.first_ts, p.last_ts, p.span_seconds,
       CASE WHEN p.span_seconds > 0 THEN (p.frames - 1) / p.span_seconds END AS measured_fps,
       c.fps AS declared_fps,
       CASE WHEN c.fps > 0 THEN (CASE WHEN p.span_seconds > 0 THEN (p.frames - 1) / p.span_seconds END) / c.fps END
         AS fps_ratio
FROM per p LEFT JOIN cameras c ON p.camera_id = c.camera_id"""

BLACK_FRAMES_SQL = f"""WITH {CLEAN_FRAMES_CTE}
SELECT camera_id, frame_no, ts, CAST(octet_length(data) AS BIGINT) AS n_bytes
FROM clean WHERE hex(data) = repeat('0', 2 * octet_length(data))"""


def clean_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.valid_frames(read_frames(spark, tables_dir))


def valid_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean frames: readable uint8 frames, one per camera and frame number; the rest is set aside."""
    rejected_frames(spark, tables_dir)
    return clean_frames(spark, tables_dir)


def rejected_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table: every unusable frame row with the first rule it breaks."""
    return store.commit(spark, run_folder(spark, "quarantine"), va.rejected_frames(read_frames(spark, tables_dir)))


def dedupe_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames store without repeated deliveries."""
    return va.dedupe_frames(read_frames(spark, tables_dir))


def clean_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.clean_keys(read_frames(spark, tables_dir))


def number_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture-order position of every clean frame within its camera."""
    return fr.number_frames(clean_keys(spark, tables_dir))


def cap_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One capture run per camera: clean frames 0 to 100."""
    return fr.cap_frames(clean_keys(spark, tables_dir)).select("camera_id", "frame_no", "ts")


def frame_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of dropped frame numbers per camera."""
    return fr.frame_gaps(clean_keys(spark, tables_dir))


def frame_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of clean frames."""
    return fr.frame_digests(clean_frames(spark, tables_dir))


def camera_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry against stored frames."""
    return fr.camera_registry_check(read_table(spark, tables_dir, "cameras"), clean_frames(spark, tables_dir))


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-camera feed health: arrivals, repeats, rejects and missing frames."""
    frames = read_frames(spark, tables_dir)
    keys = va.clean_keys(frames)
    return fr.feed_quality_report(frames, keys, va.rejected_frames(frames), fr.frame_gaps(keys))


def camera_frame_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured against declared frame rate per camera."""
    return fr.camera_frame_rates(clean_keys(spark, tables_dir), read_table(spark, tables_dir, "cameras"))


def black_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean frames that are entirely black."""
    return fr.black_frames(clean_frames(spark, tables_dir))
