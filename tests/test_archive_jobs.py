"""Movement footage, searched recordings and the live dashboard against plain Python and batch jobs."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from stillwatch import schema as S
from stillwatch.operators import validate as va
from stillwatch.plans import archive_jobs, stream_jobs
from stillwatch.plans.motion_jobs import detect_motion_frames
from stillwatch.sources import store
from stillwatch.streaming import sinks

RECORDINGS = (
    "recording_id long, camera_id long, started_at timestamp, fps double, height int, width int, channels int, data binary"
)


def test_footage_near_movement_is_kept_byte_for_byte(spark, sf001):
    frames = spark.read.parquet(f"{sf001}/frames.parquet")
    clean = {(r.camera_id, r.frame_no): bytes(r.data) for r in va.valid_frames(frames).collect()}
    cameras = {c for c, _ in clean}
    moving = {(c, min(f for k, f in clean if k == c) + 12) for c in sorted(cameras)[:3]}  # made-up verdicts
    records = spark.createDataFrame([(*m, True) for m in moving] + [(c, 0, False) for c in cameras], "camera_id long, frame_no long, is_movement_present boolean")
    for margin in (0, 10):
        got = {(r.camera_id, r.frame_no): bytes(r.data) for r in archive_jobs.footage_near_movement(frames, records, margin).collect()}
        assert got == {k: v for k, v in clean.items() if any(k[0] == c and abs(k[1] - f) <= margin for c, f in moving)}


def _recording(moving, n=12, size=(48, 64, 3)):
    """A made-up scene in which a bright block stands in the frames ``moving``."""
    scene = np.random.default_rng(5).integers(60, 90, size, dtype=np.uint8)
    out = []
    for k in range(n):
        frame = scene.copy()
        if k in moving:
            frame[10:30, 10:40] = 250
        out.append(frame.tobytes())
    return b"".join(out)


def test_recordings_are_searched_each_by_itself(spark):
    at = dt.datetime(2026, 3, 2)
    whole = _recording({4, 5, 9})
    rows = [
        (1, 7, at, 2.0, 48, 64, 3, whole + b"\x01\x02"),  # ends within a frame
        (2, 7, at, None, 48, 64, 3, _recording({6})),
        (3, 7, at, float("nan"), 48, 64, 3, _recording(set())),
        (4, 8, at, 1.0, 48, 64, 3, None),
        (5, 8, at, 1.0, 48, 64, 3, b"short"),
        (6, 8, at, 1.0, 0, 64, 3, whole),
        (7, 8, at, 1.0, 48, 64, 2, whole),
    ]
    table = spark.createDataFrame(rows, RECORDINGS)
    got = sorted(tuple(r) for r in archive_jobs.movement_segments(table).collect())
    assert got == [(1, 7, 0, 4, 5, 1, 2.0), (1, 7, 1, 9, 9, 1, 4.5), (2, 7, 0, 6, 6, 1, None)]
    reasons = {r[0]: r[1] for r in table.select("recording_id", archive_jobs.unreadable_recording()).collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "no data", 5: "shorter than one frame", 6: "bad size", 7: "bad channels"}


def test_recording_verdicts_equal_those_of_stored_frames(spark, sf001):
    recordings = spark.read.parquet(f"{sf001}/recordings.parquet")
    frames = archive_jobs.recorded_frames(recordings).select(
        F.col("recording_id").alias("camera_id"), "frame_no", F.lit(None).cast("timestamp").alias("ts"),
        "height", "width", "channels", F.lit("uint8").alias("dtype"), "data",
    )
    want = {(r.camera_id, r.frame_no) for r in detect_motion_frames(frames).where("is_movement_present").collect()}
    got = archive_jobs.index_recordings(spark, sf001).collect()
    assert {(r.recording_id, n) for r in got for n in range(r.first_frame_no, r.last_frame_no + 1)} == want


def test_dashboard_follows_the_stream_and_survives_a_restart(spark, odd, tmp_path):
    files = spark.read.parquet(f"{odd}/frame_files.parquet")
    inbox, base = str(tmp_path / "inbox"), str(tmp_path / "run")
    (tmp_path / "inbox").mkdir()
    stream = spark.readStream.schema(S.BINARY_FILE).option("recursiveFileLookup", "true").parquet(inbox)
    parts = [files.where(f"pmod(xxhash64(path), 2) = {k}") for k in (0, 1)]
    total = F.sum(F.col("failed_files") + F.col("late_files") + F.col("frames"))
    arrived = 0
    for k, part in enumerate(parts):
        part.write.parquet(f"{inbox}/{k}")
        arrived += part.count()
        sinks.finish(stream_jobs.start_dashboard(stream, base, once=True))
        shown = store.read_current(spark, f"{base}/current")
        assert shown.agg(total).first()[0] == arrived == spark.read.parquet(f"{base}/records").count()
    want = stream_jobs.camera_totals(spark.read.parquet(f"{base}/records"))
    want = want.select("camera_id", "failed_files", "late_files", "frames", "movement_frames", "latest.*")
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, shown.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_absurd_recording_size_is_set_aside(spark):
    rows = [(1, 2**31 - 1, 2**31 - 1, 3, b"x" * 12), (2, 2, 2, 3, b"x" * 24)]
    recordings = spark.createDataFrame(rows, "recording_id long, height int, width int, channels int, data binary")
    assert [r["recording_id"] for r in archive_jobs.recorded_frames(recordings).collect()] == [2, 2]
