"""Batch and streaming motion jobs: laws that must hold on the stored tables."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillwatch import schema as S
from stillwatch.operators import annotate
from stillwatch.operators import background as bg
from stillwatch.operators import validate as va
from stillwatch.params import MotionParams
from stillwatch.plans import model_jobs, motion_jobs, stream_jobs
from stillwatch.plans.motion_jobs import detect_motion_frames
from stillwatch.session import run_folder
from stillwatch.streaming import sinks
from stillwatch.streaming.motion_batches import read_records, stream_records

KEY = ["camera_id", "frame_no"]
VERDICT = ["camera_id", "frame_no", "contours_len", "is_movement_present", "is_warmup", "boxes"]


def rows(df, cols=VERDICT):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def batch_result(spark, sf001):
    return rows(motion_jobs.detect_motion(spark, sf001))


def test_chunk_size_does_not_matter(spark, sf001, batch_result):
    clean = va.valid_frames(spark.read.parquet(f"{sf001}/frames.parquet"))
    small = detect_motion_frames(clean, MotionParams(chunk_len=2))
    assert rows(small) == batch_result


def test_stream_equals_batch(spark, sf001, batch_result):
    got = stream_jobs.detect_motion_stream(spark, sf001)
    assert got.where("is_late").count() == 0
    assert rows(got) == batch_result


def test_stream_restart_and_late_frames(spark, odd, tmp_path):
    frames = spark.read.parquet(f"{odd}/frames.parquet")
    clean = va.valid_frames(frames)
    inbox = str(tmp_path / "inbox")
    early, late = clean.where("frame_no < 4"), clean.where("frame_no >= 4")
    early.write.parquet(f"{inbox}/a")
    stream = spark.readStream.schema(S.FRAMES).option("recursiveFileLookup", "true").parquet(inbox)
    base = str(tmp_path / "motion")
    sinks.finish(stream_jobs.start_frame_motion(stream, base))
    late.write.parquet(f"{inbox}/b")
    again = clean.where("frame_no = 2")
    again.write.parquet(f"{inbox}/c")
    sinks.finish(stream_jobs.start_frame_motion(stream, base))
    got = read_records(spark, base)
    on_time = got.where("not is_late")
    assert rows(on_time) == rows(detect_motion_frames(clean))
    lates = got.where("is_late")
    assert lates.count() == again.count()
    assert lates.where("contours_len is not null or is_movement_present is not null").count() == 0


def test_resume_from_snapshot_equals_full_run(spark, data_root):
    d = f"{data_root}/sf0.01"
    clean = va.valid_frames(spark.read.parquet(f"{d}/frames.parquet"))
    full = detect_motion_frames(clean).where("frame_no >= 60")
    resumed = model_jobs.resume_motion(clean, 60)
    assert rows(resumed) == rows(full)


def test_backfill_equals_full_run(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = model_jobs.backfill_motion(spark, d)
    lo = model_jobs.BACKFILL_FROM.strftime("%Y-%m-%d")
    hi = model_jobs.BACKFILL_TO.strftime("%Y-%m-%d")
    full = motion_jobs.detect_motion(spark, d).where(
        (F.col("ts") >= F.to_timestamp(F.lit(lo))) & (F.col("ts") < F.to_timestamp(F.lit(hi)))
    )
    assert rows(got) == rows(full)


def test_snapshot_laws(spark, sf001):
    snap = model_jobs.background_model_snapshot(spark, sf001)
    per = snap.groupBy("camera_id").agg(F.count("*").alias("n"), F.max("slot").alias("hi"), F.min("slot").alias("lo"))
    for r in per.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.n <= 21
    assert snap.where(F.length("data") != 640 * 480).count() == 0


def test_annotate_keeps_frames_without_boxes(spark, sf001):
    ann = model_jobs.annotate_frames(spark, sf001)
    clean = va.valid_frames(spark.read.parquet(f"{sf001}/frames.parquet"))
    j = ann.join(clean.select(*KEY, F.col("data").alias("orig")), KEY)
    assert j.where("boxes_drawn = 0 and data != orig").count() == 0
    assert j.where("length(data) != length(orig)").count() == 0


def test_annotate_can_leave_out_frames_without_a_record(spark, sf001):
    clean = va.valid_frames(spark.read.parquet(f"{sf001}/frames.parquet"))
    found = motion_jobs.motion_records(spark, sf001)
    moving = found.where(F.col("frame_no") % 2 == 0)
    got = annotate.annotate_frames(clean, moving, only_recorded=True)
    assert rows(got, [*KEY, "boxes"]) == rows(moving, [*KEY, "boxes"])


def test_stored_frames_are_packed_tightly(spark, sf001, tmp_path):
    """Scaled frames are the largest tables there are: they take much less than with the default codec."""
    scaled = motion_jobs.resize_frames(spark, sf001)
    scaled.write.parquet(f"{tmp_path}/own")
    scaled.write.option("compression", "snappy").parquet(f"{tmp_path}/default")
    own, default = (sum(f.stat().st_size for f in (tmp_path / d).glob("*.parquet")) for d in ("own", "default"))
    assert own < 0.7 * default


def test_frames_by_movement_partitions_frames(spark, sf001, batch_result):
    fbm = motion_jobs.frames_by_movement(spark, sf001).collect()
    got = sorted((r.camera_id, f) for r in fbm for f in r.frame_nos)
    assert got == sorted((r[0], r[1]) for r in batch_result)
    for r in fbm:
        assert r.frame_nos == sorted(r.frame_nos) and r.n == len(r.frame_nos)


def test_episodes_match_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    rec = motion_jobs.detect_motion(spark, d).select("camera_id", "frame_no", "is_movement_present", "contours_len").collect()
    by_cam = {}
    for r in sorted(rec):
        by_cam.setdefault(r.camera_id, []).append(r)
    want = []
    for cam, rs in by_cam.items():
        ep, cur = 0, None
        for r in rs:
            if r.is_movement_present:
                if cur is None:
                    cur = [r.frame_no, r.frame_no, 0, 0]
                cur[1] = r.frame_no
                cur[2] += 1
                cur[3] = max(cur[3], r.contours_len)
            elif cur is not None:
                want.append((cam, ep, *cur))
                ep, cur = ep + 1, None
        if cur is not None:
            want.append((cam, ep, *cur))
    got = motion_jobs.motion_episodes(spark, d).select(
        "camera_id", "episode_no", "first_frame_no", "last_frame_no", "frames", "max_regions"
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_mask_counts_and_activity_agree(spark, sf001):
    counts = motion_jobs.mask_pixel_counts(spark, sf001)
    assert counts.where("n_background + n_shadow + n_foreground != 307200").count() == 0
    fg = {r.camera_id: r.s for r in counts.where("not is_warmup").groupBy("camera_id").agg(F.sum(F.col("n_shadow") + F.col("n_foreground")).alias("s")).collect()}
    act = {r.camera_id: r.s for r in motion_jobs.motion_activity_map(spark, sf001).groupBy("camera_id").agg(F.sum("fg_frames").alias("s")).collect()}
    assert {k: v for k, v in fg.items() if v} == act


def test_summary_and_stream_totals(spark, sf001):
    summ = {r.camera_id: (r.frames, r.movement_frames, r.regions) for r in motion_jobs.motion_summary_by_camera(spark, sf001).collect()}
    tot = {r.camera_id: (r.frames, r.movement_frames, r.regions) for r in stream_jobs.stream_motion_by_camera(spark, sf001).collect()}
    assert summ == tot


def test_hourly_windows_stream_equals_batch(spark, sf001):
    cols = ["camera_id", "window_start", "frames", "movement_frames"]
    assert rows(stream_jobs.stream_motion_windows(spark, sf001), cols) == rows(motion_jobs.hourly_motion_counts(spark, sf001), cols)


def test_copies_resolved_like_valid_frames(spark, odd):
    """Repeated and conflicting rows of one key give the same records as deduplicating first."""
    frames = spark.read.parquet(f"{odd}/frames.parquet")
    valid_rows = frames.where(va.reject_reason().isNull())
    assert valid_rows.count() > valid_rows.select(*KEY).distinct().count()
    cols = ["camera_id", "frame_no", "ts", "frame_shape", "contours_len", "is_movement_present", "is_warmup", "boxes"]
    a = rows(detect_motion_frames(valid_rows), cols)
    b = rows(detect_motion_frames(va.valid_frames(frames)), cols)
    assert a == b


def test_memory_sink_appends_each_record_once(spark, sf001, batch_result):
    from stillwatch.sources.tables import stream_table

    stream = stream_table(spark, sf001, "frames", S.FRAMES)
    cols = ["camera_id", "frame_no", "contours_len", "is_movement_present", "is_warmup", "boxes", "is_late"]
    base = run_folder(spark, "test")
    sinks.finish(stream_jobs.start_frame_motion(stream, base))
    sinks.finish(sinks.run_to_view(stream_records(spark, base).select(*cols), "motion_view_test"))
    got = spark.table("motion_view_test")
    assert got.where("is_late").count() == 0
    assert rows(got) == batch_result


def test_illumination_changes_match_brute_force(spark, data_root):
    import numpy as np

    d = f"{data_root}/sf0.01"
    clean = va.valid_frames(spark.read.parquet(f"{d}/frames.parquet")).collect()
    by_cam = {}
    for r in clean:
        img = np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, r.channels).astype(np.int64)
        g = img[..., 0] if r.channels == 1 else (114 * img[..., 0] + 587 * img[..., 1] + 299 * img[..., 2] + 500) // 1000
        by_cam.setdefault(r.camera_id, []).append((r.frame_no, float(g.mean())))
    want = set()
    for cam, fs in by_cam.items():
        fs.sort()
        for (f0, m0), (f1, m1) in zip(fs, fs[1:]):
            if abs(m1 - m0) >= 20:
                want.add((cam, f1, f0))
    assert want
    got = {(r.camera_id, r.frame_no, r.prev_frame_no) for r in motion_jobs.illumination_changes(spark, d).collect()}
    assert got == want


def test_row_order_and_partitioning_do_not_matter(spark, odd):
    frames = spark.read.parquet(f"{odd}/frames.parquet").where(va.reject_reason().isNull())
    base = rows(detect_motion_frames(frames))
    shuffled = frames.orderBy(F.rand(7)).repartition(5)
    assert rows(detect_motion_frames(shuffled)) == base


def test_cameras_do_not_affect_each_other(spark, sf001, batch_result):
    frames = spark.read.parquet(f"{sf001}/frames.parquet").where(va.reject_reason().isNull())
    cams = [r.camera_id for r in frames.select("camera_id").distinct().collect()]
    alone = rows(detect_motion_frames(frames.where(F.col("camera_id") == cams[0])))
    assert alone == [r for r in batch_result if r[0] == cams[0]]


def test_conflicting_copies_of_sample_frames(spark, sf001):
    """Copies of a key with other bytes and a later time never replace the clean frame, in chunks or history."""
    frames = spark.read.parquet(f"{sf001}/frames.parquet").where(va.reject_reason().isNull())
    # Made-up copies: same key, later ts, all-zero bytes (which sort first), for every frame.
    fakes = frames.withColumn("ts", F.col("ts") + F.expr("INTERVAL 1 HOUR")).withColumn(
        "data", F.unhex(F.repeat(F.lit("00"), F.length("data")))
    )
    mixed = frames.unionByName(fakes.where(F.col("ts").isNotNull()))
    assert rows(detect_motion_frames(mixed, MotionParams(chunk_len=2))) == rows(detect_motion_frames(va.valid_frames(frames)))


def test_one_busy_camera_is_spread_over_tasks_in_every_micro_batch(spark, tmp_path):
    """Made-up frames of one camera in three micro-batches, with a restart before the last: as in one batch job."""
    rng = np.random.default_rng(5)
    scene = rng.integers(60, 120, (24, 32), dtype=np.uint8)
    rows = []
    for n in range(240):
        image = scene.copy()
        if n % 7 == 3:
            image[5:15, n % 20 : n % 20 + 10] = 250
        rows.append((1, n, None, 24, 32, 1, "uint8", image.tobytes()))
    frames = spark.createDataFrame(rows, S.FRAMES)
    params = MotionParams(work_height=24, work_width=32, blur_size=3, min_area=20.0, chunk_len=16)
    inbox, base, tasks = str(tmp_path / "inbox"), str(tmp_path / "motion"), []
    (tmp_path / "inbox").mkdir()
    stream = spark.readStream.schema(S.FRAMES).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(inbox)

    def count_tasks(records, batch_id):
        files = spark.read.parquet(f"{base}/records/batch={batch_id}").select(F.input_file_name()).distinct()
        tasks.append(files.count())

    for run, ranges in enumerate([[(0, 90), (90, 100)], [(100, 240)]]):
        for lo, hi in ranges:
            frames.where(f"frame_no >= {lo} and frame_no < {hi}").coalesce(1).write.parquet(f"{inbox}/{run}-{lo}")
        sinks.finish(stream_jobs.start_frame_motion(stream, base, params, count_tasks))
    want = detect_motion_frames(frames, params)
    assert want.where("is_movement_present").count() > 20
    assert rows_of(read_records(spark, base)) == rows_of(want)
    assert len(tasks) == 3 and min(tasks[0], tasks[2]) > 2
    # A micro-batch stores its own history samples only: frames 0 and 1, and every 24th.
    stored = spark.read.parquet(f"{base}/records").where("is_sample").groupBy("batch").count().collect()
    assert {r["batch"]: r["count"] for r in stored} == {0: 5, 1: 1, 2: 5}


def test_times_do_not_depend_on_the_session_time_zone(spark, odd):
    frames = spark.read.parquet(f"{odd}/frames.parquet").where(va.reject_reason().isNull()).where("camera_id = 7")
    times = lambda: sorted(r[0] for r in detect_motion_frames(frames).select(F.coalesce(F.unix_micros("ts"), F.lit(0))).collect())
    want = times()
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        assert times() == want != []
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def rows_of(df):
    return sorted((r["frame_no"], r["contours_len"], r["is_warmup"], str(r["boxes"])) for r in df.collect())
