"""The randomly refreshed KNN background model: seeded, parallel and sensible on a built scene."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from stillwatch import schema as S
from stillwatch.functions.knn import KnnModel, refresh_periods
from stillwatch.params import MotionParams
from stillwatch.plans.motion_jobs import detect_motion_frames

KNN = MotionParams(work_width=None, work_height=None, blur_size=3, min_area=5.0, model="knn", chunk_len=16)


def scene(spark, n_frames=60, appear=30):
    """A still 32 x 24 gray scene per camera; a bright 8 x 6 block appears at ``appear``."""
    rows = []
    for cam in (1, 2):
        for f in range(n_frames):
            img = np.full((24, 32), 60 + cam, np.uint8)
            if f >= appear and cam == 1:
                img[8:14, 10:18] = 220
            rows.append((cam, f, None, 24, 32, 1, "uint8", img.tobytes()))
    return spark.createDataFrame(rows, S.FRAMES)


def test_refresh_periods_follow_history():
    assert refresh_periods(500, 7) == (26, 40, 100)
    assert refresh_periods(2, 7) == (1, 1, 1)


def test_model_is_seeded():
    frames = [np.full((5, 5), v, np.uint8) for v in [50] * 10 + [200] * 30]
    runs = []
    for _ in range(2):
        m = KnnModel(None, [], 0, seed=42)
        runs.append([m.apply(f, i)[0].tobytes() for i, f in enumerate(frames)])
    assert runs[0] == runs[1]


def test_knn_job_flags_the_object_and_not_the_still_camera(spark):
    df = scene(spark)
    a = detect_motion_frames(df, KNN).select("camera_id", "frame_no", "contours_len", "is_movement_present", "is_warmup")
    got = sorted(tuple(r) for r in a.collect())
    again = sorted(tuple(r) for r in detect_motion_frames(df, KNN).select(*a.columns).collect())
    assert got == again
    still = [r for r in got if r[0] == 2 and not r[4]]
    assert still and not any(r[3] for r in still[4:])
    moving = {r[1] for r in got if r[0] == 1 and r[3]}
    assert 30 in moving and all(f >= 30 for f in moving if f > 5)


def test_model_works_on_bytes():
    frames = np.random.default_rng(5).integers(0, 256, (4, 120, 160), dtype=np.uint8)
    model = KnnModel(None, list(frames[:2]), 40, seed=1)
    model.apply(frames[2], 40)
    tracemalloc.start()
    model.apply(frames[3], 41)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * frames[3].size
