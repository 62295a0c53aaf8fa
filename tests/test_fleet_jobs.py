"""Tracks and the fleet report, against plain searches over small made-up tables."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillwatch import schema as S
from stillwatch.operators import tracks as tr
from stillwatch.params import MotionParams
from stillwatch.plans import fleet_jobs, motion_jobs
from stillwatch.session import run_folder, ship_package
from stillwatch.sources import store

BOX = "camera_id long, frame_no long, boxes array<struct<x:int,y:int,w:int,h:int>>"


def plain_tracks(frames):
    """(first frame, last frame, sightings, extent) of each track of one camera, by a search from box to box."""
    frames = sorted(frames)
    nodes = {(p, k): b for p, (_, boxes) in enumerate(frames) for k, b in enumerate(boxes)}
    meets = lambda a, b: a[0] < b[0] + b[2] and b[0] < a[0] + a[2] and a[1] < b[1] + b[3] and b[1] < a[1] + a[3]
    out, left = [], set(nodes)
    for start in sorted(nodes):
        if start not in left:
            continue
        left.discard(start)
        track, todo = [], [start]
        while todo:
            p, k = todo.pop()
            track.append((p, k))
            near = [n for n in left if abs(n[0] - p) == 1 and meets(nodes[n], nodes[p, k])]
            left -= set(near)
            todo += near
        x0, y0 = (min(nodes[n][i] for n in track) for i in (0, 1))
        x1, y1 = (max(nodes[n][i] + nodes[n][i + 2] for n in track) for i in (0, 1))
        numbers = [frames[p][0] for p, _ in track]
        out.append((len(out), min(numbers), max(numbers), len(track), (x0, y0, x1 - x0, y1 - y0)))
    return out


@pytest.mark.parametrize("fan", [4096, 4])
def test_tracks_equal_plain_search(spark, monkeypatch, fan):
    """With a fan of 4, camera 3's track crosses hundreds of groups and several rounds."""
    monkeypatch.setattr(tr, "FAN", fan)
    ship_package(spark)
    rng = random.Random(fan)
    rows = []
    for camera in (1, 2):
        for n in sorted(rng.sample(range(400), 150)):
            boxes = [(rng.randrange(60), rng.randrange(40), rng.randint(1, 25), rng.randint(1, 25)) for _ in range(rng.randint(0, 3))]
            rows.append((camera, n, boxes))
    rows += [(3, n, [(n % 50, 5, 4, 4)] if n != 150 else []) for n in range(300)]
    got = tr.tracks(spark.createDataFrame(rows, BOX)).collect()
    for camera in (1, 2, 3):
        want = plain_tracks([(n, boxes) for c, n, boxes in rows if c == camera])
        own = sorted((r["track_no"], r["first_frame_no"], r["last_frame_no"], r["sightings"], tuple(r["extent"])) for r in got if r["camera_id"] == camera)
        assert own == want
    assert tr.tracks(spark.createDataFrame(rows[:0], BOX)).count() == 0


def test_every_region_is_in_one_track(spark, sf001):
    sums = lambda df, c: {r[0]: r[1] for r in df.groupBy("camera_id").agg(F.sum(c)).collect() if r[1]}
    found = fleet_jobs.track_moving_objects(spark, sf001)
    assert sums(found, "sightings") == sums(motion_jobs.motion_summary_by_camera(spark, sf001), "regions")


def test_a_camera_with_two_feeds_has_one_history(spark):
    """Made-up frames: camera 1 sends even numbers by one feed, odd ones by another, and some by both."""
    t0 = dt.datetime(2026, 3, 2)
    scene = np.full((24, 32), 90, np.uint8)
    frame = lambda n, late=0, level=0: (
        1, n, t0 + dt.timedelta(seconds=n + late), 24, 32, 1, "uint8",
        np.where((np.arange(24)[:, None] < 12) & (n == 7), 250, scene + level).astype(np.uint8).tobytes(),
    )
    one = [frame(n) for n in range(0, 20, 2)] + [(1, 99, t0, 24, 32, 1, "uint8", b"cut")]
    two = [frame(n) for n in range(1, 20, 2)] + [frame(n, late=60, level=150) for n in range(0, 20, 4)]
    frames = spark.createDataFrame(one + two, S.FRAMES)
    cameras = spark.createDataFrame([(1, "gate"), (2, "silent")], "camera_id long, name string")
    params = MotionParams(work_height=24, work_width=32, blur_size=3, min_area=20.0)
    base = run_folder(spark, "test")
    got = {r["camera_id"]: tuple(r)[1:] for r in fleet_jobs.fleet_motion(frames, cameras, base, params).collect()}
    assert got == {1: ("gate", 20, 1, 1, t0 + dt.timedelta(seconds=7)), 2: ("silent", 0, 0, 0, None)}
    assert store.read_current(spark, f"{base}/rejected").count() == 1
    assert store.read_current(spark, f"{base}/motion").count() == 20


def test_fleet_report_covers_all_feeds(spark, odd):
    report = fleet_jobs.fleet_motion_report(spark, odd)
    assert report.count() == report.select("camera_id").distinct().count()
    registered = spark.read.parquet(f"{odd}/cameras.parquet").select("camera_id").distinct()
    assert registered.join(report, "camera_id", "left_anti").count() == 0


def test_files_of_a_partitioned_table_follow_its_size(spark):
    frames = spark.range(4000).select((F.col("id") % 4).alias("camera_id"), "id").repartition(50)
    folder = run_folder(spark, "test")
    back = store.commit(spark, f"{folder}/t", frames, ["camera_id"])
    assert back.count() == 4000 and len(back.inputFiles()) == 4


def test_incidents_equal_plain_search(spark):
    """Made-up movement: sites under several spellings, cameras without one, gaps of just 60 seconds and ties."""
    rng, t0 = random.Random(3), dt.datetime(2026, 3, 2, 0, 59)
    cameras = [(1, " North "), (2, "NORTH"), (3, None), (4, "  "), (5, "south")]
    moves = [(rng.randint(1, 6), t0 + dt.timedelta(seconds=20 * rng.randrange(2000))) for _ in range(700)]
    moves += [(3, t0), (3, t0 + dt.timedelta(seconds=60)), (1, t0), (2, t0)]
    rows = [(c, t, True) for c, t in moves] + [(1, None, True), (5, t0, False)]
    site = {c: (name or "").strip().lower() or None for c, name in cameras}
    want, places = [], {}
    for c, t in moves:
        places.setdefault((site.get(c), None if site.get(c) else c), []).append((t, c))
    for (name, _), seen in places.items():
        seen.sort()
        cuts = [0, *(k for k in range(1, len(seen)) if (seen[k][0] - seen[k - 1][0]).total_seconds() > 60), len(seen)]
        for lo, hi in zip(cuts, cuts[1:]):
            part = seen[lo:hi]
            want.append((part[0][1], part[0][0], part[-1][0], name, len({c for _, c in part}), len(part)))
    records = spark.createDataFrame(rows, "camera_id long, ts timestamp, is_movement_present boolean")
    got = fleet_jobs.incidents(records, spark.createDataFrame(cameras, "camera_id long, site string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_repair_gives_late_files_their_verdict(spark):
    """Made-up files of two cameras; of the first, a history sample and its neighbour come late and one frame twice."""
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for camera in (1, 2):
        for n in range(12):
            level = 200 if (camera, n) == (1, 1) else 90
            late = 100 if camera == 1 and n in (1, 2) else 0
            image = np.full((24, 32), level, np.uint8).tobytes()
            rows.append((f"c{camera}/{n}", t0 + dt.timedelta(seconds=n + late), camera, n, 24, 32, 1, "uint8", image))
    rows.append(("c1/again", t0 + dt.timedelta(seconds=300), *rows[5][2:8], np.full((24, 32), 250, np.uint8).tobytes()))
    schema = "path string, modificationTime timestamp, camera_id long, frame_no long, height int, width int, channels int, dtype string, data binary"
    files = spark.createDataFrame(rows, schema)
    params = MotionParams(work_height=24, work_width=32, blur_size=3, min_area=20.0)
    table = run_folder(spark, "test") + "/motion"
    got = {(r["camera_id"], r["frame_no"]): r for r in fleet_jobs.repaired_motion(files, table, params).collect()}
    assert len(got) == 24
    assert {k for k, r in got.items() if r["was_missing"]} == {(1, 1), (1, 2)}
    assert not any(r["is_changed"] for (camera, _), r in got.items() if camera == 2)
    assert got[1, 5]["is_changed"] and got[1, 5]["is_movement_present"]
    stored = {(r["camera_id"], r["frame_no"]): r["boxes"] for r in store.read_current(spark, table).collect()}
    assert stored == {k: r["boxes"] for k, r in got.items()}
