"""Envelope and message imports, replay order, stores and merges."""

import collections
import json
import pickle

import numpy as np

from stillwatch import schema as S
from stillwatch.functions.envelope import decode_envelope
from stillwatch.plans import frame_jobs, ingest_jobs
from stillwatch.sources import frame_files as ff
from stillwatch.sources import store


def envelope(frame, frame_no=3):
    return pickle.dumps({"frame_no": frame_no, "frame": frame.tobytes(), "shape": frame.shape, "dtype": frame.dtype})


def test_decode_good_and_gray_envelopes():
    img = np.arange(24, dtype=np.uint8).reshape(2, 4, 3)
    assert decode_envelope(envelope(img)) == (3, 2, 4, 3, "uint8", img.tobytes(), None)
    gray = np.arange(8, dtype=np.uint16).reshape(2, 4)
    fno, h, w, c, dt, data, err = decode_envelope(envelope(gray, 7))
    assert (fno, h, w, c, dt, len(data), err) == (7, 2, 4, 1, "uint16", 16, None)


def test_decode_bad_envelopes_are_error_rows():
    img = np.zeros((2, 2, 3), np.uint8)
    good = envelope(img)
    assert decode_envelope(good[: len(good) // 2])[-1] is not None
    short = pickle.dumps({"frame_no": 1, "frame": b"\x00" * 5, "shape": (2, 2, 3), "dtype": img.dtype})
    assert "bytes" in decode_envelope(short)[-1]
    # Made up for the test: an envelope naming a foreign global, which must never be resolved.
    foreign = pickle.dumps(collections.OrderedDict(frame_no=1, frame=b"", shape=(1, 1), dtype=img.dtype))
    res = decode_envelope(foreign)
    assert res[:6] == (None,) * 6 and "refused" in res[-1]

    class Boom:
        def __reduce__(self):
            return (print, ("executed",))

    # Made up for the test: a pickle that would call a function when loaded.
    assert "refused" in decode_envelope(pickle.dumps({"frame_no": Boom()}))[-1]
    assert decode_envelope(b"not a pickle")[-1] is not None


def test_import_frames_keeps_every_file(spark, odd):
    files = spark.read.parquet(f"{odd}/frame_files.parquet")
    imp = ff.import_frames(files)
    assert imp.count() == files.count()
    assert imp.where("ok and error is not null").count() == 0
    assert imp.where("not ok and (frame_no is not null or data is not null)").count() == 0
    bad = imp.where("ok and length(data) != height * width * channels * (case dtype when 'uint16' then 2 else 1 end)")
    assert bad.count() == 0


def messages(spark, values):
    rows = [(i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset long, received_at timestamp, value string")


def test_replay_order_law(spark, tmp_path):
    files = spark.createDataFrame(
        [(f"file:/x/cam-9/{n}", None, 1, b"") for n in ["10_data.pickled", "2_data.pickled", "0_data.pickled", "snapshot-1_data.pickled"]],
        S.BINARY_FILE,
    )
    folder = str(tmp_path / "t")
    files.write.parquet(f"{folder}/frame_files.parquet")
    got = {r.path.rsplit("/", 1)[1]: (r.name_no, r.replay_rank) for r in ingest_jobs.replay_order(spark, folder).collect()}
    assert got == {"0_data.pickled": (0, 0), "2_data.pickled": (2, 1), "10_data.pickled": (10, 2), "snapshot-1_data.pickled": (None, 3)}


def test_write_then_read_returns_clean_frames(spark, odd):
    from tests.oracle import rows_of_spark

    written = ingest_jobs.write_frames(spark, odd)
    assert rows_of_spark(written.select(*S.FRAME_COLUMNS)) == rows_of_spark(frame_jobs.valid_frames(spark, odd))


def test_merge_is_idempotent(spark, odd, tmp_path):
    table = str(tmp_path / "store")
    files = spark.read.parquet(f"{odd}/frame_files.parquet")
    incoming = ingest_jobs.decoded_file_frames(files, ff.import_frames(files))
    store.commit(spark, table, frame_jobs.valid_frames(spark, odd))
    once = store.merge_by_key(spark, table, incoming, ["camera_id", "frame_no"], S.FRAME_COLUMNS)
    n1 = once.count()
    twice = store.merge_by_key(spark, table, incoming, ["camera_id", "frame_no"], S.FRAME_COLUMNS)
    assert twice.count() == n1 == twice.select("camera_id", "frame_no").distinct().count()
    assert store.current_version(spark, table) == 3


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = str(tmp_path / "t")
    store.commit(spark, table, spark.range(3))
    import os

    os.makedirs(store.version_path(table, 2))
    assert store.current_version(spark, table) == 1
    assert store.read_current(spark, table).count() == 3
    assert store.commit(spark, table, spark.range(5)).count() == 5
    assert store.current_version(spark, table) == 3


def test_late_files_law(spark, odd):
    late = ingest_jobs.late_frame_files(spark, odd)
    got = late.where("is_late and lateness_seconds <= 0").count()
    assert got == 0
    assert late.where("not is_late and lateness_seconds is not null").count() == 0


def test_late_files_match_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    files = spark.read.parquet(f"{d}/frame_files.parquet")
    ok = ff.import_frames(files, keep=("modificationTime",)).where("ok").collect()
    want = {}
    for r in ok:
        diffs = [
            (r.modificationTime - o.modificationTime).total_seconds()
            for o in ok
            if o.camera_id == r.camera_id and o.frame_no > r.frame_no and o.modificationTime < r.modificationTime
        ]
        want[r.path] = (bool(diffs), max(diffs) if diffs else None)
    got = {r.path: (r.is_late, r.lateness_seconds) for r in ingest_jobs.late_frame_files(spark, d).collect()}
    assert got.keys() == want.keys()
    for p, (late, secs) in want.items():
        assert got[p][0] == late
        assert (got[p][1] is None) == (secs is None)
        if secs is not None:
            assert abs(got[p][1] - secs) < 1e-6
    assert any(v[0] for v in want.values())
