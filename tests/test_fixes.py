"""Strict messages, order-safe merges, packed samples, and the tables that jobs write."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillwatch.functions import packing
from stillwatch.plans import frame_jobs, model_jobs, motion_jobs, stream_jobs
from stillwatch.session import run_folder
from stillwatch.sources import store
from tests.test_imports import envelope

GOOD = {"camera_id": 1, "frame_no": 2, "ts": "2026-03-02T10:00:00Z", "height": 1, "width": 3, "channels": 1, "dtype": "uint8", "data": "AAEC"}


def test_older_file_in_a_later_batch_does_not_win(spark, tmp_path):
    at = dt.datetime(2026, 3, 2, 10)
    inbox = tmp_path / "inbox"
    schema = "path string, modificationTime timestamp, length long, content binary"
    for k, (age, value) in enumerate([(0, 9), (5, 1)]):  # the second batch holds the older write
        content = envelope(np.full((2, 2), value, np.uint8), 4)
        row = ("file:/srv/video/inbox/cam-3/4_data.pickled", at - dt.timedelta(minutes=age), len(content), content)
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(str(inbox / f"{k}"))
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{inbox}/*")
    out = stream_jobs.ingest_file_stream(files, run_folder(spark, "test")).collect()
    assert [(r["frame_no"], bytes(r["data"]), r["ts"]) for r in out] == [(4, b"\x09" * 4, at)]


@pytest.mark.parametrize("codec", ["zstd", "zlib"])
def test_samples_packed_with_either_codec_are_read(monkeypatch, codec):
    if codec == "zstd" and packing.zstandard is None:
        pytest.skip("zstandard is not installed")
    data = bytes(range(256)) * 50
    with monkeypatch.context() as m:
        m.setattr(packing, "CODEC", codec)
        packed = packing.pack(data)
    assert len(packed) < len(data) and packing.unpack(packed, "packed") == data == packing.unpack(data, "raw")


def test_backfill_replaces_wrong_rows_in_the_range_only(spark, sf001):
    clean = frame_jobs.clean_frames(spark, sf001)
    right = motion_jobs.motion_records(spark, sf001).select(*model_jobs.RESULT_COLUMNS)
    lo, hi = model_jobs.BACKFILL_FROM, model_jobs.BACKFILL_TO
    inside = F.coalesce((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)), F.lit(False))
    wrong = right.withColumn("contours_len", F.when(inside, F.lit(-1)).otherwise(F.col("contours_len")))
    table = run_folder(spark, "test")
    store.commit(spark, table, wrong)
    model_jobs.backfill_table(clean, table, lo, hi)
    rows = lambda df: sorted((r["camera_id"], r["frame_no"], r["contours_len"]) for r in df.collect())
    assert rows(store.read_current(spark, table)) == rows(right)


def test_rejected_frames_are_a_table(spark, odd, monkeypatch):
    tables = []
    monkeypatch.setattr(frame_jobs, "run_folder", lambda s, job: tables.append(run_folder(s, job)) or tables[-1])
    n = frame_jobs.rejected_frames(spark, odd).count()
    assert n and store.read_current(spark, tables[0]).count() == n
