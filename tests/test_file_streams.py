"""Streams over the frame-file listing and the message feed: laws against the batch jobs."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from stillwatch import schema as S
from stillwatch.operators import validate as va
from stillwatch.plans import ingest_jobs, stream_jobs
from stillwatch.plans.motion_jobs import detect_motion_frames
from stillwatch.sources import frame_files as ff
from tests.oracle import rows_of_spark

MOTION = ["camera_id", "frame_no", "contours_len", "is_movement_present", "is_warmup", "boxes"]


def first_per_key(df, order):
    w = Window.partitionBy("camera_id", "frame_no").orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def test_motion_from_files_matches_batch(spark, odd):
    files = spark.read.parquet(f"{odd}/frame_files.parquet")
    got = stream_jobs.stream_motion_from_files(spark, odd)
    assert got.count() == files.count() and got.select("path").distinct().count() == files.count()
    decoded = ff.import_frames(files, keep=("modificationTime",)).where(F.col("ok") & va.reject_reason().isNull())
    first = first_per_key(decoded, ["modificationTime", "path"])
    want = detect_motion_frames(first.withColumn("ts", F.col("modificationTime")).select(*S.FRAME_COLUMNS))
    live = got.where("error is null and not is_late")
    assert rows_of_spark(live.select(*MOTION)) == rows_of_spark(want.select(*MOTION))
    assert got.where("is_late").count() == decoded.count() - first.count()
    errors = got.where("error is not null")
    assert errors.where("contours_len is not null or boxes is not null").count() == 0
    assert errors.count() == files.count() - decoded.count()


def test_late_files_stream_matches_running_max(spark, odd):
    got = {r.path: r.is_late for r in stream_jobs.stream_late_frames(spark, odd).collect()}
    files = spark.read.parquet(f"{odd}/frame_files.parquet")
    ok = ff.import_frames(files, keep=("modificationTime",)).where("ok").collect()
    want = {}
    by_cam = {}
    for r in sorted(ok, key=lambda r: (r.modificationTime, r.path)):
        top = by_cam.get(r.camera_id)
        want[r.path] = top is not None and r.frame_no <= top
        by_cam[r.camera_id] = r.frame_no if top is None else max(top, r.frame_no)
    assert got == want


def test_stream_imports_equal_batch_imports(spark, odd):
    a = rows_of_spark(stream_jobs.stream_import_frames(spark, odd).select(*ff.IMPORTED.names))
    b = rows_of_spark(ingest_jobs.import_frames(spark, odd))
    assert a == b


def test_stream_ingest_equals_batch_ingest(spark, odd):
    a = rows_of_spark(stream_jobs.stream_ingest_frame_files(spark, odd).select(*S.FRAME_COLUMNS))
    b = rows_of_spark(ingest_jobs.ingest_frame_files(spark, odd).select(*S.FRAME_COLUMNS))
    assert a == b


def test_batch_counts_cover_every_file(spark, odd):
    counts = stream_jobs.stream_batch_counts(spark, odd).collect()
    assert len({r.batch_id for r in counts}) == len(counts)
    assert sum(r.n_rows for r in counts) == spark.read.parquet(f"{odd}/frame_files.parquet").count()


def test_import_stream_restart_neither_loses_nor_repeats(spark, odd, tmp_path):
    from stillwatch.streaming import sinks

    files = spark.read.parquet(f"{odd}/frame_files.parquet")
    inbox = str(tmp_path / "listing")
    first, second = files.where("length % 2 = 0"), files.where("length % 2 = 1")
    first.write.parquet(f"{inbox}/a")
    stream = spark.readStream.schema(S.BINARY_FILE).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(inbox)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    sinks.finish(sinks.run_to_parquet(ff.import_frames(stream), out, ck))
    second.write.parquet(f"{inbox}/b")
    sinks.finish(sinks.run_to_parquet(ff.import_frames(stream), out, ck))
    got = spark.read.parquet(out)
    assert got.count() == files.count() == got.select("path").distinct().count()
    assert rows_of_spark(got.select(*ff.IMPORTED.names)) == rows_of_spark(ff.import_frames(files))


def test_full_size_colour_files(spark, tmp_path):
    """640 x 480 colour envelopes, made up for the test."""
    import datetime as dt
    import pickle

    import numpy as np

    from stillwatch.streaming import sinks
    from stillwatch.streaming.motion_batches import read_records

    rng = np.random.default_rng(3)
    rows = []
    t0 = dt.datetime(2026, 3, 2)
    for cam in (11, 12):
        scene = rng.integers(40, 200, (480, 640, 3), dtype=np.uint8)
        for f in range(6):
            img = scene.copy()
            if cam == 11 and f >= 3:
                img[100:220, 200:360] = 250
            env = pickle.dumps({"frame_no": f, "frame": img.tobytes(), "shape": img.shape, "dtype": img.dtype})
            rows.append((f"file:/inbox/cam-{cam}/{f}_data.pickled", t0 + dt.timedelta(seconds=f), len(env), env))
    listing = spark.createDataFrame(rows, S.BINARY_FILE)
    inbox = str(tmp_path / "listing")
    listing.write.parquet(inbox)
    stream = spark.readStream.schema(S.BINARY_FILE).parquet(inbox)
    base = str(tmp_path / "motion")
    sinks.finish(stream_jobs.start_file_motion(stream, base))
    got = read_records(spark, base)
    decoded = ff.import_frames(listing, keep=("modificationTime",)).where("ok")
    want = detect_motion_frames(decoded.withColumn("ts", F.col("modificationTime")).select(*S.FRAME_COLUMNS))
    assert rows_of_spark(got.select(*MOTION)) == rows_of_spark(want.select(*MOTION))
    assert got.where("camera_id = 11 and is_movement_present").count() >= 1


def test_binary_file_folder_batch_and_stream(spark, tmp_path):
    """A real inbox folder read with the binaryFile source, in batch and as a resumable stream."""
    import os
    import pickle

    import numpy as np

    from stillwatch.streaming import sinks

    inbox = tmp_path / "inbox"
    for cam, frames in ((3, range(3)), (4, range(2))):
        os.makedirs(inbox / f"cam-{cam}", exist_ok=True)
        for f in frames:
            img = np.full((24, 32, 3), 10 * f, np.uint8)
            env = pickle.dumps({"frame_no": f, "frame": img.tobytes(), "shape": img.shape, "dtype": img.dtype})
            (inbox / f"cam-{cam}" / f"{f}_data.pickled").write_bytes(env)
    batch = ff.scan_frame_files(spark, str(inbox))
    assert batch.columns == ["path", "modificationTime", "length", "content"]
    assert batch.count() == 5
    imported = ff.import_frames(batch).collect()
    assert all(r.ok for r in imported) and {r.camera_id for r in imported} == {3, 4}
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    sinks.finish(sinks.run_to_parquet(ff.stream_frame_files(spark, str(inbox), max_files=2).select("path", "length"), out, ck))
    (inbox / "cam-4" / "2_data.pickled").write_bytes((inbox / "cam-4" / "1_data.pickled").read_bytes())
    sinks.finish(sinks.run_to_parquet(ff.stream_frame_files(spark, str(inbox), max_files=2).select("path", "length"), out, ck))
    got = spark.read.parquet(out)
    assert got.count() == 6 == got.select("path").distinct().count()
