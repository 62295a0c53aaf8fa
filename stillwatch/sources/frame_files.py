"""Frame files: folders of pickled envelopes read with Spark's binaryFile source."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stillwatch import schema as S
from stillwatch.functions.arrow import binary_values
from stillwatch.functions.envelope import decode_envelope
from stillwatch.session import ship_package

IMPORTED = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("camera_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def scan_frame_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """All files of a folder, one row each, with the binaryFile schema."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(*S.BINARY_FILE.names)


def stream_frame_files(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """New files of a folder as a stream, with the declared binaryFile schema.

    The checkpoint of the query that reads it records which files were
    taken, so each file is read once across restarts.
    """
    reader = spark.readStream.format("binaryFile").schema(S.BINARY_FILE).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def camera_of_path(path: str = "path"):
    """The integer after 'cam-' in the last folder segment of that form."""
    return F.regexp_extract(F.col(path), r".*/cam-([0-9]+)/", 1).try_cast("long")


def name_of_path(path: str = "path"):
    return F.regexp_extract(F.col(path), r"([^/]*)$", 1)


def _decode(batches: Iterator[pa.RecordBatch], keep: tuple = ()) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        views = binary_values(batch.column("content"))
        cols: list[list] = [[] for _ in range(7)]
        for v in views:
            for c, x in zip(cols, decode_envelope(v)):
                c.append(x)
        fno, h, w, c, dt, data, err = cols
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("path"),
                batch.column("camera_id"),
                pa.array(fno, pa.int64()),
                pa.array(h, pa.int32()),
                pa.array(w, pa.int32()),
                pa.array(c, pa.int32()),
                pa.array(dt, pa.string()),
                pa.array(data, pa.binary()),
                pa.array([e is None for e in err], pa.bool_()),
                pa.array(err, pa.string()),
                *[batch.column(c) for c in keep],
            ],
            names=IMPORTED.names + list(keep),
        )


def import_frames(files: DataFrame, keep: tuple = ()) -> DataFrame:
    """Decode envelope files (batch or stream) into frame rows or error rows; never fails a task.

    ``keep`` names further columns of ``files`` to carry along.
    """
    src = files.select("path", camera_of_path().alias("camera_id"), "content", *keep)
    fields = {f.name: f for f in files.schema.fields}
    schema = T.StructType(IMPORTED.fields + [fields[c] for c in keep])
    ship_package(files.sparkSession)
    return src.mapInArrow(lambda it: _decode(it, tuple(keep)), schema)
