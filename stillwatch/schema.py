"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

FRAME_COLUMNS = ["camera_id", "frame_no", "ts", "height", "width", "channels", "dtype", "data"]

FRAMES = T.StructType(
    [
        T.StructField("camera_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("data", T.BinaryType()),
    ]
)

# The fixed schema of Spark's binaryFile source; a file stream must declare it.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FRAME_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

POINT = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])
CONTOUR = T.ArrayType(POINT)
BOX = T.StructType(
    [
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("w", T.IntegerType()),
        T.StructField("h", T.IntegerType()),
    ]
)
