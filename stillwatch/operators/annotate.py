"""Annotated frames: movement boxes drawn on the original frames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stillwatch import schema as S
from stillwatch.functions.annotate import draw_boxes
from stillwatch.functions.arrow import binary_values, frame_array, pack_binary
from stillwatch.params import MotionParams
from stillwatch.session import ship_package

ANNOTATED = T.StructType(
    [
        T.StructField("camera_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("boxes", T.ArrayType(S.BOX)),
        T.StructField("boxes_drawn", T.IntegerType()),
    ]
)


def _painter(params: MotionParams):
    ww, wh = params.work_width or 640, params.work_height or 480

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hs = batch.column("height").to_pylist()
            ws = batch.column("width").to_pylist()
            cs = batch.column("channels").to_pylist()
            found = batch.column("boxes").to_pylist()
            views = binary_values(batch.column("data"))
            out, drawn = [], []
            for i, v in enumerate(views):
                boxes = [(b["x"], b["y"], b["w"], b["h"]) for b in found[i] or []]
                drawn.append(len(boxes))
                if not boxes:
                    out.append(v)
                    continue
                img = frame_array(v, hs[i], ws[i], cs[i])
                out.append(np.ascontiguousarray(draw_boxes(img, boxes, ww, wh)))
            cols = [batch.column(n) for n in ("camera_id", "frame_no", "ts", "height", "width", "channels")]
            yield pa.RecordBatch.from_arrays(
                cols + [pack_binary(out), batch.column("boxes"), pa.array(drawn, pa.int32())],
                names=ANNOTATED.names,
            )

    return run


def annotate_frames(
    clean: DataFrame, records: DataFrame, params: MotionParams = MotionParams(), only_recorded: bool = False
) -> DataFrame:
    """Clean frames with their movement boxes drawn; frames without boxes are unchanged.

    With ``only_recorded``, frames that have no row in ``records`` are left out.
    """
    src = clean.select("camera_id", "frame_no", "ts", "height", "width", "channels", "data").join(
        records.select("camera_id", "frame_no", "boxes"), ["camera_id", "frame_no"], "inner" if only_recorded else "left"
    )
    ship_package(clean.sparkSession)
    return src.mapInArrow(_painter(params), ANNOTATED)
