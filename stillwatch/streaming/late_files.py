"""Late frame files on a stream: the largest frame number per camera as streaming state."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stillwatch.session import ship_package, tune_for_streams

OUT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("camera_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("is_late", T.BooleanType()),
    ]
)
STATE = T.StructType([T.StructField("max_frame_no", T.LongType())])


def _flag(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(["modificationTime", "path"], kind="stable")
    top = state.get[0] if state.exists else None
    late = []
    for f in pdf["frame_no"]:
        f = int(f)
        late.append(top is not None and f <= top)
        top = f if top is None else max(top, f)
    state.update((int(top),))
    yield pd.DataFrame(
        {
            "path": pdf["path"].tolist(),
            "camera_id": pdf["camera_id"].astype("Int64").tolist(),
            "frame_no": pdf["frame_no"].astype("Int64").tolist(),
            "is_late": late,
        }
    )


def flag_late_files(ok_files: DataFrame) -> DataFrame:
    """Per camera, in file-time order: late when the frame number is at or below the largest seen."""
    ship_package(ok_files.sparkSession)
    tune_for_streams(ok_files.sparkSession)
    src = ok_files.select("path", "camera_id", "frame_no", "modificationTime")
    return src.groupBy("camera_id").applyInPandasWithState(_flag, OUT, STATE, "append", GroupStateTimeout.NoTimeout)
