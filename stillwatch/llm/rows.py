"""Columns made from texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, types as T


def with_columns(df: DataFrame, make: Callable[[pa.RecordBatch], list[pa.Array]], fields: str) -> DataFrame:
    """``df`` with the columns that ``make`` builds for each batch.

    ``fields`` is their schema as a DDL string. A column of ``df`` with the name of a new one (in
    any case) is replaced; all others stay as they are.
    """
    new = T._parse_datatype_string(fields)
    names = {f.name.lower() for f in new}
    kept = [k for k, f in enumerate(df.schema) if f.name.lower() not in names]
    schema = T.StructType([df.schema[k] for k in kept] + list(new))

    def work(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            columns = [batch.column(k) for k in kept] + make(batch)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(work, schema)
