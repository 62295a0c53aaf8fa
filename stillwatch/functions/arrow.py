"""Moving frame bytes between Arrow columns and NumPy without per-row copies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stillwatch.functions.contours import contour_geometry


def binary_values(arr: pa.Array) -> list[memoryview | None]:
    """Zero-copy views of the values of a binary column (None for nulls)."""
    if isinstance(arr, pa.ChunkedArray):
        out: list = []
        for c in arr.chunks:
            out.extend(binary_values(c))
        return out
    n = len(arr)
    if n == 0:
        return []
    bufs = arr.buffers()
    off_type = np.int64 if pa.types.is_large_binary(arr.type) else np.int32
    offsets = np.frombuffer(bufs[1], dtype=off_type, count=n + 1, offset=arr.offset * np.dtype(off_type).itemsize)
    data = memoryview(bufs[2]) if bufs[2] is not None else memoryview(b"")
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    return [data[offsets[i] : offsets[i + 1]] if valid[i] else None for i in range(n)]


def pack_binary(values: list) -> pa.Array:
    """One binary column from NumPy arrays or bytes (None for nulls)."""
    n = len(values)
    sizes = np.zeros(n, dtype=np.int64)
    valid = np.ones(n, dtype=bool)
    for i, v in enumerate(values):
        if v is None:
            valid[i] = False
        else:
            sizes[i] = v.nbytes if isinstance(v, np.ndarray) else len(v)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    total = int(offsets[-1])
    big = total >= 2**31 - 1
    data = np.empty(total, dtype=np.uint8)
    for i, v in enumerate(values):
        if v is not None:
            data[offsets[i] : offsets[i + 1]] = np.frombuffer(v, dtype=np.uint8) if not isinstance(v, np.ndarray) else v.reshape(-1).view(np.uint8)
    typ = pa.large_binary() if big else pa.binary()
    off = offsets if big else offsets.astype(np.int32)
    validity = None if valid.all() else pa.py_buffer(np.packbits(valid, bitorder="little"))
    return pa.Array.from_buffers(typ, n, [validity, pa.py_buffer(off), pa.py_buffer(data)], null_count=int((~valid).sum()))


def frame_array(view, height: int, width: int, channels: int) -> np.ndarray:
    """A frame's bytes as an array of shape (height, width, channels)."""
    return np.frombuffer(view, dtype=np.uint8).reshape(height, width, channels)


def _structs(values: np.ndarray, names: str) -> pa.Array:
    """Rows of int32 values as structs."""
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(v, dtype=np.int32)) for v in values.T], names=list(names))


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def contour_columns(frames: list[list[np.ndarray]], min_area: float = 0.0) -> dict[str, pa.Array]:
    """The contours of each frame that have at least ``min_area``, with their areas and boxes."""
    found = [c for own in frames for c in own]
    areas, boxes = contour_geometry(found)
    kept = areas >= min_area
    frame = np.repeat(np.arange(len(frames)), [len(own) for own in frames])
    sizes = np.bincount(frame[kept], minlength=len(frames))
    found = [found[i] for i in np.flatnonzero(kept)]
    points = _structs(np.concatenate([np.empty((0, 2), np.int32), *found]), "xy")
    return {
        "contours": _lists(_lists(points, np.array([len(c) for c in found], dtype=np.int64)), sizes),
        "areas": _lists(pa.array(areas[kept]), sizes),
        "boxes": _lists(_structs(boxes[kept], "xywh"), sizes),
    }
