"""Per-camera frame processing shared by batch chunks and streaming state.

Takes one camera's frames in frame-number order, prepares them, runs them
through the background model and turns each mask into what the caller asked
for: the mask itself, its pixel counts, its contours, or a running heat map.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stillwatch.functions import imaging
from stillwatch.functions.background import FOREGROUND, SHADOW, BackgroundModel
from stillwatch.functions.contours import find_contours
from stillwatch.params import MotionParams

# Frames prepared as one NumPy stack; bounds memory for working frames.
STACK_ROWS = 8


@dataclass
class RawFrame:
    frame_no: int
    height: int
    width: int
    channels: int
    data: memoryview | bytes


def prepare(frames: list[RawFrame], params: MotionParams) -> list[np.ndarray]:
    """Working frames (2-D uint8) of raw frames, stacked by shape."""
    out: list = [None] * len(frames)
    groups: dict = {}
    for i, f in enumerate(frames):
        groups.setdefault((f.height, f.width, f.channels), []).append(i)
    for (h, w, c), rows in groups.items():
        for lo in range(0, len(rows), STACK_ROWS):
            part = rows[lo : lo + STACK_ROWS]
            stack = np.stack([np.frombuffer(frames[i].data, dtype=np.uint8).reshape(h, w, c) for i in part])
            res = imaging.preprocess(stack, params.work_height, params.work_width, params.blur_size)
            for j, i in enumerate(part):
                out[i] = np.ascontiguousarray(res[j, :, :, 0])
    return out


def mask_contours(
    mask: np.ndarray, params: MotionParams, shadows_as_motion: bool | None = None, min_area: float = 0.0
) -> list[np.ndarray]:
    """Outer contours of a mask: any non-zero pixel, or only 255 when shadows are ignored; with ``min_area`` not the smallest."""
    shadows = params.shadows_as_motion if shadows_as_motion is None else shadows_as_motion
    fg = mask != 0 if shadows else mask == FOREGROUND
    return find_contours(fg, min_area)


def mask_counts(mask: np.ndarray) -> tuple[int, int, int]:
    n_fg = int(np.count_nonzero(mask == FOREGROUND))
    n_sh = int(np.count_nonzero(mask == SHADOW))
    return mask.size - n_fg - n_sh, n_sh, n_fg


def new_model(params: MotionParams, samples=None, frames_seen: int = 0, seed: int = 0):
    """The background model the parameters ask for, continuing after ``frames_seen`` frames."""
    if params.model == "knn":
        from stillwatch.functions.knn import KnnModel

        return KnnModel(None, samples or [], frames_seen, seed, k=params.k, dist2=params.dist2, history=params.knn_history,
                        warmup=params.k)
    return BackgroundModel(params.n_samples, params.k, params.stride, params.dist2, samples=samples, frames_seen=frames_seen)
