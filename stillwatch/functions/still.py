"""Background masks that compare only those parts of a frame that may have changed.

A working pixel is a weighted mean of stored pixels near it, rounded a few times. So two working frames
differ by at most ``SLACK`` more than their stored frames do around that pixel. Where a stored frame stays
this close to ``k`` samples, all its working pixels are background, and neither scaling nor smoothing is
needed to know it. Only the tiles left open are prepared and classified, with the same result as for the whole frame.
"""

from __future__ import annotations

import math
from functools import cached_property, lru_cache

import numpy as np

from stillwatch.functions import imaging
from stillwatch.functions.background import BackgroundModel, classify
from stillwatch.params import MotionParams

# Working pixels along each side of a tile.
TILE = 16
# Luma, scaling, gray and blur are each rounded by at most a half, in both frames.
SLACK = 4
# How far a saved sample may be from the frame that stands in for it.
STAND_IN = 7


class LazyFrame:
    """A frame whose working pixels are prepared when they are asked for."""

    def __init__(self, raw, params: MotionParams):
        self.stored = np.frombuffer(raw.data, dtype=np.uint8).reshape(raw.height, raw.width, raw.channels)
        self.shape = params.working_shape(raw.height, raw.width)
        self.blur_size = params.blur_size

    @cached_property
    def luma(self) -> np.ndarray:
        return imaging.luma(self.stored)

    @cached_property
    def whole(self) -> np.ndarray:
        return np.ascontiguousarray(imaging.preprocess(self.stored[None], *self.shape, self.blur_size)[0, :, :, 0])

    def part(self, rows: slice, cols: slice) -> np.ndarray:
        large = 2 * (rows.stop - rows.start) * (cols.stop - cols.start) > self.shape[0] * self.shape[1]
        if large or "whole" in self.__dict__:
            return self.whole[rows, cols]
        return imaging.preprocess_part(self.stored, *self.shape, self.blur_size, rows, cols)


class SavedFrame:
    """A working frame of a saved model, whose stored frame is not at hand."""

    luma = None

    def __init__(self, working: np.ndarray):
        self.whole = working


@lru_cache(maxsize=64)
def tile_sources(src: int, dst: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end stored pixel that each tile's working pixels depend on, along one axis; and both as a 0/1 matrix."""
    first, last, _, _ = imaging.resize_axis(src, dst)
    starts = np.arange(0, dst, TILE)
    lo = first[np.maximum(starts - radius, 0)]
    hi = last[np.minimum(starts + TILE - 1 + radius, dst - 1)] + 1
    pixels = np.arange(src)
    return lo, hi, ((pixels >= lo[:, None]) & (pixels < hi[:, None])).astype(np.float32)


def tile_max(a: np.ndarray) -> np.ndarray:
    """The largest value in each tile."""
    rows = np.maximum.reduceat(a, np.arange(0, a.shape[0], TILE), axis=0)
    return np.maximum.reduceat(rows, np.arange(0, a.shape[1], TILE), axis=1)


def _runs(used: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of True."""
    turns = np.flatnonzero(np.diff(np.concatenate([[False], used, [False]])))
    return list(zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True))


class StillModel(BackgroundModel):
    """The background model over lazy frames: same masks as :class:`BackgroundModel`, fewer pixels prepared."""

    def __init__(self, params: MotionParams, samples=None, frames_seen: int = 0):
        super().__init__(params.n_samples, params.k, params.stride, params.dist2, samples, frames_seen)
        self.radius = params.blur_size // 2
        self.limit = min(math.isqrt(params.dist2 - 1), 255) - SLACK if params.dist2 > 0 else -1
        self.stand_ins: dict = {}
        self.known = None

    def take(self, frame, frame_no: int) -> None:
        super().take(frame, frame_no)
        self.known = None

    def _known(self, frame: LazyFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The samples that stored frames of this shape can be compared with, newest first.

        Their lumas, the difference allowed, and the tiles where that difference tells something. For a sample of
        another shape or of a saved model, the first frame compared stands in where it is close to the sample.
        """
        if self.known and self.known[0] == frame.stored.shape[:2]:
            return self.known[1]
        found = []
        tiles = tuple(-(-n // TILE) for n in frame.shape)
        for s in reversed(self.samples):
            if s.luma is not None and s.luma.shape == frame.luma.shape:
                found.append((s.luma, self.limit, np.ones(tiles, dtype=bool)))
            elif s.whole.shape == frame.shape and self.limit >= STAND_IN:
                key = (id(s), frame.luma.shape)
                if key not in self.stand_ins:
                    apart = np.maximum(frame.whole, s.whole) - np.minimum(frame.whole, s.whole)
                    self.stand_ins[key] = (s, frame.luma, tile_max(apart) <= STAND_IN)
                found.append((self.stand_ins[key][1], self.limit - STAND_IN, self.stand_ins[key][2]))
        if found:
            lumas, limits, usable = zip(*found, strict=True)
            found = np.stack(lumas), np.array(limits, dtype=np.uint8)[:, None, None], np.stack(usable)
        self.known = frame.stored.shape[:2], found
        return found

    def open_tiles(self, frame: LazyFrame) -> np.ndarray:
        """The tiles that may hold other pixels than background."""
        (h, w), (height, width) = frame.stored.shape[:2], frame.shape
        top, bottom, down = tile_sources(h, height, self.radius)
        left, right, along = tile_sources(w, width, self.radius)
        undecided = np.ones((len(top), len(left)), dtype=bool)
        if self.limit < 0 or frame.luma is None:
            return undecided
        known = self._known(frame)
        if not known:
            return undecided
        near = np.zeros(undecided.shape, dtype=np.int64)
        for some in (slice(0, self.k), slice(self.k, None)):
            lumas, limits, usable = (a[some] for a in known)
            if not len(lumas) or not undecided.any():
                break
            (y0, *_, y1), (x0, *_, x1) = (np.flatnonzero(undecided.any(axis=a)).take([0, -1]) for a in (1, 0))
            rows, cols = slice(top[y0], bottom[y1]), slice(left[x0], right[x1])
            own, theirs = frame.luma[rows, cols], lumas[:, rows, cols]
            changed = (np.maximum(own, theirs) - np.minimum(own, theirs) > limits).astype(np.float32)
            ty, tx = slice(y0, y1 + 1), slice(x0, x1 + 1)
            touched = down[ty, rows] @ changed @ along[tx, cols].T
            near[ty, tx] += ((touched == 0) & usable[:, ty, tx]).sum(axis=0)
            undecided = near < self.k
        return undecided

    def compare(self, frame: LazyFrame) -> np.ndarray:
        mask = np.zeros(frame.shape, dtype=np.uint8)
        undecided = self.open_tiles(frame)
        for x0, x1 in _runs(undecided.any(axis=0)):
            for y0, y1 in _runs(undecided[:, x0:x1].any(axis=1)):
                rows = slice(y0 * TILE, min(y1 * TILE, frame.shape[0]))
                cols = slice(x0 * TILE, min(x1 * TILE, frame.shape[1]))
                samples = [s.whole[rows, cols] for s in self.samples]
                mask[rows, cols] = classify(np.ascontiguousarray(frame.part(rows, cols)), samples, self.k, self.dist2)
        return mask
