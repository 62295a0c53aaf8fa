"""Per-pixel background model over a camera's sample history.

A frame is a sample when it is among its camera's first ``k`` frames or its
frame number is a multiple of ``stride``. Each frame is compared with the
last ``n_samples`` samples strictly before it:

* 0 (background) when at least ``k`` samples s have (p - s)^2 < dist2;
* else 127 (shadow) when at least ``k`` samples have s > 0, p <= s, 2p >= s;
* else 255 (foreground).

The first ``k`` frames of a camera are all 255 and marked as warm-up. The
model is deterministic, so batch chunks, retries and streams agree.
"""

from __future__ import annotations

import math
from collections import deque

import numpy as np

BACKGROUND, SHADOW, FOREGROUND = 0, 127, 255
# Older samples compared before the pixels that they decided are left out.
REST_AT_ONCE = 5


def is_sample(position: int, frame_no: int, k: int, stride: int) -> bool:
    return position < k or frame_no % stride == 0


def near(a: np.ndarray, b: np.ndarray, thr: int) -> np.ndarray:
    """Where two arrays of one type differ by at most ``thr``."""
    return np.maximum(a, b) - np.minimum(a, b) <= thr


def _count_within(low: np.ndarray, span: np.ndarray, samples: list[np.ndarray]) -> np.ndarray:
    """How many samples lie between ``low`` and ``low + span`` at each pixel.

    Bytes below ``low`` wrap around to differences above every span, so one comparison tests both ends.
    """
    count, within = np.zeros(low.shape, dtype=np.uint8), np.empty(low.shape, dtype=np.uint8)
    for s in samples:
        np.subtract(s, low, out=within)
        np.less_equal(within, span, out=within.view(bool))
        count += within
    return count


def classify(frame: np.ndarray, samples: list[np.ndarray], k: int, dist2: int) -> np.ndarray:
    """Mask of one working frame (2-D uint8) against its history samples.

    Exact, with early decisions: a pixel is background as soon as ``k``
    samples are close to it, so only the words of eight pixels that hold undecided
    ones after the newest ``k`` samples are compared with the rest. The shadow
    test then runs on the words that still hold undecided pixels.
    """
    if len(samples) < k:
        return np.full(frame.shape, FOREGROUND, dtype=np.uint8)
    flat = frame.reshape(-1)
    order = [s.reshape(-1) for s in reversed(samples)]
    word = np.uint64 if flat.size % 8 == 0 else np.uint8
    mask = np.zeros(flat.size, dtype=np.uint8)

    def part(pixels: np.ndarray, words: np.ndarray) -> np.ndarray:
        return pixels.view(word)[words].view(np.uint8)

    if dist2 > 0:
        # (p - s)^2 < dist2  <=>  |p - s| <= thr
        thr = np.full(flat.size, min(math.isqrt(dist2 - 1), 255), dtype=np.uint8)  # two arrays compare faster than one and a number
        low = np.maximum(flat, thr) - thr
        span = np.minimum(flat, ~thr) + thr - low
        close = _count_within(low, span, order[:k])
        words = np.flatnonzero((close < k).view(word))
        close, low, span = (part(a, words) for a in (close, low, span))
        for lo in range(k, len(order), REST_AT_ONCE):
            if not words.size:
                break
            close += _count_within(low, span, [part(s, words) for s in order[lo : lo + REST_AT_ONCE]])
            still = np.flatnonzero((close < k).view(word))
            words = words[still]
            close, low, span = (part(a, still) for a in (close, low, span))
        undecided = close < k
    else:
        words = np.arange(flat.size // np.dtype(word).itemsize)
        undecided = np.ones(flat.size, dtype=bool)
    if words.size:
        # A shadow is at most as bright as the sample and at least half as bright: p <= s <= 2p, s > 0.
        p = part(flat, words)
        shadow = _count_within(p, np.minimum(p, 255 - p), [part(s, words) for s in order])
        found = np.where((shadow >= k) & (p > 0), np.uint8(SHADOW), np.uint8(FOREGROUND)) * undecided
        mask.view(word)[words] = found.view(word)
    return mask.reshape(frame.shape)


class BackgroundModel:
    """The history of one camera: its last samples and how many frames it saw."""

    def __init__(self, n_samples: int, k: int, stride: int, dist2: int, samples=None, frames_seen: int = 0):
        self.n_samples, self.k, self.stride, self.dist2 = n_samples, k, stride, dist2
        self.samples: deque = deque(samples or [], maxlen=n_samples)
        self.frames_seen = frames_seen

    def apply(self, working: np.ndarray, frame_no: int) -> tuple[np.ndarray, bool]:
        """Mask one frame, then add it to the history when it is a sample."""
        warm = self.frames_seen < self.k
        mask = np.full(working.shape, FOREGROUND, dtype=np.uint8) if warm else self.compare(working)
        self.take(working, frame_no)
        return mask, warm

    def compare(self, working: np.ndarray) -> np.ndarray:
        return classify(working, list(self.samples), self.k, self.dist2)

    def take(self, working: np.ndarray, frame_no: int) -> None:
        """Count a frame, and keep it when it is a sample."""
        if is_sample(self.frames_seen, frame_no, self.k, self.stride):
            self.samples.append(working)
        self.frames_seen += 1
