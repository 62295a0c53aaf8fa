"""K-nearest-neighbour background model with random sample refresh.

Each pixel keeps three banks of samples (short, mid and long term, ``n_per_bank`` each). A pixel
is background when at least ``k`` stored samples lie within ``sqrt(dist2)`` of it, shadow when at
least ``k`` samples are brighter but by at most the factor ``1 / shadow_ratio``, else foreground.
Banks are refreshed at random: each pixel has its own random phase per bank, the short bank takes
the current value every ``short_every`` frames, the mid bank a random short-bank sample every
``mid_every`` frames and the long bank a random mid-bank sample every ``long_every`` frames; the
periods follow from the learning rate 1 / min(2 t, history) after t frames, as in the published
KNN method (Zivkovic and van der Heijden, 2006), so a new camera learns its scene quickly.

To stay parallel and reproducible, a model starts from the last deterministic history samples
(newest in the short bank) and draws its random numbers from a seed of the caller's choosing,
such as the camera and chunk, so a retried task gives the same masks.
"""

from __future__ import annotations

import math

import numpy as np

from stillwatch.functions.background import BACKGROUND, FOREGROUND, SHADOW, near

# Stands where a bank has no sample yet: neither close to any byte nor brighter.
NONE = -1000


def refresh_periods(history: int, n_per_bank: int) -> tuple[int, int, int]:
    """Frames between refreshes of the short, mid and long bank for a history length."""
    alpha = 1.0 / history
    k_short = int(math.log(0.7) / math.log(1 - alpha)) + 1
    k_mid = int(math.log(0.4) / math.log(1 - alpha)) - k_short + 1
    k_long = int(math.log(0.1) / math.log(1 - alpha)) - k_short - k_mid + 1
    return k_short // n_per_bank + 1, k_mid // n_per_bank + 1, k_long // n_per_bank + 1


class KnnModel:
    """KNN background model of one camera with random, seeded bank refresh."""

    def __init__(
        self,
        shape: tuple[int, int] | None,
        samples: list,
        frames_seen: int,
        seed: int,
        k: int = 2,
        dist2: int = 400,
        history: int = 500,
        n_per_bank: int = 7,
        shadow_ratio: float = 0.5,
        warmup: int = 2,
    ):
        self.k, self.dist2, self.ratio, self.warmup = k, dist2, shadow_ratio, warmup
        self.n = n_per_bank
        self.history = history
        self.rng = np.random.default_rng(seed)
        self.frames_seen = frames_seen
        self.shape = shape
        self.banks = None
        self._pending = list(samples)

    def _init(self, shape):
        n3 = 3 * self.n
        size = math.prod(shape)
        self.banks = np.full((n3, size), NONE, dtype=np.int16)
        newest_first = list(reversed(self._pending))[:n3]
        for i, s in enumerate(newest_first):
            self.banks[i] = s.reshape(-1)
        self.every = np.arange(size)
        self.top = refresh_periods(self.history, self.n)
        # Pixels of one phase are refreshed together, so they share the slot that is next.
        self.slot = [np.zeros(p, dtype=np.int64) for p in self.top]
        self.phase = [self.rng.integers(0, p, size=size).astype(np.min_scalar_type(p)) for p in self.top]

    def _classify(self, p: np.ndarray) -> np.ndarray:
        """Mask of one frame; as soon as ``k`` samples are close to a pixel, it is compared with no more."""
        flat = p.reshape(-1).astype(np.int16)
        thr = math.isqrt(self.dist2 - 1) if self.dist2 > 0 else -1
        close = np.zeros(flat.shape, dtype=np.uint8)
        for s in self.banks[: self.k]:
            close += near(s, flat, thr)
        left = np.flatnonzero(close < self.k)
        close, own = close[left], flat[left]
        for s in self.banks[self.k :]:
            if not left.size:
                break
            close += near(s[left], own, thr)
            still = close < self.k
            if 4 * np.count_nonzero(still) < 3 * left.size:
                left, close, own = left[still], close[still], own[still]
        left, own = left[close < self.k], own[close < self.k]
        mask = np.full(flat.shape, BACKGROUND, dtype=np.uint8)
        if left.size:
            # p / s within [ratio, 1] for s > 0, in integers: ratio * s <= p <= s.
            least = np.ceil(self.ratio * np.arange(256)).astype(np.int16)
            shadow = np.zeros(left.shape, dtype=np.uint8)
            for s in self.banks:
                s = s[left]
                shadow += (s > 0) & (own <= s) & (own >= least.take(s, mode="clip"))
            mask[left] = np.where(shadow >= self.k, SHADOW, FOREGROUND)
        return mask.reshape(p.shape)

    def _refresh(self, p: np.ndarray, t: int) -> None:
        n, size = self.n, p.size
        flat, banks = p.reshape(-1), self.banks.reshape(-1)
        periods = refresh_periods(min(2 * (t + 1), self.history), n)
        for bank, period in enumerate(periods):
            phases = (t + np.arange(self.top[bank])) % period == 0
            due = self.every if period == 1 else np.flatnonzero(phases[self.phase[bank]])
            if not due.size:
                continue
            if bank == 0:
                value = flat[due]
            else:
                src = self.rng.integers(0, n, size=due.size)
                src += (bank - 1) * n
                src *= size
                src += due
                value = banks[src]
            dst = ((bank * n + self.slot[bank]) * size)[self.phase[bank][due]]
            dst += due
            banks[dst] = value
            self.slot[bank][phases] = (self.slot[bank][phases] + 1) % n

    def apply(self, working: np.ndarray, frame_no: int) -> tuple[np.ndarray, bool]:
        if self.banks is None:
            self._init(working.shape)
        t = self.frames_seen
        warm = t < self.warmup
        mask = np.full(working.shape, FOREGROUND, dtype=np.uint8) if warm else self._classify(working)
        self._refresh(working, t)
        self.frames_seen = t + 1
        return mask, warm
