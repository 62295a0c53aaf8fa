"""Stretches of a text that repeat one phrase over and over, and the text with each said once.

Such runs (menus, stuttering crawls, generated loops) teach a language model to loop. A run has a
period: words that far apart are equal. To find all runs without trying every period at every word,
the text is cut into blocks of 2, 4, 8, ... words. A run that repeats its phrase four times holds a
whole block longer than the phrase, and the block occurs again one period before or after itself. All
occurrences of a block are neighbours in the suffix array; a wavelet tree over the array gives the
nearest one in the text on either side. Occurrences so close that they overlap form a progression, whose
step is the period. The equal words around them are then followed to both ends of the run.

Spark spreads the documents; a task handles them in groups of about ``GROUP_WORDS`` words.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillwatch.functions.arrow import binary_values
from stillwatch.llm.rows import with_columns

GROUP_WORDS = 50_000
FIELDS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def block_occurrences(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and a row (position, length, from, to) for every aligned block that repeats.

    ``from`` and ``to`` bound the suffixes that begin with the block. The last word must be unique.
    Suffixes are sorted by 1, 2, 4, ... words; those that are already told apart stay where they are.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank = np.empty(n, np.int64)
    same, key, place = order, words[order], np.arange(n)
    blocks, length = [np.empty((0, 4), np.int64)], 1
    while len(same):
        new = np.ones(len(same), bool)
        new[1:] = key[1:] != key[:-1]
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(same))
        rank[same] = np.repeat(place[starts], sizes)
        order[place] = same
        size = np.repeat(sizes, sizes)
        open_ = size > 1
        same, place, size = same[open_], place[open_], size[open_]
        if length > 1:
            whole = same % length == 0
            at = same[whole]
            blocks.append(np.stack([at, np.full(len(at), length), rank[at], rank[at] + size[whole]], axis=1))
        key = rank[same] * n + rank[np.minimum(same + length, n - 1)]
        by_key = np.argsort(key, kind="stable")
        same, key = same[by_key], key[by_key]
        length *= 2
    return order, np.concatenate(blocks)


class WaveletTree:
    """Order statistics of the values in any range of an array, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(len(values)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            zeros_before = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros_before))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, lo: np.ndarray, hi: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values of each range are less than ``value``."""
        count = np.zeros_like(lo)
        for bit, zeros in self.levels:
            zlo, zhi = zeros[lo], zeros[hi]
            one = (value >> bit & 1).astype(bool)
            count += np.where(one, zhi - zlo, 0)
            lo, hi = np.where(one, zeros[-1] + lo - zlo, zlo), np.where(one, zeros[-1] + hi - zhi, zhi)
        return count

    def smallest(self, lo: np.ndarray, hi: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value of each range that has ``k`` smaller ones in it."""
        value = np.zeros_like(lo)
        for bit, zeros in self.levels:
            zlo, zhi = zeros[lo], zeros[hi]
            one = k >= zhi - zlo
            value |= one.astype(np.int64) << bit
            k = k - np.where(one, zhi - zlo, 0)
            lo, hi = np.where(one, zeros[-1] + lo - zlo, zlo), np.where(one, zeros[-1] + hi - zhi, zhi)
        return value


def candidates(words: np.ndarray) -> np.ndarray:
    """Distinct rows (period, position) where a block occurs again that many words later.

    Blocks of ``b`` words answer for the periods from ``b / 2`` to ``b - 1``.
    """
    order, blocks = block_occurrences(words)
    at, length, lo, hi = blocks.T
    tree = WaveletTree(order)
    before = tree.count_below(lo, hi, at)
    follows, precedes = before + 1 < hi - lo, before > 0
    after = tree.smallest(lo[follows], hi[follows], before[follows] + 1) - at[follows]
    back = at[precedes] - tree.smallest(lo[precedes], hi[precedes], before[precedes] - 1)
    period = np.concatenate([after, back])
    first = np.concatenate([at[follows], at[precedes] - back])
    b = np.concatenate([length[follows], length[precedes]])
    near = (2 * period >= b) & (period < b)
    return np.unique(np.stack([period[near], first[near]], axis=1), axis=0)


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two arrays, read in growing steps."""
    done, step, n = 0, 32, min(len(a), len(b))
    while done < n:
        differ = a[done : done + step][: n - done] != b[done : done + step][: n - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return n


def find_runs(words: np.ndarray, min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs (start, length, period), by start, then period; the last word must be unique.

    A run is as long as its period allows, has no smaller period, and at least ``min_words`` words
    and ``min_repeats`` (four or more) times its period.
    """
    found, last, end = [], 0, 0
    for period, at in candidates(words).tolist():
        if period == last and at < end:
            continue  # inside the stretch that was followed last
        end = at + _equal_ahead(words[at:], words[at + period :])
        start = at - _equal_ahead(words[:at][::-1], words[: at + period][::-1])
        last = period
        if end - start + period >= max(min_words, min_repeats * period):
            found.append((start, end - start + period, period))
    return sorted(found)


def _runs_of_group(texts: list[bytes], min_words: int, min_repeats: int):
    """(number of words, runs, collapsed text) of each text."""
    split = [t.split() for t in texts]
    number: dict = defaultdict()
    number.default_factory = number.__len__
    sizes = np.array([len(w) for w in split])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    words = np.empty(starts[-1], np.int64)
    for k, own in enumerate(split):
        words[starts[k] : starts[k + 1] - 1] = np.fromiter(map(number.__getitem__, own), np.int64, len(own))
        words[starts[k + 1] - 1] = -1 - k  # ends the text; no two ends are equal
    runs: list = [[] for _ in texts]
    for start, length, period in find_runs(words, min_words, min_repeats):
        k = int(np.searchsorted(starts, start, "right")) - 1
        runs[k].append((start - int(starts[k]), length, period))
    for own, found in zip(split, runs, strict=True):
        n = len(own)
        if found:
            keep = np.ones(n, bool)
            for start, length, period in found:
                keep[start + period : start + length] = False
            own = [own[i] for i in np.flatnonzero(keep)]
        yield n, found, b" ".join(own)


def with_runs(df: DataFrame, text: str = "text", min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """``df`` with the number of words of its ``text`` column, its runs and the collapsed text.

    Words are what ASCII white space separates. ``runs`` lists start (from 0), length and period in
    words by start, then period; ``collapsed`` joins the words by single spaces and leaves out those of
    each run after its first period. A null text counts as empty. Runs with fewer than four repeats can
    be missed, so ``min_repeats`` may not be less. Columns of ``df`` with these names are replaced.
    """
    if min_repeats < 4:
        raise ValueError("min_repeats must be 4 or more")
    column = df.columns.index(text)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [b"" if t is None else bytes(t) for t in binary_values(batch.column(column).cast(pa.binary()))]
        out, group, size = [], [], 0
        for k, t in enumerate(texts):
            group.append(t)
            size += len(t) // 6
            if size >= GROUP_WORDS or k == len(texts) - 1:
                out.extend(_runs_of_group(group, min_words, min_repeats))
                group, size = [], 0
        flat = np.array([r for _, runs, _ in out for r in runs], np.int64).reshape(-1, 3)
        offsets = np.cumsum([0, *(len(runs) for _, runs, _ in out)])
        runs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
        return [
            pa.array([n for n, _, _ in out], pa.int64()),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
            pa.array([c for _, _, c in out], pa.binary()).cast(pa.string()),
        ]

    return with_columns(df, make, FIELDS)
