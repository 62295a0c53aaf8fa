"""Benchmark passages in documents, found through an embedding of edit distance.

A document window and a benchmark item that start alike are read by the same random walk (CGK): at
every step the walk stands on a byte and moves on or stays, as a random table says for that step
and byte. After an insertion or deletion two walks soon meet again. A hash of a random sample of
steps is therefore equal for similar windows with good probability. Walks start at every byte of
documents and items, so texts need no spaces between words, and an item is found if any of its
windows outlives the edits. Windows are short because one that spans an item with a fifth of its
bytes edited would hardly ever outlive them.

Items around whose windows a document agrees are then compared in full: an item is found where a
part of the document is within ``EDITS`` of it. Most chance matches go by a lower bound, the sum of
the edits that the item's pieces of up to 64 bytes need by themselves; exact edit distance decides
the rest.

Items are held in memory in groups of about ``GROUP`` bytes; documents are read once for each group.
Texts are compared in lower case with runs of white space as one space, in UTF-8 bytes. Items of
fewer than ``LEAST`` bytes would match by chance with edits, so only exact copies of them count, and
not inside a longer word. Null and empty texts match nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.storage import stored

#: Edits allowed, as a share of the item's length.
EDITS = 0.2
LEAST = 24
#: For each walk its steps, how many of them are sampled and the items it serves, by their most
#: bytes: short items have few windows, so theirs must be shorter to outlive as many edits.
WALKS = ((32, 20, 1 << 30), (32, 20, 1 << 30), (22, 14, 128), (22, 14, 128), (16, 11, 48), (16, 11, 48))
#: Bytes of items searched for at once, of text searched at once and walked through at once.
GROUP, SLICE, BLOCK = 1 << 21, 1 << 21, 1 << 14
FILTER_BITS = 23
PIECE = 64
PAD = bytes(64)

_rng = np.random.default_rng(12)
_WALKS = [
    (
        _rng.integers(-(2**31), 2**31, 256, dtype=np.int32),
        _rng.integers(0, 2**32, 256, dtype=np.uint32),
        _rng.permutation(steps) < sampled,
    )
    for steps, sampled, _ in WALKS
]
_FACTOR = np.uint32(0x9E3779B1)


def normalised(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode().split())


def walk(data: np.ndarray, number: int) -> np.ndarray:
    """Hashes of the sampled steps of one walk from every byte of ``data``.

    Steps are taken from the last to the first, for all starts at once: what a walk reads from a
    step on depends only on where it stands.
    """
    table, codes, sampled = _WALKS[number]
    moves, letters = table[data], codes[data]
    key = np.zeros(len(data) + 1, np.uint32)
    here, change, move = key[:-1], np.empty(len(data), np.uint32), np.empty(len(data), np.int32)
    for step in reversed(range(len(sampled))):
        np.left_shift(moves, 31 - step, out=move)
        np.right_shift(move, 31, out=move)  # all bits set where the walk moves on
        np.bitwise_xor(here, key[1:], out=change)
        np.bitwise_and(change, move.view(np.uint32), out=change)
        np.bitwise_xor(here, change, out=here)
        if sampled[step]:
            np.multiply(here, _FACTOR, out=here)
            np.add(here, letters, out=here)
    return here


def least_edits(item: bytes, text: bytes) -> int:
    """Edit distance between ``item`` and the part of ``text`` nearest to it (Myers' bit vectors)."""
    rows: dict[int, int] = {}
    for k, c in enumerate(item):
        rows[c] = rows.get(c, 0) | 1 << k
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = edits
    for c in text:
        same = rows.get(c, 0)
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        more, fewer = (down | ~(across | up)) & full, up & across
        edits += 1 if more & last else -1 if fewer & last else 0
        more, fewer = more << 1 & full, fewer << 1 & full
        up, down = (fewer | ~(vertical | more)) & full, more & vertical
        best = min(best, edits)
    return best


@dataclass
class Items:
    """A group of items with the hashes of their windows and the letters of their pieces."""

    ids: list[int]
    texts: list[bytes]
    sizes: np.ndarray
    #: For each walk: a bit for every hash there may be, the hashes in order, their items and offsets.
    windows: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    #: First piece of each item; for each piece its offset, its length and, by letter, where that stands.
    first: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    letters: np.ndarray
    #: Items too short for windows, by text; their numbers follow those of the others.
    short: ahocorasick.Automaton | None


def prepared(rows: list[tuple[int, str]]) -> Items:
    """Items (id and text) made ready for the search."""
    every = [(k, normalised(t)) for k, t in rows]
    found = [(k, text) for k, text in every if len(text) >= LEAST]
    brief = [(k, text) for k, text in every if 0 < len(text) < LEAST]
    texts = [text for _, text in found]
    sizes = np.array([len(t) for t in texts], np.int64)
    item = np.repeat(np.arange(len(texts), dtype=np.int32), sizes + len(PAD))
    offset = np.arange(len(item)) - np.repeat(np.cumsum(sizes + len(PAD)) - sizes - len(PAD), sizes + len(PAD))
    # What a window reads beyond its item depends on the bytes that follow.
    one, two = (np.frombuffer(b"".join(t + fill * len(PAD) for t in texts), np.uint8) for fill in (b"\0", b"\1"))
    windows = []
    for number, (_, _, most) in enumerate(WALKS):
        keys = walk(one, number)
        inside = np.flatnonzero((keys == walk(two, number)) & (offset < sizes[item]) & (sizes[item] <= most))
        inside = inside[np.argsort(keys[inside], kind="stable")]
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[keys[inside] >> np.uint32(32 - FILTER_BITS)] = True
        windows.append((np.packbits(seen, bitorder="little"), keys[inside], item[inside], offset[inside].astype(np.int32)))
    bounds = [np.linspace(0, n, -(-n // PIECE) + 1).astype(int) for n in sizes.tolist()]
    first = np.cumsum([0] + [len(b) - 1 for b in bounds])
    offsets = np.concatenate([b[:-1] for b in bounds] or [np.empty(0, int)])
    lengths = np.concatenate([np.diff(b) for b in bounds] or [np.empty(0, int)])
    letters = np.zeros((len(offsets), 256), np.uint64)
    for k, text in enumerate(texts):
        for piece in range(first[k], first[k + 1]):
            unused = PIECE - int(lengths[piece])
            letters[piece] = (1 << unused) - 1  # pieces fill the high bits; the others match anything
            for bit, c in enumerate(text[offsets[piece] : offsets[piece] + lengths[piece]], unused):
                letters[piece, c] |= np.uint64(1 << bit)
    numbers: dict[str, list[int]] = {}
    for number, (_, text) in enumerate(brief, len(found)):
        numbers.setdefault(text.decode(), []).append(number)
    short = ahocorasick.Automaton() if numbers else None
    for text, own in numbers.items():
        short.add_word(text, (len(text), own))
    if short:
        short.make_automaton()
    ids, texts = ([row[k] for row in found + brief] for k in (0, 1))
    return Items(ids, texts, sizes, windows, first, offsets, lengths, letters, short)


def _one_word(left: str, right: str) -> bool:
    """Whether two neighbouring characters belong to one word; scripts from Thai on put no spaces between words."""
    return left.isalnum() and right.isalnum() and max(left, right) < "\u0e00"


def _exact(items: Items, text: bytes) -> set[int]:
    """Numbers of the short items that stand in a text as they are."""
    found: set[int] = set()
    letters = text.decode()
    for last, (size, numbers) in items.short.iter(letters):
        start, end = last - size + 1, last + 1
        inside = start and _one_word(letters[start - 1], letters[start])
        if not inside and not (end < len(letters) and _one_word(letters[last], letters[end])):
            found.update(numbers)
    return found


def _piece_edits(items: Items, piece: np.ndarray, data: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Edit distance between each piece and the nearest part of ``data`` between two places.

    These are Myers' bit vectors for many pieces at once. ``data`` holds 0 at every ``high``.
    """
    one, top = np.uint64(1), np.uint64(PIECE - 1)
    letters, row = items.letters.ravel(), piece * 256
    edits = items.lengths[piece].astype(np.int64)
    up = ~np.uint64(0) << (PIECE - edits).astype(np.uint64)
    down, best = np.zeros(len(piece), np.uint64), edits.copy()
    for step in range(int((high - low).max(initial=0))):
        same = letters[row + data[np.minimum(low + step, high)]]
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        more, fewer = down | ~(across | up), up & across
        edits += (more >> top).view(np.int64)
        edits -= (fewer >> top).view(np.int64)
        more <<= one
        fewer <<= one
        up, down = fewer | ~(vertical | more), more & vertical
        np.minimum(best, edits, out=best)
    return best


def _near(items: Items, data: np.ndarray, begin: np.ndarray, end: np.ndarray, item: np.ndarray, start: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Which items may be within ``EDITS`` of a part that starts from ``start`` to ``start + width``."""
    left = np.arange(len(item))
    edits = np.zeros(len(item), np.int64)
    for turn in range(int(np.diff(items.first).max(initial=0))):
        more = items.first[item[left]] + turn < items.first[item[left] + 1]
        own = left[more]
        piece, slack = items.first[item[own]] + turn, width[own]
        low = start[own] + items.offsets[piece] - slack
        high = np.minimum(low + items.lengths[piece] + 3 * slack, end[own])
        edits[own] += _piece_edits(items, piece, data, np.minimum(np.maximum(low, begin[own]), high), high)
        left = left[edits[left] <= EDITS * items.sizes[item[left]]]
    return left


def _windows(items: Items, number: int, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``data`` from which a walk may have an item's hash, and their hashes."""
    seen, steps, places, keys = items.windows[number][0], WALKS[number][0], [], []
    for at in range(0, len(data), BLOCK):
        key = walk(data[at : at + BLOCK + steps], number)[:BLOCK]
        slot = key >> np.uint32(32 - FILTER_BITS)
        hit = np.flatnonzero(seen[slot >> np.uint32(3)] >> (slot & np.uint32(7)).astype(np.uint8) & np.uint8(1))
        places.append(at + hit)
        keys.append(key[hit])
    return np.concatenate(places), np.concatenate(keys)


def search(items: Items, texts: list[bytes]) -> list[tuple[int, int, int]]:
    """Numbers of a text and of an item found in it, with the fewest edits between them."""
    data = np.frombuffer(b"".join(t + PAD for t in texts), np.uint8)
    starts = np.cumsum([0] + [len(t) + len(PAD) for t in texts])
    width = (items.sizes * EDITS).astype(np.int64) + 1
    found = []
    for number, (_, keys, owners, offsets) in enumerate(items.windows):
        if not len(keys):
            continue
        place, own = _windows(items, number, data)
        low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
        n = high - low
        window = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        place, item = np.repeat(place, n), owners[window].astype(np.int64)
        text = np.searchsorted(starts, place, "right") - 1
        # Starts that lie close together are looked at once.
        cell = (place - offsets[window] - starts[text] + (1 << 30)) // width[item]
        found.append(np.stack([text, item, cell]))
    text, item, cell = np.unique(np.concatenate(found, 1), axis=1) if found else np.empty((3, 0), int)
    start = starts[text] + cell * width[item] - (1 << 30)
    begin, end = starts[text], starts[text + 1] - len(PAD)
    best: dict[tuple[int, int], int] = {}
    for at in range(0, len(text), 1 << 13):
        part = slice(at, at + (1 << 13))
        for k in (at + _near(items, data, begin[part], end[part], item[part], start[part], width[item[part]])).tolist():
            own, slack = items.texts[item[k]], width[item[k]]
            region = data[max(start[k] - slack, begin[k]) : max(min(start[k] + len(own) + 2 * slack, end[k]), begin[k])].tobytes()
            edits = 0 if own in region else least_edits(own, region)
            if edits <= EDITS * len(own):
                pair = int(text[k]), int(item[k])
                best[pair] = min(edits, best.get(pair, edits))
    if items.short:
        best |= {(k, number): 0 for k, own in enumerate(texts) for number in _exact(items, own)}
    return [(*pair, edits) for pair, edits in best.items()]


def _searched(shared):
    def work(batches):
        items = shared.value
        for batch in batches:
            docs, hashes, texts = batch.column("doc_id"), batch.column("text_hash"), batch.column("text")
            found, held, first, size = [], [], 0, 0
            for k in range(len(texts)):
                held.append(normalised(texts[k].as_py()))
                size += len(held[-1]) + len(PAD)
                if size >= SLICE or k == len(texts) - 1:
                    found += [(first + text, item, edits) for text, item, edits in search(items, held)]
                    held, first, size = [], k + 1, 0
            rows = pa.array([f[0] for f in found], pa.int64())
            own = [pa.array([items.ids[f[1]] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.int32())]
            sizes = pa.array([len(items.texts[f[1]]) for f in found], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [docs.take(rows), hashes.take(rows), *own, sizes], names=["doc_id", "text_hash", "item_id", "edits", "item_bytes"]
            )

    return work


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items of ``items`` (``item_id``, ``text``) in whole texts of ``docs`` (``doc_id``, ``text``).

    Returns one row for each document and item found in it: ``doc_id``, ``text_hash`` (of the
    document's text, for rows without an id of their own), ``item_id``, ``edits`` (the fewest
    between the item and a part of the text) and ``item_bytes``.
    """
    context = docs.sparkSession.sparkContext
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    docs = docs.where("text is not null")
    groups = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // GROUP)
    found = []
    for k in range(groups):
        group = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == k).collect()  # about GROUP bytes
        shared = context.broadcast(prepared([(r["item_id"], r["text"]) for r in group]))
        found.append(docs.mapInArrow(_searched(shared), "doc_id long, text_hash long, item_id long, edits int, item_bytes int"))
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.min("edits").alias("edits"), F.first("item_bytes").alias("item_bytes"))
    )


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose text no item is found, with their own columns.

    Items of fewer than ``LEAST`` bytes cost no document its place: a clean text may well hold "42".
    """
    found = stored(find_passages(docs, items).where(F.col("item_bytes") >= LEAST).select(F.col("text_hash").alias("_hash")).distinct(), "passages")
    return docs.join(found, F.xxhash64(docs["text"]) == found["_hash"], "left_anti")
