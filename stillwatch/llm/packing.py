"""Packing of tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full sequences and a rest; rests and short documents
are packed best-fit-decreasing: the longest first, each into the sequence with the least room that
still holds it. A segment tree over the room left finds that sequence in logarithmic time. Packing
runs within a task over groups of about ``GROUP_IDS`` ids in input order, so ids are never
shuffled, memory is bounded and a task that runs again packs the same.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The split pattern that belongs to the byte-level BPE rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 2048
GROUP_IDS = 4_000_000

SCHEMA = (
    "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>, n_ids int"
)


def byte_bpe(rank_file: str | None = None) -> tuple[Callable[[], Callable[[str], list[int]]], int]:
    """A factory of encoders for a rank file, and the first free id, which ends a document.

    The file is read here and travels with the job, so executors need no copy of it.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}

    def encoder():
        import tiktoken

        made = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        return made.encode_ordinary

    return encoder, max(ranks.values()) + 1


class Room:
    """Sequences by the room they have left, under a segment tree that counts them."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.size
        while at:
            self.count[at] += n
            at >>= 1

    def put(self, room: int, sequence: int) -> None:
        if room:
            self.open[room].append(sequence)
            self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return a sequence with the smallest room of at least ``least``, and the room."""
        at = least + self.size
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):  # up until a right neighbour has one
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.size
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Indices of ``sizes`` (each at most ``length``) by sequence, packed best-fit-decreasing."""
    room, out = Room(length), []
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        found = room.take(sizes[k])
        if found is None:
            found = (len(out), length)
            out.append([])
        out[found[0]].append(k)
        room.put(found[1] - sizes[k], found[0])
    return out


def _packed(docs: list[tuple[int | None, np.ndarray]], length: int, kind: str) -> pa.RecordBatch:
    segments = [(doc, at, ids[at : at + length]) for doc, ids in docs for at in range(0, len(ids), length)]
    rows = []
    for members in best_fit([len(s[2]) for s in segments], length):
        ids, positions = np.zeros(length, kind), np.zeros(length, "<i4")
        ends = np.zeros(len(members) + 1, np.int32)
        for k, m in enumerate(members):
            start, own = ends[k], segments[m][2]
            ends[k + 1] = start + len(own)
            ids[start : ends[k + 1]] = own
            positions[start : ends[k + 1]] = np.arange(len(own))
        rows.append((ids.tobytes(), positions.tobytes(), ends, [segments[m][0] for m in members], [segments[m][1] for m in members], int(ends[-1])))
    types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32()]
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=names)


def pack(
    docs: DataFrame, encoder: Callable[[], Callable[[str], list[int]]], end_id: int, length: int = LENGTH
) -> DataFrame:
    """Whole texts of ``docs`` (``doc_id``, ``text``) as packed sequences of ``length`` ids.

    Every document ends with ``end_id``; an empty text is that id alone and a null text has no ids.
    Each row is one row of the id matrix:

    * ``input_ids``: little-endian ids (two bytes, or four if ``end_id`` needs them), then zeros;
    * ``cu_seqlens``: cumulative lengths of its segments, from 0 to ``n_ids``;
    * ``position_ids``: little-endian 4-byte positions that start again at 0 with every segment;
    * ``doc_ids`` and ``doc_offsets``: each segment's document and the place of its first id in it,
      from which documents can be put together again.
    """
    kind = "<u2" if end_id < 2**16 else "<u4"

    def work(batches):
        encode, held, size = encoder(), [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if text is None:
                    continue
                held.append((doc, np.array([*encode(text), end_id], kind)))
                size += len(held[-1][1])
                if size >= GROUP_IDS:
                    yield from _in_parts(_packed(held, length, kind))
                    held, size = [], 0
        if held:
            yield from _in_parts(_packed(held, length, kind))

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(work, SCHEMA)


def _in_parts(batch: pa.RecordBatch, rows: int = 512):
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
