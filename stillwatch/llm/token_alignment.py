"""How the tokens of two tokenizers correspond, over all texts of a corpus.

Both tokenizers cut the same bytes. Wherever tokens of both end at one byte, the text is cut into
groups; two tokens are linked when they share a group. How many documents link a pair of ids tells
which id of one vocabulary stands for which of the other, as needed to carry a model over to a new
tokenizer.

Corpora repeat whole texts, so texts are shuffled by their content and each distinct one is encoded
and aligned once; its pairs count as often as it occurs. A task handles distinct texts in chunks of
about ``CHUNK_CHARS`` and writes one row for each: the links of its texts, and its distinct pairs with
their counts. The counts are summed over all chunks, looked up once for each pair of a chunk, and joined
back to the chunk. So pairs travel once a chunk, not once a text, and no task or driver holds them all.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stillwatch.llm.packing import PATTERN
from stillwatch.llm.storage import stored

CHUNK_CHARS = 2_000_000
#: Links that are counted at once; a longer list is counted in slices.
SLICE_LINKS = 2_000_000
#: Texts that make up more than one document in this many are joined in ``SPREAD`` parts.
HOT = 1000
SPREAD = 32

_LONGS = pa.list_(pa.int64())
CHUNKS = pa.schema(
    {
        "chunk": pa.int64(),
        # One entry for each text.
        "keys": pa.list_(pa.binary()),
        **dict.fromkeys(("copies", "n_a", "n_b", "n_groups", "n_links"), _LONGS),
        "groups": pa.list_(pa.string()),
        "text_pairs": pa.list_(pa.int32()),
        # One for each distinct pair of ids: the pair, and the documents that link it.
        "pairs": _LONGS,
        "docs": _LONGS,
        # One for each distinct pair of each text: where it is in ``pairs``, and its links.
        "pair_at": pa.list_(pa.int32()),
        "times": _LONGS,
    }
)
NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
MEASURES = pa.schema({"key": pa.binary(), "copies": pa.int64(), **dict.fromkeys(NUMBERS, pa.int64()), "groups": pa.string()})


class Vocabularies:
    """Two encoders and the bytes of their tokens.

    ``byte_json`` is a byte-level BPE file of the tokenizers library, ``piece_model`` a SentencePiece
    model that puts a space before each text. Special tokens written in a text are ordinary text.
    """

    def __init__(self, byte_json: bytes, piece_model: bytes):
        import sentencepiece
        import tiktoken

        self.byte_json = byte_json
        # Byte-level files write each byte as a character: printable Latin-1 as itself, the rest from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(shown))}
        spec = json.loads(byte_json)
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if i not in special}
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self._fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # Every id as text with what follows it in a list of groups: first within a side, then at its end.
        self.a_text, self.b_text = (
            np.array([[f"{i}{mark}" for i in range(n)] for mark in ("," + end)], dtype=object)
            for n, end in ((len(self.a_bytes), "|"), (len(self.b_bytes), ";"))
        )

    def encode_a(self, text: str) -> list[int]:
        try:
            return self._fast.encode_ordinary(text)
        except BaseException as stop:
            if type(stop).__name__ != "PanicException":
                raise
            # The fast encoder gives up on white space of about a million characters.
            from tokenizers import Tokenizer

            slow = Tokenizer.from_str(self.byte_json.decode())
            slow.encode_special_tokens = True
            return slow.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a text by both, or none where the tokens of either don't spell the text after a space."""
        if text:
            whole = " " + text
            a, b = self.encode_a(whole), self.b.encode(text)
            spelt = whole.encode()
            if b"".join(map(self.a_bytes.__getitem__, a)) == spelt == b"".join(map(self.b_bytes.__getitem__, b)):
                return a, b
        return [], []


@lru_cache(maxsize=2)
def _vocabularies(byte_json: bytes, piece_model: bytes) -> Vocabularies:
    """Made once by each worker."""
    return Vocabularies(byte_json, piece_model)


def load(byte_json: str | None = None, piece_model: str | None = None) -> tuple[bytes, bytes]:
    """The two tokenizer files, which travel with the job; by default those in ``TOKENIZER_DIR``."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    out = []
    for path in (byte_json or os.path.join(folder, "byte_bpe_50k.json"), piece_model or os.path.join(folder, "piece_bpe_32k.model")):
        with open(path, "rb") as f:
            out.append(f.read())
    return out[0], out[1]


def _group_starts(ends: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each token, by its end, whether a group starts with it: the token before ends where one of the other side does."""
    if not len(ends):
        return np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(other, ends), len(other) - 1)
    return np.concatenate([[0], np.flatnonzero(other[at] == ends)[:-1] + 1])


def _groups_texts(a, b, a_starts, b_starts, n_tokens: np.ndarray, v: Vocabularies) -> Iterator[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; ``n_tokens`` counts both sides' tokens of each text."""
    out = np.empty(len(a) + len(b), dtype=object)
    for ids, own, other, marked in (
        (a, a_starts, b_starts, v.a_text),  # after the other side's tokens of all groups before
        (b, b_starts, np.append(a_starts[1:], len(a)), v.b_text),  # and of its own group
    ):
        last = np.zeros(len(ids), np.int64)
        last[np.append(own[1:], len(ids))[: len(own)] - 1] = 1
        out[np.arange(len(ids)) + np.repeat(other[: len(own)], np.diff(own, append=len(ids)))] = marked[last, ids]
    end = 0
    for n in n_tokens.tolist():
        yield "".join(out[end : end + n].tolist())[:-1]
        end += n


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(times, starts) if len(starts) else times


def count_links(text: np.ndarray, a: np.ndarray, b: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray, n_pairs: int, n_b: int):
    """Distinct (text * n_pairs + a * n_b + b) of all linked tokens, with how many links each has.

    ``text`` is the text of each group. Links are listed in slices, so that one long group takes no more memory.
    """
    na, nb = np.diff(a_starts, append=len(a)), np.diff(b_starts, append=len(b))
    until = np.cumsum(na * nb)
    keys, times = np.empty(0, np.int64), np.empty(0, np.int64)
    for lo in range(0, int(until[-1]) if len(until) else 0, SLICE_LINKS):
        link = np.arange(lo, min(lo + SLICE_LINKS, int(until[-1])))
        g = np.searchsorted(until, link, "right")
        i, j = np.divmod(link - (until[g] - na[g] * nb[g]), nb[g])
        found = text[g] * n_pairs + a[a_starts[g] + i] * n_b + b[b_starts[g] + j]
        found, n = np.unique(found, return_counts=True)
        keys, times = _summed(np.concatenate([keys, found]), np.concatenate([times, n]))
    return keys, times


def _chunk(texts: list[str], keys: list[bytes], copies: np.ndarray, v: Vocabularies, groups_as: Callable[[str], str]) -> pa.RecordBatch:
    encoded = [v.encode(t) for t in texts]
    n_a, n_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
    a, b = (np.concatenate([np.array(e[side], np.int64) for e in encoded]) for side in (0, 1))
    a_ends, b_ends = np.cumsum(v.a_sizes[a]), np.cumsum(v.b_sizes[b])
    a_starts, b_starts = _group_starts(a_ends, b_ends), _group_starts(b_ends, a_ends)
    # Both tokenizers end at the end of each text, so no group spans two texts.
    text = np.repeat(np.arange(len(texts)), n_a)[a_starts]
    groups = [groups_as(g) for g in _groups_texts(a, b, a_starts, b_starts, n_a + n_b, v)]
    n_groups = np.bincount(text, minlength=len(texts))
    links = np.diff(a_starts, append=len(a)) * np.diff(b_starts, append=len(b))
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, text, links)

    n_pairs = len(v.a_bytes) * len(v.b_bytes)
    found, times = count_links(text, a, b, a_starts, b_starts, n_pairs, len(v.b_bytes))
    of_text, pair = np.divmod(found, n_pairs)
    pairs, pair_at = np.unique(pair, return_inverse=True)
    docs = np.zeros(len(pairs), np.int64)
    np.add.at(docs, pair_at, copies[of_text])
    text_pairs = np.bincount(of_text, minlength=len(texts))

    chunk = int.from_bytes(keys[0][:8], "big", signed=True)
    row = [chunk, keys, copies, n_a, n_b, n_groups, n_links, groups, text_pairs, pairs, docs, pair_at, times]
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, CHUNKS, strict=True)], schema=CHUNKS)


def align_texts(texts: DataFrame, files: tuple[bytes, bytes], groups_as: Callable[[str], str]) -> DataFrame:
    """Align distinct texts (``key``, ``text``, ``copies``), one row for each chunk of them; see ``CHUNKS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabularies(*files)
        for batch in batches:
            sizes = np.cumsum([len(t) for t in batch.column("text").to_pylist()]) // CHUNK_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:], strict=False):
                if hi > lo:
                    part = batch.slice(lo, hi - lo)
                    copies = part.column("copies").to_numpy()
                    yield _chunk(part.column("text").to_pylist(), part.column("key").to_pylist(), copies, v, groups_as)

    return texts.select("key", "text", "copies").mapInArrow(run, from_arrow_schema(CHUNKS))


def pair_counts(chunks: DataFrame, n_b: int) -> DataFrame:
    """``pair`` (first id * ``n_b`` + second id), ``count`` (documents that link it) and ``best``.

    ``best`` tells that no other pair of the first id has a higher count.
    """
    pairs = chunks.select(F.explode(F.arrays_zip("pairs", "docs")).alias("p")).select("p.*")
    counts = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("docs").alias("count"))
    # An id has at most as many pairs as the other vocabulary has ids, so no window outgrows a task.
    of_id = Window.partitionBy(F.floor(F.col("pair") / n_b))
    return counts.withColumn("best", F.col("count") == F.max("count").over(of_id))


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of a chunk that comes with the corpus-wide counts of its pairs."""
    for batch in batches:
        for k in range(batch.num_rows):
            got = {name: batch.column(name)[k].values for name in batch.schema.names if name != "chunk"}
            n = {name: got[name].to_numpy() for name in ("pairs", "text_pairs", "pair_at", "times") if got[name] is not None}
            found = got["found"]
            best, count_sum = (np.zeros(len(got["keys"]), np.int64) for _ in range(2))
            if found is not None and len(n["pairs"]):
                known, count, top = (found.field(c).to_numpy(zero_copy_only=False) for c in ("pair", "count", "best"))
                order = np.argsort(known)
                at = order[np.searchsorted(known[order], n["pairs"])][n["pair_at"]]
                text = np.repeat(np.arange(len(best)), n["text_pairs"])
                np.add.at(best, text, n["times"] * top[at])
                np.add.at(count_sum, text, n["times"] * count[at])
            columns = [got["keys"], got["copies"], got["n_a"], got["n_b"], got["n_groups"], got["n_links"], pa.array(best), pa.array(count_sum), got["groups"]]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, MEASURES, strict=True)], schema=MEASURES)


def align(docs: DataFrame, files: tuple[bytes, bytes], groups_as: Callable[[str], str] = str) -> DataFrame:
    """Token alignment of every document: ``doc_id`` and the measures below.

    ``n_a``, ``n_b``: tokens; ``n_groups``; ``n_links``: linked tokens; ``n_best``: links whose pair
    has the highest count of its first id, ties included; ``count_sum``: sum of the links' counts;
    ``groups``: the ids of all groups as text, or what ``groups_as`` keeps of it. Null and empty texts,
    and those that a tokenizer doesn't give back byte for byte, have zeros and empty groups. Rows that
    repeat an id are documents of their own.
    """
    key = F.unhex(F.sha2("text", 256))
    whole = docs.select("doc_id", F.when(F.col("text") != "", F.col("text")).alias("text"))
    texts = whole.where(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    chunks = stored(align_texts(texts.withColumn("key", key), files, groups_as), "aligned-texts")
    counts = pair_counts(chunks, len(_vocabularies(*files).b_bytes))
    asked = chunks.select("chunk", F.explode("pairs").alias("pair")).join(counts, "pair")
    found = asked.groupBy("chunk").agg(F.collect_list(F.struct("pair", "count", "best")).alias("found"))
    measures = chunks.drop("docs").join(found, "chunk", "left").mapInArrow(_measures, from_arrow_schema(MEASURES))
    return _to_documents(whole.select("doc_id", key.alias("key")), measures, chunks)


def _to_documents(docs: DataFrame, measures: DataFrame, chunks: DataFrame) -> DataFrame:
    """Measures of texts joined to the documents that have them.

    A text of very many documents would fill one task: such documents are dealt to ``SPREAD`` parts, each
    with its own copy of the measures. At most ``HOT`` texts are that frequent, so a list of them is small.
    """
    copies = chunks.select(F.explode(F.arrays_zip("keys", "copies")).alias("t")).select("t.*")
    n_docs = copies.agg(F.sum("copies")).first()[0] or 0
    frequent = F.col("copies") * HOT > n_docs
    hot = copies.where(frequent).select(F.col("keys").alias("key"), F.lit(True).alias("hot"))
    spread = F.when(F.col("hot") | F.col("key").isNull(), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(0)
    dealt = docs.join(F.broadcast(hot), "key", "left").withColumn("part", spread).drop("hot")
    parts = F.sequence(F.lit(0), F.when(frequent, SPREAD - 1).otherwise(0)).cast("array<long>")
    joined = dealt.join(measures.withColumn("part", F.explode(parts)), ["key", "part"], "left")
    return joined.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in NUMBERS], F.coalesce("groups", F.lit("")).alias("groups"))
