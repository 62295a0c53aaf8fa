"""Near-duplicate texts: Jaccard join on word shingles with Bayesian pruning of candidates.

A text is the set of its runs of five words (lower case, letters and digits only; a text of one to
four words is one shingle). Texts link when the Jaccard similarity of their sets is at least 0.8.

1. Texts with equal shingle sets form one class, which is compared once.
2. Every class has 128 MinHash values. Classes that agree on all six values of one of 21 bands
   are candidates (a pair at 0.8 is missed with probability 0.002).
3. Candidates compare their MinHash values 32 at a time. With ``m`` agreements in ``n`` values and
   a uniform prior, the similarity has a Beta(m + 1, n - m + 1) posterior; a pair is dropped as
   soon as its probability of reaching the threshold is below ``TOLERANCE``.
4. The sets of the surviving groups are compared exactly.

Texts without a word link with nothing, nor do rows whose id is null.
"""

from __future__ import annotations

from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.linking import compare, components, distinct_groups, in_blocks
from stillwatch.llm.storage import stored
from stillwatch.llm.words import Cache, digest, find_words, mix, word_hash

WORDS = 5
THRESHOLD = 0.8
HASHES = 128
BANDS, BAND_ROWS = 21, 6
STEP = 32
TOLERANCE = 1e-4

_rng = np.random.default_rng(7)
_FACTORS = (_rng.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)[:, None]
_BAND_FACTORS = _rng.integers(0, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_hashes = Cache(word_hash)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 32-bit hashes of a text's runs of five words."""
    words = find_words((text or "").lower())
    ids = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    if not len(ids):
        return np.empty(0, np.uint32)
    width = min(WORDS, len(ids))
    runs = np.zeros(len(ids) - width + 1, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + len(runs)]
    return np.unique((mix(runs) >> np.uint64(32)).astype(np.uint32))


def minhashes(found: np.ndarray) -> np.ndarray:
    """The least value of each of 128 hash functions over a shingle set."""
    out = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(found), 1024):
        np.minimum(out, (found[at : at + 1024] * _FACTORS ^ _SHIFTS).min(1), out=out)
    return out


@cache
def _least_agreements() -> dict[int, int]:
    """For each number of compared values the fewest agreements with which a pair goes on."""

    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * THRESHOLD**i * (1 - THRESHOLD) ** (n + 1 - i) for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if reaches(m, n) >= TOLERANCE) for n in range(STEP, HASHES + 1, STEP)}


def _sketch(batches):
    for batch in batches:
        nodes, sizes, bands, sketches = [], [], [], []
        for text in batch.column("text").to_pylist():
            found = shingles(text)
            sketch = minhashes(found)
            rows = sketch[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
            nodes.append(digest(found.tobytes()) if len(found) else None)
            sizes.append(len(found))
            bands.append(mix((rows * _BAND_FACTORS).sum(1, dtype=np.uint64)).view(np.int64))
            sketches.append(sketch.tobytes())
        flat = pa.array(np.concatenate(bands) if bands else np.empty(0, np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * BANDS), flat)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), lists, pa.array(sketches, pa.binary())],
            names=["doc_id", "text_hash", "node", "n_shingles", "bands", "sketch"],
        )


def _prune(unit: dict[str, np.ndarray]) -> np.ndarray:
    """Pairs of a unit whose posterior never falls below the tolerance."""
    sketch = np.frombuffer(b"".join(unit["sketch"]), np.uint32).reshape(-1, HASHES)
    n = len(sketch)
    out = np.zeros((n, n), dtype=bool)
    least = _least_agreements()
    for at in range(0, n, 128):
        i, j = np.nonzero(np.arange(n)[None, :] > np.arange(at, min(at + 128, n))[:, None])
        i += at
        same = np.zeros(len(i), np.int32)
        for upto, needed in least.items():
            same += (sketch[i, upto - STEP : upto] == sketch[j, upto - STEP : upto]).sum(1, dtype=np.int32)
            stays = same >= needed
            i, j, same = i[stays], j[stays], same[stays]
        out[i, j] = out[j, i] = True
    return out


def _exact(unit: dict[str, np.ndarray]) -> np.ndarray:
    """Pairs of a unit whose shingle sets reach the threshold."""
    sets = [np.frombuffer(b, np.uint32) for b in unit["shingles"]]
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, col, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[col] > 1
    row, col = row[shared], (np.cumsum(seen > 1) - 1)[col[shared]]
    order = np.argsort(col, kind="stable")
    row, col = row[order], col[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for at in range(0, int(col[-1]) + 1 if len(col) else 0, width):
        s, e = np.searchsorted(col, [at, at + width])
        part = np.zeros((len(sets), min(width, int(col[-1]) + 1 - at)), np.float32)
        part[row[s:e], col[s:e] - at] = 1
        common += part @ part.T
    return common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common) - 1e-9


def _shingled(batches):
    for batch in batches:
        found = pa.array([shingles(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())
        out = pa.RecordBatch.from_arrays(
            [batch.column("component"), batch.column("node"), found], names=["component", "node", "shingles"]
        )
        # An id may stand on rows with different texts; the wanted text is the one of the node.
        own = [digest(b) == n for b, n in zip(found.to_pylist(), batch.column("node").to_pylist(), strict=True)]
        yield out.filter(pa.array(own, pa.bool_()))


def _classes(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with ``node`` (the row's shingle set) and ``text_hash`` for ids that repeat."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stored(
        docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_sketch, "doc_id long, text_hash long, node long, n_shingles int, bands array<long>, sketch binary"), "near-text"
    )
    firsts = (
        sketched.where("doc_id is not null and node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"))
    )
    leads = sketched.join(firsts, "node").where("doc_id = first_id").dropDuplicates(["node"])
    leads = stored(leads.select("node", "first_id", "bands", "sketch"), "near-text")

    members = distinct_groups(leads.select("node", F.explode("bands").alias("band")), "band")
    candidates = in_blocks(members, "band").join(leads.select("node", "sketch"), "node")
    near = components(compare(candidates, "band", _prune).select("node", "root"))

    wanted = near.join(leads.select("node", "first_id"), "node")
    texts = docs.join(wanted.withColumnRenamed("first_id", "doc_id"), "doc_id").select("component", "node", "text")
    sets = texts.mapInArrow(_shingled, "component long, node long, shingles binary")
    sets = stored(sets.dropDuplicates(["node"]), "near-text")
    links = stored(compare(in_blocks(sets, "component"), "component", _exact), "near-text")

    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    classes = components(links.select("node", "root")).join(counts, "node").join(firsts, "node")
    ids = classes.groupBy("component").agg(F.min(F.struct("first_id", "node")).alias("lead"))
    found = classes.join(ids, "component").select("node", F.col("lead.first_id").alias("class_id"), F.col("lead.node").alias("lead"), "n_links")
    labels = firsts.join(found, "node", "left").select(
        "node",
        F.coalesce("class_id", "first_id").alias("class_id"),
        F.coalesce("lead", "node").alias("lead"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    out = sketched.select("doc_id", "text_hash", "node").join(labels, "node", "left")
    return out.select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("doc_id").isNull() | F.col("node").isNull(), True)
        .otherwise((F.col("doc_id") == F.col("class_id")) & (F.col("node") == F.col("lead")))
        .alias("kept"),
        "node",
        "text_hash",
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class and links of every text of ``docs`` (``doc_id`` long, ``text`` string).

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id that links or
    equal sets reach, itself included), ``n_links`` (other classes of equal sets linked directly)
    and ``kept`` (whether the row holds its class's smallest id; if different texts of the class
    share that id, only one of them is kept).
    """
    return _classes(docs).drop("node", "text_hash")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one with the smallest id.

    Different texts that share an id are documents of their own. Rows that repeat both id and text
    are reduced to one row; rows whose id is null stay.
    """
    kept = _classes(docs).where("kept and doc_id is not null").groupBy("doc_id", "node", "text_hash").agg(F.count("*").alias("n"))
    kept = kept.groupBy("doc_id", F.coalesce("node", "text_hash").alias("own")).agg(F.min(F.struct("text_hash", "n")).alias("row"))
    kept = stored(kept.select(F.col("doc_id").alias("_id"), F.col("row.text_hash").alias("_hash"), F.col("row.n").alias("_n")), "near-text")
    text_hash = F.xxhash64(docs["text"].cast("string"))
    same = (docs["doc_id"] == kept["_id"]) & (text_hash == kept["_hash"])
    once = docs.join(kept.where("_n = 1"), same, "left_semi")
    again = docs.join(kept.where("_n > 1"), same, "left_semi").withColumn("_hash", text_hash)
    return once.union(again.dropDuplicates(["doc_id", "_hash"]).drop("_hash")).union(docs.where("doc_id is null"))
