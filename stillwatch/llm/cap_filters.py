"""Near-duplicate embeddings found with spherical-cap filters.

Every vector is listed under all filter directions with which its inner product exceeds a
threshold; vectors that share a direction are compared exactly. The directions are a product
code: after a random rotation the coordinates are cut into three parts, each part has random unit
codewords, and every combination of codewords is a direction. A vector's list is decoded without
trying them all. There are about as many directions as entries in all lists, so that unrelated
vectors seldom share one however many vectors there are (up to ``MOST_CODEWORDS`` a part).

Vectors link when their labels are equal and their cosine is at least 0.93. A null label, and a
vector that is null, empty, zero, or has a null or non-finite component, links with nothing.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.linking import compare, components, distinct_groups, in_blocks
from stillwatch.llm.storage import stored
from stillwatch.llm.words import digest, mix

COSINE = 0.93
PARTS = 3
LEAST_CODEWORDS, MOST_CODEWORDS = 64, 320
#: Filters that a vector exceeds on average, and the fewest that it is listed under.
FILTERS, FEWEST = 48, 24


@cache
def product_code(dims: int, codewords: int) -> tuple[np.ndarray, float]:
    """Codewords as a ``dims x (parts * codewords)`` matrix, and the threshold of the directions."""
    rng = np.random.default_rng(dims)
    turn, _ = np.linalg.qr(rng.standard_normal((dims, dims)))
    code = np.zeros((dims, PARTS * codewords))
    for k, part in enumerate(np.array_split(np.arange(dims), PARTS)):
        words = rng.standard_normal((len(part), codewords))
        code[part, k * codewords : (k + 1) * codewords] = words / np.maximum(np.linalg.norm(words, axis=0), 1e-12)
    code = turn @ code
    trial = rng.standard_normal((48, dims))
    levels = []
    for a, b, c in zip(*np.split(trial / np.linalg.norm(trial, axis=1)[:, None] @ code, PARTS, axis=1), strict=True):
        # The largest sums need large parts: a few hundred pairs hold them all.
        pairs = np.sort((a[:, None] + b[None, :]).ravel())[-FILTERS * 16 :]
        sums = (pairs[:, None] + c[None, :]).ravel()
        levels.append(np.partition(sums, len(sums) - FILTERS)[-FILTERS])
    return code, float(np.mean(levels))


def filters(unit: np.ndarray, codewords: int) -> list[np.ndarray]:
    """For every unit vector the numbers of the filter directions that it exceeds."""
    code, threshold = product_code(unit.shape[1], codewords)
    out = []
    for a, b, c in zip(*np.split(unit @ code, PARTS, axis=1), strict=True):
        pairs = (a[:, None] + b[None, :]).ravel()
        least = threshold
        while True:
            near = np.flatnonzero(pairs + c.max() >= least)
            i, k = np.nonzero(pairs[near, None] + c[None, :] >= least)
            if len(i) >= FEWEST:
                break
            least -= 0.1 * abs(threshold) + 1e-6
        out.append(near[i] * codewords + k)
    return out


def _lists(codewords: int):
    def listed(batches):
        for batch in batches:
            col = batch.column("embedding")
            flat = np.asarray(col.flatten().to_numpy(zero_copy_only=False), np.float64)
            ends = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.list_value_length(col), 0)))
            sizes = np.diff(ends, prepend=0)
            labels, ids = batch.column("label").to_pylist(), batch.column("vec_id").to_pylist()
            out = []
            for dims in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == dims)
                vectors = flat[(ends[rows] - dims)[:, None] + np.arange(dims)]
                # Dividing by the largest component first keeps very small and very large vectors exact.
                with np.errstate(all="ignore"):
                    unit = vectors / np.abs(vectors).max(1)[:, None]
                    unit /= np.linalg.norm(unit, axis=1)[:, None]
                good = np.isfinite(vectors).all(1) & np.isfinite(unit).all(1)
                good &= np.array([labels[r] is not None and ids[r] is not None for r in rows])
                rows, unit = rows[good], unit[good]
                for r, u, found in zip(rows, unit, filters(unit, codewords), strict=True):
                    salt = np.uint64(digest(f"{labels[r]}/{dims}".encode()) % 2**64)
                    buckets = mix(found.astype(np.uint64) + salt).view(np.int64)
                    node = digest(f"{ids[r]}/{labels[r]}/".encode() + u.tobytes())
                    out.append((ids[r], node, labels[r], u.tobytes(), buckets))
            cols = list(zip(*out, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(cols, types, strict=True)],
                names=["vec_id", "node", "label", "unit", "buckets"],
            )

    return listed


def _linked(rows: dict[str, np.ndarray]) -> np.ndarray:
    sizes = np.array([len(u) for u in rows["unit"]])
    found = np.zeros((len(sizes), len(sizes)), dtype=bool)
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        unit = np.frombuffer(b"".join(rows["unit"][same]), np.float64).reshape(len(same), -1)
        found[np.ix_(same, same)] = unit @ unit.T >= COSINE
    return found & (rows["label"][:, None] == rows["label"][None, :])


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links and components of ``vectors`` (``vec_id``, ``embedding`` array, ``label``).

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` that links reach, itself included) and ``kept``
    (``vec_id = component_id``). Rows that repeat id, label and vector count as one vector; a row
    with a null id has a null component and stays.
    """
    vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label").cast("long").alias("label"),
    )
    codewords = min(max(LEAST_CODEWORDS, round((vectors.count() * FILTERS) ** (1 / PARTS))), MOST_CODEWORDS)
    listed = stored(
        vectors.mapInArrow(_lists(codewords), "vec_id long, node long, label long, unit binary, buckets array<long>").dropDuplicates(
            ["node"]
        ),
        "near-vectors",
    )
    members = distinct_groups(listed.select("node", F.explode("buckets").alias("bucket")), "bucket")
    payload = listed.select("node", "label", "unit")
    candidates = in_blocks(members, "bucket").join(payload, "node")
    near = stored(components(compare(candidates, "bucket", _linked).select("node", "root")), "near-vectors")

    # All links of a vector lie within its component: count them there, each exactly once.
    counted = compare(in_blocks(near, "component").join(payload, "node"), "component", _linked)
    counts = counted.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = near.join(counts, "node").join(listed.select("node", "vec_id"), "node")
    ids = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = linked.join(ids, "component").groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    out = vectors.select("vec_id").join(found, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
