"""Comparing the rows of a group with each other, and components of the links found.

A group is never held whole when it is large: its rows are dealt into blocks of bounded size and
every pair of blocks is a task's unit of work. Links leave a unit as a spanning forest and as
counts per row, so no table ever holds a row for each pair of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.storage import stored

#: Rows in a block of a large group.
BLOCK_ROWS = 1024


def in_blocks(rows: DataFrame, group: str, node: str = "node", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal the rows of every group of two or more into pairs of blocks.

    Adds ``own`` (the row's block) and ``lo``, ``hi`` (the pair of blocks it is compared in). A
    group of up to ``block_rows`` rows has one block; a row of a group of ``b`` blocks appears in
    ``b`` pairs.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    blocks = F.ceil(F.col("group_rows") / block_rows)
    dealt = (
        rows.join(sizes, group)
        .withColumn("own", F.pmod(F.xxhash64(node), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    )
    return dealt.withColumns({"lo": F.least("own", "other"), "hi": F.greatest("own", "other")}).drop("other", "group_rows")


def distinct_groups(members: DataFrame, group: str, node: str = "node") -> DataFrame:
    """``members`` of groups of two or more rows, leaving one of several groups with equal members.

    Rows that are alike meet again and again in the groups of a hashing scheme; comparing them in
    one of those groups is enough.
    """
    seal = lambda salt: F.bit_xor(F.xxhash64(node, F.lit(salt)))
    groups = members.groupBy(group).agg(F.count("*").alias("n"), seal(0).alias("x"), seal(1).alias("y"))
    once = groups.where("n > 1").groupBy("n", "x", "y").agg(F.min(group).alias(group))
    return members.join(once.select(group), group)


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    col = batch.column(name)
    if pa.types.is_integer(col.type):
        return col.to_numpy(zero_copy_only=False)
    out = np.empty(len(col), dtype=object)
    out[:] = col.to_pylist()
    return out


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Runs of consecutive rows with equal keys, as arrays by column; a run may span batches."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = {n: _column(batch, n) for n in batch.schema.names}
        if rest is not None:
            cols = {n: np.concatenate([rest[n], c]) for n, c in cols.items()}
        new = np.ones(len(cols[keys[0]]), dtype=bool)
        new[1:] = np.logical_or.reduce([cols[k][1:] != cols[k][:-1] for k in keys])
        starts = np.flatnonzero(new)
        for s, e in zip(starts[:-1], starts[1:], strict=True):
            yield {n: c[s:e] for n, c in cols.items()}
        rest = {n: c[starts[-1] :] for n, c in cols.items()}
    if rest is not None:
        yield rest


def compare(blocks: DataFrame, group: str, linked: Callable[[dict[str, np.ndarray]], np.ndarray]) -> DataFrame:
    """Run ``linked`` on every pair of blocks; returns ``(node, root, n_links)`` rows.

    ``linked`` takes the columns of one unit of work and returns the symmetric boolean matrix of
    its links. ``root`` is the smallest node reachable by the unit's links and ``n_links`` the
    links that the unit adds to the node: between two different blocks only links across count,
    as links inside a block belong to the unit that pairs the block with itself.
    """
    keys = [group, "lo", "hi"]

    def work(batches):
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held = 0
        for unit in _runs(batches, keys):
            if len(unit["node"]) < 2:
                continue
            found = linked(unit)
            np.fill_diagonal(found, False)
            if unit["lo"][0] != unit["hi"][0]:
                found &= unit["own"][:, None] != unit["own"][None, :]
            counts = found.sum(1)
            has = np.flatnonzero(counts)
            if not len(has):
                continue
            root = spanning_roots(found, unit["node"])
            out.append((unit["node"][has], root[has], counts[has]))
            held += len(has)
            if held >= 10_000:
                yield _links(out)
                out, held = [], 0
        if out:
            yield _links(out)

    dealt = blocks.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(work, "node long, root long, n_links long")


def _links(parts) -> pa.RecordBatch:
    cols = [pa.array(np.concatenate(c).astype("int64")) for c in zip(*parts, strict=True)]
    return pa.RecordBatch.from_arrays(cols, names=["node", "root", "n_links"])


def spanning_roots(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For every row the smallest node id that links reach from it within the matrix."""
    root = nodes.copy()
    todo = linked.any(1)
    while todo.any():
        reached = np.zeros(len(nodes), dtype=bool)
        front = np.array([int(np.argmax(todo))])
        reached[front] = True
        while len(front):
            near = linked[front].any(0) & ~reached
            reached |= near
            front = np.flatnonzero(near)
        root[reached] = nodes[reached].min()
        todo &= ~reached
    return root


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``(node, root)`` links: ``(node, component)`` for every linked node.

    ``component`` is the smallest node reachable. Alternates two steps that join every node to the
    smallest of its neighbours (large star, then small star) until all components are stars, which
    takes a number of steps that grows with the logarithm of the longest chain. Each step is
    written to the shared folder; nothing but a flag comes to the Spark driver.
    """
    edges = links.where("node <> root").select(
        F.greatest("node", "root").alias("a"), F.least("node", "root").alias("b")
    )
    edges = stored(edges.distinct(), "components")
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least).distinct(), "components")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and that neighbour has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return ends.where("below > 1 or (below = 1 and above = 1)").isEmpty()
