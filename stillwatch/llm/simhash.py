"""SimHash fingerprints of texts and the search for fingerprints that differ in few bits.

Every word of a text, together with the word after it, is a term. Each occurrence of a term votes
on all 64 bits of the fingerprint, for 1 or 0 as the term's hash has it, so a term weighs as much
as it is frequent; the majority wins each bit. Texts that share most terms differ in few bits,
unrelated ones in about half. All of it is made of built-in functions: a fingerprint is a column
expression, for batches, streams and SQL views alike.

A search cuts fingerprints into blocks. Two that differ in at most ``radius`` bits have all but
``radius`` blocks in common, so they meet in one of the tables that are keyed by such a choice of
blocks (the permuted tables of Manku, Jain and Sarma), whatever the bits are.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: What separates words; every letter of a script written without spaces is a word of its own.
BREAKS = r"[^\p{L}\p{M}\p{N}]+|(?<=[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{20000}-\x{3FFFF}])"
#: Terms counted at once: eight bit counts share a number, each in a byte that may not overflow.
SLICE = 127
LANES = 0x0101010101010101


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _sum(values: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + of(x))


def terms(text: Column) -> Column:
    """Hash of every word with the word after it; the last word stands alone. None for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BREAKS), "")
    return _let(words, lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.xxhash64(a, b)))


def _lane_counts(part: Column) -> Column:
    """Votes for 1 in up to ``SLICE`` terms: bit ``8 * lane + k`` is counted in byte ``lane`` of number ``k``."""

    def lane(k: int) -> Column:
        return _sum(part, lambda h: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(LANES)))

    return F.array(*[lane(k) for k in range(8)])


def _majority(counts: Column, n: Column) -> Column:
    def bit(b: int) -> Column:
        votes = _sum(counts, lambda c: F.shiftrightunsigned(c[b % 8], b // 8 * 8).bitwiseAND(F.lit(255)))
        return F.when(votes * 2 > n, F.lit(1 << b if b < BITS - 1 else -(1 << b))).otherwise(F.lit(0).cast("long"))

    out = bit(0)
    for b in range(1, BITS):
        out = out.bitwiseOR(bit(b))
    return out


def fingerprint(text: Column) -> Column:
    """The 64-bit fingerprint of a text as a ``long``; 0 for null and texts without letters or digits.

    Texts are read to their end, whatever their length, and equal texts have equal fingerprints.
    """

    def made(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(SLICE))
        counts = F.transform(starts, lambda at: _lane_counts(F.slice(hashes, at, SLICE)))
        return _let(counts, lambda c: _majority(c, F.size(hashes)))

    return _let(terms(text), made)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits.

    Both tables have a ``long`` column ``fingerprint``; repeated and null values count once and not
    at all, so copies cost nothing. Returns ``query``, ``fingerprint`` and ``distance``, a query
    that is itself among the fingerprints included. More ``blocks`` make more tables with fewer
    chance meetings; there must be more of them than ``radius``.
    """
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
        masks.append(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))

    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = F.posexplode(F.array(*[F.col(name).bitwiseAND(m) for m in masks])).alias("table", "key")
        return distinct.select(name, keys)

    differ = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(m) == 0, F.lit(k)) for k, m in enumerate(masks)])
    met = tables(queries, "query").join(tables(prints, "fingerprint"), ["table", "key"])
    # A pair meets in several tables; it counts in the first.
    near = met.where((F.bit_count(differ) <= radius) & (first == F.col("table")))
    return near.select("query", "fingerprint", F.bit_count(differ).alias("distance"))
