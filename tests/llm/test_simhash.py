"""Fingerprints and their search, against counts in plain Python and an exhaustive comparison."""

import random

from pyspark.sql import functions as F

from stillwatch.llm import simhash


def printed(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    made = rows.select("i", simhash.terms(F.col("text")).alias("terms"), simhash.fingerprint(F.col("text")).alias("print"))
    return made.orderBy("i").collect()


def test_majority_of_the_votes_of_all_terms(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("one two three four five".split(), k=n)) for n in (1, 2, 7, 127, 128, 300, 5000)]
    for row in printed(spark, texts):
        votes = [sum(h >> b & 1 for h in row["terms"]) for b in range(64)]
        want = sum(1 << b for b in range(64) if 2 * votes[b] > len(row["terms"]))
        assert row["print"] % 2**64 == want


def test_odd_texts(spark):
    got = printed(spark, [None, "", " \n.,", "Hello, world", "hello world!", "日本語の文章です", "日本"])
    prints, terms = [r["print"] for r in got], [len(r["terms"]) for r in got]
    assert prints[:3] == [0, 0, 0]
    assert prints[3] == prints[4] != 0
    assert terms == [0, 0, 0, 2, 2, 8, 2]


def test_search_equals_exhaustive_comparison(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 6))) for b in base for _ in range(8)]
    signed = [x - 2**64 if x >> 63 else x for x in base + near + base[:5]]
    table = spark.createDataFrame([(x,) for x in [*signed, None]], "fingerprint long")
    queries = spark.createDataFrame([(x,) for x in [*signed[:40], signed[0], None]], "fingerprint long")
    for radius, blocks in ((3, 6), (3, 4), (0, 1), (5, 7)):
        got = simhash.within_radius(queries, table, radius, blocks).collect()
        want = {(a, b, d) for a in signed[:40] for b in signed if (d := ((a ^ b) % 2**64).bit_count()) <= radius}
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert simhash.within_radius(queries.limit(0), table).count() == 0
