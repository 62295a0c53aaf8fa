"""Embeddings, web pages and graphs of links on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest

from stillwatch.llm import cap_filters, linking, warc_records
from stillwatch.llm.storage import stored
from stillwatch.session import run_folder, ship_package


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 32))
    vectors = np.concatenate([base, base[:3].repeat(30, 0) + rng.standard_normal((90, 32)) * 0.2])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [], 1), (202, [0.0] * 32, 1), (203, [None] + [1.0] * 31, 1), (204, [float("nan")] * 32, 0)]
    odd += [(205, vectors[0].tolist(), None), (206, (vectors[0] * 1e-200).tolist(), 0), rows[0], (None, vectors[0].tolist(), 0)]
    got = {r["vec_id"]: r for r in cap_filters.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}

    vectors = np.concatenate([vectors, vectors[:1]])
    ids, labels = np.array([*range(len(rows)), 206]), np.array([*(r[2] for r in rows), 0])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    roots = linking.spanning_roots(linked, ids)
    for k, i in enumerate(ids.tolist()):
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[k].sum(), roots[k]), i
    for i in (200, 201, 202, 203, 204, 205):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert got[None]["component_id"] is None


def test_groups_in_small_blocks_count_every_link_once(spark):
    nodes = spark.createDataFrame([(i, i % 3) for i in range(100)] + [(500, 9)], "node long, g long")
    all_linked = lambda unit: np.ones((len(unit["node"]),) * 2, dtype=bool)
    links = linking.compare(linking.in_blocks(nodes, "g", block_rows=7), "g", all_linked)
    counts = {r["node"]: r["n"] for r in links.groupBy("node").agg({"n_links": "sum"}).toDF("node", "n").collect()}
    assert counts == {i: len(range(i % 3, 100, 3)) - 1 for i in range(100)}
    found = {r["node"]: r["component"] for r in linking.components(links).collect()}
    assert found == {i: i % 3 for i in range(100)}


def test_components_of_a_long_chain(spark):
    order = random.Random(5).sample(range(60), 60)
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "node long, root long")
    assert {tuple(r) for r in linking.components(edges).collect()} == {(i, 0) for i in range(60)}


def test_archives_keep_payloads_and_refer_to_copies(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 40_000  # several chunks
    rows = [(3, "http://a/ b\n", long), (1, None, long), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (7, "u", long), (1, None, long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = stored(warc_records.write(warc_records.with_record_types(pages), f"{run_folder(spark, 'test')}/warc"), "test")
    chunks = warc_records.read(written).collect()
    last = [r for r in chunks if r["last"]]
    assert len(last) == len(rows)
    for r in last:
        payload = next(t or "" for i, _, t in rows if i == r["page_id"]).encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if r["page_id"] in (3, 7) else ("response", None))
    parts = [r for r in chunks if r["page_id"] == 1]
    assert len(parts) == 2 * -(-len(long.encode()) // warc_records.CHUNK) and max(len(r["data"]) for r in parts) <= warc_records.CHUNK


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert cap_filters.near_vectors(vectors).count() == 0
    pages = warc_records.with_record_types(spark.createDataFrame([], "page_id long, url string, html string"))
    written = stored(warc_records.write(pages, f"{run_folder(spark, 'test')}/warc"), "test")
    assert warc_records.read(written).count() == 0
