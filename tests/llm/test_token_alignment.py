"""Token alignment of small texts, against a plain comparison of all tokens of each text."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from stillwatch.llm import token_alignment
from stillwatch.session import ship_package


@pytest.fixture(scope="module")
def files():
    return token_alignment.load()


def plain_alignment(rows, files):
    """(n_a, n_b, groups, links) of each text, with the byte-level encoder that is slower but the reference for its file."""
    v = token_alignment.Vocabularies(*files)
    encoder = Tokenizer.from_str(files[0].decode())
    encoder.encode_special_tokens = True
    out = []
    for text in rows:
        a = encoder.encode(" " + text, add_special_tokens=False).ids if text else []
        b = v.b.encode(text) if text else []
        if b"".join(v.b_bytes[i] for i in b) != (" " + text).encode() if text else True:
            a, b = [], []
        ends = [[sum(len(table[i]) for i in ids[: k + 1]) for k in range(len(ids))] for ids, table in ((a, v.a_bytes), (b, v.b_bytes))]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        of = [[sum(c < e for c in cuts) for e in side] for side in ends]
        groups = [([i for i, g in zip(a, of[0]) if g == k], [j for j, g in zip(b, of[1]) if g == k]) for k in range(len(cuts))]
        links = [(i, j) for own_a, own_b in groups for i in own_a for j in own_b]
        text_of = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((len(a), len(b), len(groups), links, text_of))
    return out


@pytest.mark.parametrize("chunk_chars,slice_links", [(2_000_000, 2_000_000), (40, 7)])
def test_alignment_equals_plain_comparison(spark, files, monkeypatch, chunk_chars, slice_links):
    monkeypatch.setattr(token_alignment, "SLICE_LINKS", slice_links)
    rng = random.Random(2)
    words = "unhappiness tokenization 12345 naïve 日本語 <|endoftext|> <s> don't  \n\t ▁ 🙂🙂 ===== Straße".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(60)]
    texts += [None, "", " ", "a", texts[0], texts[0], "hot text"] + ["hot text"] * 40
    ship_package(spark)
    if chunk_chars < 100:  # in this process, as workers have their own module
        v = token_alignment.Vocabularies(*files)
        import numpy as np

        distinct = [t for t in dict.fromkeys(texts) if t]
        made = token_alignment._chunk(distinct, [t.encode().ljust(8) for t in distinct], np.ones(len(distinct), int), v, str).to_pylist()[0]
        want = plain_alignment(distinct, files)
        assert made["n_links"] == [len(w[3]) for w in want] and made["groups"] == [w[4] for w in want]
        assert dict(zip(made["pairs"], made["docs"])) == Counter(
            i * len(v.b_bytes) + j for w in want for i, j in set(w[3])
        )
        return
    rows = list(enumerate(texts))
    got = {r["doc_id"]: r for r in token_alignment.align(spark.createDataFrame(rows, "doc_id long, text string"), files).collect()}
    want = plain_alignment(texts, files)
    count = Counter(pair for w in want for pair in set(w[3]))
    top = {}
    for (i, _), n in count.items():
        top[i] = max(n, top.get(i, 0))
    assert len(got) == len(texts)
    for k, (n_a, n_b, n_groups, links, groups) in enumerate(want):
        n_best = sum(count[pair] == top[pair[0]] for pair in links)
        assert tuple(got[k]) == (k, n_a, n_b, n_groups, len(links), n_best, sum(count[p] for p in links), groups), texts[k]


def test_long_white_space_and_empty_table(spark, files):
    """Made-up text of a million spaces, which the fast encoder refuses."""
    v = token_alignment.Vocabularies(*files)
    assert v.encode_a(" " * 1_000_000)
    docs = spark.createDataFrame([], "doc_id long, text string, key string, part int")
    assert token_alignment.align(docs, files).count() == 0
