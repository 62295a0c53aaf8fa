"""Text operators on small made-up rows, odd ones included."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillwatch.llm import backoff_lm, decontaminate, language_id, near_text, packing, piece_transducer, surrogates, toxicity
from stillwatch.session import ship_package

WORDS = [a + b + c for a in ("ka", "lo", "mi", "re", "su") for b in ("n", "t", "r", "s") for c in ("a", "el", "o", "im")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, prose(i, 120)) for i in range(20)]
    for i in range(20, 90):  # copies of two texts with up to nine words changed
        words = rows[i % 2][1].split()
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))
    rows += [(90, None), (91, ""), (92, "Kana!"), (93, "kana"), (None, rows[0][1]), (5, rows[5][1])]
    got = {r["doc_id"]: r for r in near_text.near_duplicates(table(spark, rows)).collect()}

    sets = {i: frozenset(near_text.shingles(t).tolist()) for i, t in rows if i is not None}
    classes = {s: min(i for i in sets if sets[i] == s) for s in sets.values() if s}
    linked = lambda a, b: a != b and len(a & b) >= 0.8 * len(a | b)
    for i, own in sets.items():
        reached, todo = {own}, [own]
        while own and todo:
            new = {s for s in classes if s not in reached and linked(s, todo[-1])}
            todo.pop()
            todo += new
            reached |= new
        assert got[i]["class_id"] == (min(classes[s] for s in reached) if own else i)
        assert got[i]["n_links"] == (sum(linked(own, s) for s in classes) if own else 0)
    assert got[None]["class_id"] is None and got[None]["kept"]
    assert len(got) == 95


def test_one_row_of_each_class_stays_with_its_columns(spark):
    text = prose(3, 60)
    rows = [(1, text, 7), (1, text, 7), (2, text + " kana", 8), (3, None, 9), (None, text, 1)]
    kept = near_text.without_near_duplicates(table(spark, rows, "doc_id long, text string, n_links int"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, text, 7), (3, None, 9), (None, text, 1)], key=str)


def test_different_texts_that_share_an_id_are_kept_apart(spark):
    one, two, three = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(1, one), (5, two), (5, three), (5, three), (7, one + " kana"), (7, prose(4, 80)), (None, None), (8, ""), (8, None)]
    left = near_text.without_near_duplicates(table(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left) == sorted(
        [(1, one), (5, two), (5, three), (7, prose(4, 80)), (0, ""), (8, ""), (8, "")]
    )


def test_model_probabilities_sum_to_one_and_base_is_exact(spark):
    docs = table(spark, [(i, prose(i, 80)) for i in range(30)] + [(30, None), (31, "KANA kana x"), (None, "kana")])
    model, counts = backoff_lm.train(docs)
    pairs = {}
    for r in counts.where("kind = 'pairs'").collect():
        pairs |= dict(zip(np.frombuffer(r["keys"], np.uint32).tolist(), np.frombuffer(r["sizes"], np.uint64).tolist(), strict=True))
    ids = np.array([backoff_lm.RARE, backoff_lm.END, *model.ids.values()], np.uint32)
    for first in (backoff_lm.START, backoff_lm.RARE, 2, 9, 40):
        own = np.uint32(first) << np.uint32(16) | ids
        seen = np.array([pairs.get(int(p), 0) for p in own], float)
        assert (10 ** model.log_pairs(own, seen)).sum() == pytest.approx(1)
    rows = {r["doc_id"]: r for r in backoff_lm.score(docs, model, counts).collect()}
    assert len(rows) == 33 and rows[30]["n_tokens"] == 1 and rows[31]["n_tokens"] == 3
    assert all(r["score"] < 0 and r["n_known"] == r["n_tokens"] for r in rows.values())
    end = np.log10((33 + 0.1) / (model.n_tokens + 0.1 * (model.n_types + 1)))
    assert rows[30]["base_score"] == pytest.approx(end)


def katz(training: list[str | None], ids: dict[bytes, int]):
    """A plain backoff model over dictionaries: log10 probability of a whole text."""
    texts = [backoff_lm.tokens(t) for t in training]
    words = Counter(w for t in texts for w in t)
    rare = {w: n for w, n in words.items() if w not in ids}
    label = lambda w: w if w in ids or w in ("start", "end") else "rare"
    single = Counter({"rare": 0, "end": len(texts)}) + Counter(label(w) for t in texts for w in t)
    single = {w: single[w] + 0.1 for w in {*single, "rare"}}
    of_labels, of_rare, rare_after = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for t in texts:
        for first, second in zip(["start", *t], [*t, "end"], strict=True):
            of_labels[label(first)][label(second)] += 1
            if label(first) == "rare":
                of_rare[first][label(second)] += 1
            if label(second) == "rare":
                rare_after[first][second] += 1

    def distributions(followers, below):
        discounts = backoff_lm._discounts(Counter(n for own in followers.values() for n in own.values()))
        out = {}
        for first, own in followers.items():
            total = sum(own.values())
            kept = {w: n * discounts[min(n, 6)] for w, n in own.items()}
            left = 1 - sum(below[w] for w in own)
            if left < 1e-9:
                out[first] = {w: n / sum(kept.values()) for w, n in kept.items()}
                continue
            total += total - sum(kept.values()) < 1e-9
            weight = (1 - sum(kept.values()) / total) / left
            out[first] = {w: kept[w] / total if w in own else weight * p for w, p in below.items()}
            assert sum(out[first].values()) == pytest.approx(1)
        return out

    single = {w: n / sum(single.values()) for w, n in single.items()}
    by_label = distributions(of_labels, single)
    by_rare = distributions(of_rare, by_label.get("rare", single))
    shares = {w: (n + 0.1) / (sum(rare.values()) + 0.1 * (len(rare) + 1)) for w, n in (rare | {None: 0}).items()}
    own_shares = distributions(rare_after, shares)

    def score(text: str | None) -> float:
        t, total = backoff_lm.tokens(text), 0.0
        for first, second in zip(["start", *t], [*t, "end"], strict=True):
            after = by_rare.get(first) or by_label.get(label(first), single)
            total += np.log10(after[label(second)])
            if label(second) == "rare":
                total += np.log10(own_shares.get(first, shares)[second if second in rare else None])
        return total

    return score


@pytest.mark.parametrize("vocabulary", [8, 40, 1000])
def test_backoff_scores_equal_brute_force(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(backoff_lm, "VOCABULARY", vocabulary)
    monkeypatch.setattr(backoff_lm, "FREQUENT_PAIRS", 50)
    texts = [" ".join(random.Random(k).choices(WORDS, [1 / (n + 1) for n in range(len(WORDS))], k=40)) for k in range(60)]
    training = [*texts, texts[0], None, "", "once"]
    model, counts = backoff_lm.train(table(spark, list(enumerate(training))))
    unseen = [prose(7, 50), "never met once never", "never", None]
    expected = katz(training, model.ids)
    found = backoff_lm.score(table(spark, list(enumerate(training + unseen))), model, counts).collect()
    assert len(model.ids) <= vocabulary and len(found) == len(training + unseen)
    for r in found:
        assert r["score"] == pytest.approx(expected((training + unseen)[r["doc_id"]]))


def test_rare_word_is_likelier_after_the_word_it_followed(spark, monkeypatch):
    monkeypatch.setattr(backoff_lm, "VOCABULARY", 2)
    # Made-up words: "often" and "usual" are frequent, all others rare, each of the same count.
    training = ["often usual"] * 40 + ["often amber usual", "usual birch often", "cedar delta", "elder fjord"] * 3
    model, counts = backoff_lm.train(table(spark, list(enumerate(training))))
    assert set(model.ids) == {b"often", b"usual"}
    texts = ["often amber", "often birch", "cedar delta", "cedar fjord"]
    found = {r["doc_id"]: r["score"] for r in backoff_lm.score(table(spark, list(enumerate(texts))), model, counts).collect()}
    assert found[0] > found[1] + 0.5 and found[2] > found[3] + 0.5


def test_pair_counts_beyond_32_bits_add_up():
    many = np.array([3_000_000_000], np.uint64).tobytes()
    row = {"kind": "pairs", "docs": None, "keys": np.array([5], np.uint32).tobytes(), "sizes": many}
    assert backoff_lm._counts([row, row], "pairs")[1].tolist() == [6_000_000_000]


def test_empty_table_everywhere(spark):
    none = table(spark, [])
    assert near_text.near_duplicates(none).count() == 0
    model, counts = backoff_lm.train(none)
    assert backoff_lm.score(none, model, counts).count() == 0
    assert language_id.identify(none, language_id.train(none.withColumn("lang", F.lit("en")))).count() == 0
    assert toxicity.score(none, toxicity.train(none, none.withColumn("toxic", F.lit(1)))).count() == 0
    assert decontaminate.find_passages(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert surrogates.with_surrogates(none, b"k").count() == 0


def test_languages_by_words_then_by_characters(spark):
    english = [(i, "the house and the river are near the old mill", "en") for i in range(9)]
    german = [(i, "das Haus und der Fluss liegen nahe der alten Mühle", "de") for i in range(10, 19)]
    model = language_id.train(table(spark, [*english, *german, (20, None, "en"), (21, "x", None)], "doc_id long, text string, lang string"))
    docs = table(spark, [(1, "The mills"), (2, "Häuser, Flüsse"), (3, None), (4, "123 $%"), (5, "река")])
    got = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert got[5]["lang_score"] == pytest.approx(0.5)


def test_texts_in_unlearned_languages_are_rejected(spark):
    english = "the old house stands near the river and the children of the village often play there in the summer"
    german = "das alte Haus steht nahe am Fluss und die Kinder des Dorfes spielen dort im Sommer oft mit dem Hund"
    french = "la vieille maison se trouve près de la rivière et les enfants du village y jouent souvent en été"
    spanish = "la casa vieja está cerca del río y los niños del pueblo juegan allí a menudo en el verano con el perro"
    learned = [(k, t, lang) for k, (t, lang) in enumerate([(english, "en"), (german, "de"), (french, "fr"), (spanish, "es")] * 5)]
    model = language_id.train(table(spark, learned, "doc_id long, text string, lang string"))
    kept = ["The children play near the house", "die Kinder spielen nahe am alten Haus", "les enfants jouent près de la maison", "los niños juegan en la casa"]
    gone = [
        "la vecchia casa si trova vicino al fiume e i bambini giocano spesso lì",  # Italian
        "het oude huis staat bij de rivier en de kinderen spelen daar vaak",  # Dutch
        "stary dom stoi nad rzeką i dzieci często się tam bawią",  # Polish
        "старый дом стоит у реки", "", None, "123",
    ]
    docs = table(spark, [(k, t, "x") for k, t in enumerate(kept + gone)], "doc_id long, text string, lang_pred string")
    found = language_id.in_learned_language(docs, model)
    assert found.columns == docs.columns
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(len(kept)))


def test_toxic_terms_are_found_through_misspellings_and_quotes(spark):
    # Made-up insults among made-up words.
    rows = [(i, f"{prose(i, 30)} blockhead {prose(i + 500, 10)}", 1) for i in range(60)]
    rows += [(i, prose(i, 40), 0) for i in range(60, 300)]
    rows += [(300, None, 1), (301, prose(301, 9), None), (None, prose(302, 9), 1)]
    labelled = table(spark, rows, "doc_id long, text string, toxic int")
    labels = labelled.select("doc_id", "toxic")
    model = toxicity.train(labelled, labels.union(labels.where("toxic = 0")))
    assert model.terms == ["blockhead"]
    docs = table(spark, [(1, "you Blockhead"), (2, "you blokhed"), (3, 'they said "blockhead"'), (4, "kana"), (5, None)])
    got = {r["doc_id"]: r for r in toxicity.score(docs, model).collect()}
    assert got[1]["tox_score"] > 0.9 and got[2]["tox_score"] > 0.5 > got[3]["tox_score"] > got[4]["tox_score"]
    assert got[5]["tox_matches"] == []


def test_only_closed_quotation_marks_quote():
    # Made-up insults.
    far = " word" * 15
    found = lambda text: toxicity.Matcher(["blockhead"])(text)
    assert found(f'6" wide{far} blockhead') == ["blockhead: exact"]
    assert found(f'"a blockhead"{far}') == found(f'x "y" and "a blockhead" z') == ["blockhead: exact, quoted"]
    assert found(f'"a" b{far} blockhead{far} "c"') == ["blockhead: exact"]
    assert found(f'6" wide{far * 5} "a blockhead"') == ["blockhead: exact, quoted"]


def test_automaton_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    terms = ["abca", "abcab", "bbacabca", "cabcabbac"]
    automaton, rng = toxicity.Automaton(terms), random.Random(2)
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randint(1, 11)))
        near = [(distance(word, t), t) for t in terms if distance(word, t) <= toxicity.edits_allowed(t)]
        assert automaton.nearest(word) == min(near, default=None), word


def test_passages_with_edits_are_found_and_other_texts_are_not(spark):
    items = table(spark, [(i, prose(1000 + i, 40)) for i in range(20)] + [(20, None), (21, "ka")], "item_id long, text string")
    texts = [prose(1000 + i, 40) for i in range(20)]
    rows = [(i, f"{prose(i, 200)} {texts[i].upper()}\n{prose(i + 50, 50)}") for i in range(10)]
    for i in range(10, 20):  # three words of forty changed
        words = texts[i].split()
        words[5], words[20], words[33] = "xx", "", "yyyy"
        rows.append((i, prose(i, 100) + "  " + " ".join(words)))
    rows += [(i, prose(i, 300)) for i in range(20, 60)] + [(60, None), (61, "")]
    found = decontaminate.find_passages(table(spark, rows), items)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(20)]
    assert {r["doc_id"] for r in decontaminate.without_passages(table(spark, rows), items).collect()} == set(range(20, 62))


def test_passages_with_a_fifth_of_their_bytes_edited_are_found(spark):
    # Items and their damaged copies are made up for the test.
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghijklmnoprstuvwy     ", k=230)) for _ in range(200)]
    rows = []
    for i, text in enumerate(texts):
        copy = list(" ".join(text.split()))
        for _ in range(len(copy) // 5):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "e"])
        rows.append((i, f"{prose(i, 60)} {''.join(copy)} {prose(i + 500, 60)}"))
    found = decontaminate.find_passages(table(spark, rows), table(spark, list(enumerate(texts)), "item_id long, text string"))
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert all(a == b for a, b in pairs) and len(pairs) >= 190


@pytest.mark.parametrize("size", [24, 27, 30, 36, 48, 60, 80, 120])
def test_damaged_items_of_every_size_are_found(size):
    # Items and their damaged copies are made up for the test: a fifth of the letters inserted, removed or replaced.
    rng = random.Random(size)
    items = [prose(9000 + 300 * size + k, 40)[:size].strip().ljust(size, "w") for k in range(300)]
    texts = []
    for item in items:
        copy = list(item)
        for _ in range(size // 5):
            at, kind = rng.randrange(len(copy)), rng.randrange(3)
            copy[at : at + (kind > 0)] = "" if kind == 1 else rng.choice("qzx#")
        texts.append(f"{prose(size, 20)} {''.join(copy)} {prose(size + 1, 20)}".encode())
    found = {(text, item) for text, item, _ in decontaminate.search(decontaminate.prepared(list(enumerate(items))), texts)}
    assert sum((k, k) in found for k in range(300)) >= 270


def test_short_items_are_found_exactly_and_cost_no_document(spark):
    items = table(spark, [(1, "Kana 42"), (2, "沸腾"), (3, ""), (4, "kana 42")], "item_id long, text string")
    rows = [(1, "so KANA\n42, he said"), (2, "kana 421 and ikana 42"), (3, "加热到多少度会沸腾呢"), (4, None), (5, "kana 4 2"), (6, "kana 42")]
    docs = table(spark, rows)
    found = decontaminate.find_passages(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 1, 0), (1, 4, 0), (3, 2, 0), (6, 1, 0), (6, 4, 0)]
    assert decontaminate.without_passages(docs, items).count() == len(rows)


def test_passages_are_found_inside_sentences_without_spaces(spark):
    item = "水在标准大气压下加热到多少度会沸腾"
    rows = [(1, f"老师昨天在课堂上问我们{item}然后大家一起回答"), (2, "老师昨天在课堂上问我们今年春天去哪里旅行然后大家一起回答")]
    found = decontaminate.find_passages(table(spark, rows), table(spark, [(7, item)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in found.collect()] == [(1, 7, 0)]


def test_surrogates_keep_kind_distinctness_and_identity(spark):
    # All persons, numbers and keys are made up for the test.
    text = "Dr. Maria Keller (maria.k7@mail.example.com, +1 (212) 555-0147) and Paul. Card 4111 1111 1111 1111, 10.1.2.3. Keller."
    run = surrogates.Surrogates(b"key")
    new, kinds, _ = run(text)
    assert kinds == ["given name", "surname", "email", "phone", "card", "ip", "surname"]
    assert new.count(new.split()[2]) == 2 and new.split()[2] == new.split()[-1].rstrip(".")
    assert "+1 (" in new and "@" in new and "example.com" in new and " 10." in new and "Paul" in new
    assert not any(x in new for x in ("Keller", "maria.k7", "555-0147", "4111 1111 1111 1111", "10.1.2.3"))
    assert surrogates.luhn(new.split("Card ")[1].split(",")[0])
    phones = {run(f"call 212-555-{i:04d}")[0] for i in range(2000)}
    assert len(phones) == 2000
    docs = table(spark, [(1, text, "a"), (2, None, "b"), (3, "", "c"), (4, "clean text", "d")], "doc_id long, text string, pii string")
    assert surrogates.colliding(docs, b"key").isEmpty()
    got = {r["doc_id"]: r for r in surrogates.with_surrogates(docs, b"key").collect()}
    assert got[1]["text"] == new and got[1]["pii"] == "a" and [got[i]["text"] for i in (2, 3, 4)] == [None, "", "clean text"]


@pytest.mark.parametrize(
    "phone",
    ["+33 6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "020 7946 0958", "01632 960123", "(030) 1234567", "030/1234567", "612 345 678", "91 123 45 67"],
)
def test_phone_forms_are_found_whole(phone):
    # All numbers are made up for the test.
    text = f"Tel. {phone}, 01.02.2003"
    assert surrogates.Surrogates(b"key").find(text) == [(5, 5 + len(phone), "phone")]


def test_no_found_entity_keeps_its_value_in_any_script():
    # All persons, addresses and passwords are made up for the test.
    for text, kept in (
        ("王伟@example.com", "example.com"), ("王伟@公司.cn", "cn"), ("password: !!!!!!!!", "password: "), ("token=🙂🙂🙂🙂🙂🙂", "token="),
        ("علي١٢@example.org", "example.org"), ("password: ٣٤٥٦٧٨", "password: "),
    ):
        new, kinds, values = surrogates.Surrogates(b"key")(text)
        old = text.removeprefix(kept).removesuffix("." + kept if kept == "cn" else kept).rstrip("@")
        assert len(kinds) == 1 and kept in new and old not in new, (text, new)


def test_phone_numbers_keep_their_country_and_agree_in_both_forms():
    # All numbers are made up for the test.
    run = surrogates.Surrogates(b"key")
    digits = lambda t: "".join(c for c in run(t)[0] if c.isdecimal())
    for abroad, at_home, code in (
        ("+33 6 12 34 56 78", "06 12 34 56 78", "33"), ("+44 20 7946 0958", "020 7946 0958", "44"), ("+49 30 1234567", "030/1234567", "49"),
        ("+34 612 345 678", "612 345 678", "34"), ("+1 212 555 0147", "212-555-0147", "1"), ("+351 912 345 678", None, "351"),
    ):
        new = digits(abroad)
        assert new.startswith(code) and new != "".join(c for c in abroad if c.isdecimal())
        assert at_home is None or new.removeprefix(code) == digits(at_home).removeprefix("0")


def test_entities_that_always_collide_are_reported(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "colliding", lambda docs, key: spark.createDataFrame([("email", 2)], "kind string, entities int"))
    with pytest.warns(UserWarning, match="email"):
        surrogates.distinct_key(None, b"key")


def test_names_are_found_after_any_capitalised_word():
    # All persons are made up for the test.
    run = surrogates.Surrogates(b"key")
    for text in ("Contact John Smith", "Der Vertrag Wolfgang Kestler", "Contact Herr Dr. Kestler"):
        spots = run.find(text)
        assert spots and spots[-1][1:] == (len(text), "surname")
        assert not any(text[s:e] in ("Contact", "Vertrag", "Dr") for s, e, _ in spots)


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_moves_every_number(size):
    moved = [surrogates.Permutation(b"k")(i, size, b"t") for i in range(size)]
    assert sorted(moved) == list(range(size)) and all(a != b for a, b in enumerate(moved))


def test_pieces_equal_the_library_and_decode_exactly(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, library = piece_transducer.load(path), SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    texts = ["".join(rng.choices("aabeehst  \n\té漢😀ñ.,'\"01A", k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["internationalization of streets: Straße 東京 " * 50, "", " ", "a ▁ b"]
    rows = table(spark, [*enumerate(texts), (-1, None)])
    encoded = piece_transducer.encode(rows, vocabulary)
    for r in encoded.collect():
        assert (r["text"] is None) == (r["piece_ids"] is None)
        assert r["text"] is None or "▁" in r["text"] or r["piece_ids"] == library.encode(r["text"])
    decoded = piece_transducer.decode(encoded.withColumnRenamed("text", "own"), vocabulary)
    assert decoded.where(~F.col("text").eqNullSafe(F.col("own"))).isEmpty()


def test_unigram_model_takes_the_lightest_path():
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4, "bb": 5}
    vocabulary = piece_transducer.Vocabulary(pieces, [-2.0, -3.0, -3.0, -3.5, -2.5, -9.0], list(range(10, 266)), merges=False)
    run = piece_transducer.Transducer(vocabulary)
    assert run.encode("ab").tolist() == [4, 2] or run.encode("ab").tolist() == [0, 3]
    assert run.encode("abb").tolist() in ([4, 2, 2], [0, 3, 2]) and run.encode("é").tolist() == [0, 10 + 0xC3, 10 + 0xA9]


def test_best_fit_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        length = rng.randint(1, 40)
        sizes = [rng.randint(1, length) for _ in range(rng.randint(0, 60))]
        bins = []
        for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
            fit = [b for b in bins if length - sum(sizes[i] for i in b) >= sizes[k]]
            min(fit, key=lambda b: length - sum(sizes[i] for i in b)).append(k) if fit else bins.append([k])
        packed = packing.best_fit(sizes, length)
        assert len(packed) == len(bins) and sorted(k for b in packed for k in b) == list(range(len(sizes)))
        assert all(sum(sizes[k] for k in b) <= length for b in packed)


def test_packed_documents_come_back_whole(spark):
    encoder = lambda: lambda text: list(text.encode())
    texts = {1: "abc", 2: "", 3: "x" * 100, 4: "y" * 15, 5: None}
    rows = packing.pack(table(spark, list(texts.items())).coalesce(1), encoder, 256, length=16).collect()
    parts = {}
    for r in rows:
        ids, positions = np.frombuffer(r["input_ids"], "<u2"), np.frombuffer(r["position_ids"], "<i4")
        assert len(ids) == 16 and r["cu_seqlens"][-1] == r["n_ids"]
        for doc, offset, s, e in zip(r["doc_ids"], r["doc_offsets"], r["cu_seqlens"], r["cu_seqlens"][1:], strict=False):
            parts[doc, offset] = ids[s:e].tolist()
            assert positions[s:e].tolist() == list(range(e - s))
    for doc, text in texts.items():
        joined = [i for key in sorted(parts) if key[0] == doc for i in parts[key]]
        assert joined == ([] if text is None else [*text.encode(), 256])
