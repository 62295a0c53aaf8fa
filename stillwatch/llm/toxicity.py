"""Toxicity of texts: a lexicon matched through misspellings, weighed by its surroundings.

The lexicon is learned from labelled texts: words that stand in toxic texts far more often than in
others, counted by distinct neighbours so that copies of one text count once. It is kept as a trie
and matched with Levenshtein automata of one edit (terms of five to eight letters) or two (longer
terms). The product of trie and automata is made deterministic while words are read, so a word
costs about one table look-up for each of its letters.

A match between quotation marks, or shortly after a word of reporting, counts as quoted. A term's
exact, misspelled and quoted matches are each as strong as they prove on the labelled texts; a text
scores by its strongest match.

The lexicon is fitted on a bounded sample of about ``SAMPLE`` labelled texts per label, chosen by
a hash of the id and read whole; it keeps the ``TERMS`` strongest words.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.rows import with_columns
from stillwatch.llm.storage import stored
from stillwatch.llm.words import Cache, find_words, mix, word_hash

SAMPLE = 20_000
TERMS = 2_000
#: At least this share of a term's contexts is in toxic texts, and the number of terms that chance
#: alone would let through is at most ``CHANCE``.
LEAST_SHARE, CHANCE = 0.8, 0.01
#: Words before a match in which a word of reporting makes it quoted.
WINDOW = 6
#: The longest quotation, in words and marks.
QUOTATION = 60

#: Words that introduce what somebody else said.
REPORTING = frozenset("said says say wrote writes called calls quote quoted according dit écrit sagte sagt schrieb dijo dice escribió".split())
TOKENS = re.compile(r"\w+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
#: Kinds of match with the share of toxic texts expected of each, which counts as so many texts.
EXPECTED = {"misspelled, quoted": 0.2, "exact, quoted": 0.3, "misspelled": 0.6, "exact": 0.9}
EXPECTED_TEXTS = 10

_hashes = Cache(word_hash)


def edits_allowed(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Automaton:
    """Finds the term of a lexicon that is nearest to a word, within each term's allowance of edits."""

    STATES = 50_000

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [0]  # by trie node: the most edits that a term below it allows
        self.ends = [""]  # by trie node: the term that ends here
        for term in terms:
            node, most = 0, edits_allowed(term)
            self.allowed[0] = max(self.allowed[0], most)
            for c in term:
                node = self.children[node].setdefault(c, len(self.children))
                if node == len(self.ends):
                    self.children.append({})
                    self.allowed.append(0)
                    self.ends.append("")
                self.allowed[node] = max(self.allowed[node], most)
            self.ends[node] = term
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[dict[int, int]] = []
        self.next: list[dict[str, int]] = []
        self.accepts: list[tuple[int, str] | None] = []
        self.start = self._state({0: 0})

    def _state(self, edits: dict[int, int]) -> int:
        """Number of the state in which each trie node is reached with so many edits at least."""
        todo = list(edits.items())
        while todo:  # a letter of the term left out of the word
            node, e = todo.pop()
            for child in self.children[node].values():
                if e + 1 <= self.allowed[child] and e + 1 < edits.get(child, 9):
                    edits[child] = e + 1
                    todo.append((child, e + 1))
        key = frozenset(edits.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(edits)
            self.next.append({})
            ends = ((e, self.ends[n]) for n, e in edits.items() if self.ends[n] and e <= edits_allowed(self.ends[n]))
            self.accepts.append(min(ends, default=None))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, e in self.states[state].items():
            if e + 1 <= self.allowed[node] and e + 1 < after.get(node, 9):  # a letter too many
                after[node] = e + 1
            for c, child in self.children[node].items():
                cost = e + (c != letter)
                if cost <= self.allowed[child] and cost < after.get(child, 9):
                    after[child] = cost
        self.next[state][letter] = number = self._state(after) if after else -1
        return number

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Edits and term with the fewest edits from ``word``; None beyond what the terms allow."""
        if len(self.states) > self.STATES:
            self._clear()
        state = self.start
        for letter in word:
            after = self.next[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state < 0:
                return None
        return self.accepts[state]


@dataclass
class Model:
    terms: list[str]
    #: Probability that a text is toxic: by match, and under the empty string without any.
    chance: dict[str, float] = field(default_factory=dict)


class Matcher:
    """Finds the terms of a lexicon in a text, each as ``"term: kind of match"``."""

    def __init__(self, terms: list[str]):
        self.nearest = Cache(Automaton(terms).nearest)

    def __call__(self, text: str | None) -> list[str]:
        text = (text or "").lower()
        hits = {w: near for w in set(find_words(text)) if (near := self.nearest[w])}
        if not hits:
            return []
        tokens = TOKENS.findall(text)
        marks = iter([k for k, token in enumerate(tokens) if token in QUOTES])
        found, closed, reported = set(), -1, -WINDOW - 1
        opened = next(marks, None)
        for at, token in enumerate(tokens):
            if at == opened:
                # A mark opens a quotation if the next one is near enough to close it; an inch mark stands alone.
                following = next(marks, None)
                if following is not None and following - at <= QUOTATION:
                    closed, following = following, next(marks, None)
                opened = following
            elif token in hits:
                edits, term = hits[token]
                quoted = ", quoted" if at < closed or at - reported <= WINDOW else ""
                found.add(f"{term}: {'misspelled' if edits else 'exact'}{quoted}")
            elif token in REPORTING:
                reported = at
        return sorted(found)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``tox_matches`` and ``tox_score`` for every whole ``text``.

    ``tox_matches`` lists the terms found with their kinds of match; ``tox_score`` is the
    probability that the text is toxic. Null and empty texts have no match.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    matchers = {}

    def made(batch: pa.RecordBatch) -> list[pa.Array]:
        matcher = matchers.get(0) or matchers.setdefault(0, Matcher(shared.value.terms))
        chance = shared.value.chance
        found = [matcher(t) for t in batch.column("text").to_pylist()]
        scores = [max((chance.get(m) or EXPECTED[m.split(": ")[1]] for m in f), default=chance.get("", 0.0)) for f in found]
        return [pa.array(found, pa.list_(pa.string())), pa.array(scores, pa.float64())]

    return with_columns(docs, made, "tox_matches array<string>, tox_score double")


def _contexts(batches):
    """Each word of a text with a hash of its two neighbours."""
    for batch in batches:
        toxic, words, around = [], [], []
        for bad, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist(), strict=True):
            own = find_words(text.lower())
            ids = np.fromiter(map(_hashes.__getitem__, own), np.uint64, len(own))
            both = mix(np.concatenate([[0], ids[:-1]]).astype(np.uint64) * np.uint64(3) + np.concatenate([ids[1:], [0]]).astype(np.uint64))
            words += own
            around.append(both.view(np.int64))
            toxic.append(np.full(len(own), bad, np.int32))
        columns = [pa.array(np.concatenate(toxic or [[]]), pa.int32()), pa.array(words, pa.string()), pa.array(np.concatenate(around or [[]]), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["toxic", "word", "around"])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit lexicon and chances on the texts of ``docs`` (``doc_id``, ``text``) that have a label.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); of several labels of one id, 1 counts. Rows with
    nulls are left out. The labels are sampled first, so that the texts need no shuffle to meet them.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE / sizes.get(1, 1)).otherwise(SAMPLE / sizes.get(0, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # About twice SAMPLE rows of two numbers, whatever the number of labels.
    sample = stored(docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id"), "toxicity")
    seen = stored(
        sample.select("toxic", "text").mapInArrow(_contexts, "toxic int, word string, around long").distinct()
        .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")),
        "toxicity",
    )
    total = seen.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("words")).first()
    base = (total["bad"] or 0) / max(total["n"] or 0, 1)
    if 0 < base < 1:
        p = F.col("bad") / F.col("n")
        surprise = F.col("bad") * F.log(p / base) + F.when(p < 1, (F.col("n") - F.col("bad")) * F.log((1 - p) / (1 - base))).otherwise(0.0)
        strong = seen.where(F.col("bad") >= LEAST_SHARE * F.col("n")).withColumn("surprise", surprise)
        strong = strong.where(F.col("surprise") >= math.log(total["words"] / CHANCE)).orderBy(F.desc("surprise"), "word")
        terms = sorted(r["word"] for r in strong.limit(TERMS).collect())
    else:
        terms = []

    # Matches beside an exact one say nothing of themselves: count those of texts without one.
    matched = score(sample, Model(terms)).select("toxic", F.col("tox_matches").alias("found"))
    exact = F.filter("found", lambda m: m.endswith(": exact"))
    matches = F.when(F.size(exact) > 0, exact).when(F.size("found") > 0, F.col("found")).otherwise(F.array(F.lit("")))
    counted = matched.select("toxic", F.explode(matches).alias("match")).groupBy("match")
    chance = {}
    for r in counted.agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).collect():
        expected = EXPECTED[r["match"].split(": ")[1]] if r["match"] else 0.01
        chance[r["match"]] = (r["bad"] + EXPECTED_TEXTS * expected) / (r["n"] + EXPECTED_TEXTS)
    return Model(terms, chance)
