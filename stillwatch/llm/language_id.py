"""Language identification, words first: known words by frequency, others by their characters.

A word that the model knows scores its log frequency in each language. A word it does not know is
read in runs of characters: at every position the longest known run of four to one characters
(word ends marked) scores instead. The scores of all words of a text are summed and turned into
probabilities, all languages being equally likely beforehand.

The classifier is fitted on a bounded sample: about ``SAMPLE`` texts of each language, chosen by a
hash of the id, each read whole; it keeps the most frequent words, ``KNOWN`` for each language, and as many
runs.

Probabilities only compare the learned languages with each other. Whether a text is in one of them at all shows
in the share of its words that the model knows from the language it is closest to.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.rows import with_columns
from stillwatch.llm.storage import stored
from stillwatch.llm.words import Cache

SAMPLE = 1_000
KNOWN = 12_500
RUN = 4
UNKNOWN = "und"
#: With a smaller share of words known from its language, a text is in none of the learned languages.
LEAST_KNOWN = 0.35
#: Few words prove little: every text counts as if it had this many more words, most of them known.
MORE_WORDS, MORE_KNOWN = 3, 2.4

letters = re.compile(r"[^\W\d_]+").findall


@dataclass
class Model:
    """Log frequencies per language of words and, by length, of runs of characters; ``seen`` tells which words a language has."""

    languages: list[str]
    words: dict[str, int]
    runs: dict[str, int]
    logs: np.ndarray
    seen: np.ndarray

    def longest_run(self, letters: str) -> int:
        """Row of the longest known run that ``letters`` start with; -1 if there is none."""
        for size in range(len(letters), 0, -1):
            row = self.runs.get(letters[:size])
            if row is not None and letters[:size] != "^":  # the mark alone says nothing
                return row
        return -1


class Scorer:
    """Scores texts with a model; vectors of words already met are kept up to a fixed number."""

    LIMIT = 200_000

    def __init__(self, model: Model):
        self.model = model
        self.longest = Cache(model.longest_run)
        self.logs = np.concatenate([model.logs, np.zeros((1, len(model.languages)))])  # row -1 adds nothing
        self._clear()

    def _clear(self) -> None:
        self.rows = Cache(self._row, sys.maxsize)  # emptied between texts only, with its vectors
        # For each language the score of a word, then whether it is known from that language.
        self.vectors = np.zeros((1024, 2 * len(self.model.languages)))

    def _row(self, word: str) -> int:
        row = len(self.rows)
        if row == len(self.vectors):
            self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)])
        known = self.model.words.get(word)
        own = self.vectors[row]
        n = len(self.model.languages)
        own[:n] = self._unseen(word) if known is None else self.logs[known]
        own[n:] = 0 if known is None else self.model.seen[known]
        return row

    def _unseen(self, word: str) -> np.ndarray:
        """Score of an unknown word: the mean over positions of the longest known run there."""
        marked, longest = f"^{word}$", self.longest
        rows = [longest[marked[at : at + RUN]] for at in range(len(marked) - 1)]
        return self.logs.take(rows, 0).sum(0) / len(marked)

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        """Language, its probability, and the share of words known from it."""
        found = letters((text or "").lower())
        if not found or not self.model.languages:
            return UNKNOWN, 0.0, 0.0
        if len(self.rows) > self.LIMIT:
            self._clear()
        rows = np.fromiter(map(self.rows.__getitem__, found), np.int64, len(found))
        total, known = self.vectors[rows].sum(0).reshape(2, -1)
        odds = np.exp(total - total.max())
        best = int(np.argmax(odds))
        return self.model.languages[best], float(odds[best] / odds.sum()), float((known[best] + MORE_KNOWN) / (len(found) + MORE_WORDS))


def _counted(batches):
    """Words of each language with their counts, summed within a task before the shuffle."""
    counts: Counter = Counter()

    def flush():
        keys = list(counts)
        out = pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), pa.array(counts.values(), pa.int64())],
            names=["lang", "word", "n"],
        )
        counts.clear()
        return out

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            counts.update((lang, w) for w in letters(text.lower()))
            if len(counts) > 200_000:
                yield flush()
    yield flush()


def _most_frequent(counts: DataFrame, key: str, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The most frequent values of ``key``, ``KNOWN`` for each language, with their counts by language."""
    own = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{k}") for k, lang in enumerate(languages)]
    table = counts.groupBy(key).agg(F.sum("n").alias("all"), *own).orderBy(F.desc("all"), key).limit(KNOWN * max(len(languages), 1)).toArrow()
    return table.column(key).to_pylist(), np.array([c.to_numpy() for c in table.columns[2:]], float).T


def train(labelled: DataFrame) -> Model:
    """Fit the model on ``labelled`` (``doc_id``, ``text``, ``lang``); rows with nulls are left out."""
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, SAMPLE / sizes[lang]).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    counts = stored(
        sample.select("lang", "text").mapInArrow(_counted, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "language-id",
    )
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    pieces = [
        counts.select("lang", "n", F.explode(F.sequence(F.lit(1), F.length(marked) - size + 1)).alias("at"), marked.alias("m"))
        .select("lang", "n", F.substring("m", F.col("at"), F.lit(size)).alias("run"))
        for size in range(1, RUN + 1)
    ]
    runs = reduce(DataFrame.union, [p.where("length(run) > 0") for p in pieces]).groupBy("lang", "run").agg(F.sum("n").alias("n"))
    words, of_words = _most_frequent(counts, "word", languages)
    runs, of_runs = _most_frequent(runs, "run", languages)

    logs = np.zeros((len(words) + len(runs), len(languages)))
    kind = np.array([0] * len(words) + [len(r) for r in runs])
    n = np.concatenate([of_words.reshape(len(words), len(languages)), of_runs.reshape(len(runs), len(languages))])
    for k in np.unique(kind):  # words, and runs of each length, are distributions of their own
        own = n[kind == k]
        logs[kind == k] = np.log((own + 0.1) / (own.sum(0) + 0.1 * (len(own) + 1)))
    rows = {w: k for k, w in enumerate(words)}, {r: k for k, r in enumerate(runs, len(words))}
    return Model(languages, *rows, logs.astype(np.float32), n[: len(words)] > 0)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_known`` for every whole ``text``.

    ``lang_pred`` is a learned language, the first in order of name where several tie, or ``und``
    (score 0) for a text that is null or has no letter. The score is the probability of the
    language; a text in a script that the model has never seen scores the same for all. ``lang_known`` is
    the share of the text's words that the model knows from this language, drawn towards that of clean texts
    when there are few.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers = {}

    def made(batch: pa.RecordBatch) -> list[pa.Array]:
        scorer = scorers.get(0) or scorers.setdefault(0, Scorer(shared.value))
        found = [scorer(t) for t in batch.column("text").to_pylist()]
        types = (pa.string(), pa.float64(), pa.float64())
        return [pa.array([f[k] for f in found], t) for k, t in enumerate(types)]

    return with_columns(docs, made, "lang_pred string, lang_score double, lang_known double")


def in_learned_language(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages, with their own columns."""
    names = [F.col(f"own.`{c}`").alias(c) for c in docs.columns]
    found = identify(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"), "text"), model)
    return found.where(F.col("lang_known") >= LEAST_KNOWN).select(*names)
