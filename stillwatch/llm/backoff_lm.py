"""A Katz backoff language model, trained and applied as Spark jobs.

Tokens are words between white space (A-Z in lower case) and one end after every text. The words
that are frequent enough to be among the ``VOCABULARY`` first have ids of their own; all others
share the id of rare words. The probability of a token is that of its id after the word before it,
times, for a rare word, its share among the rare words. It is found recursively:

* what followed the same word in training has its count, discounted by Good and Turing's estimate,
  over the count of that word; every word of the corpus has such counts, rare or not;
* anything else falls back, after a rare word, to what follows rare words taken together, and from
  there, or after any other word, to the frequency of the id alone. Each step down is weighted so
  that the probabilities after every word sum to exactly one;
* a rare word's share after a word comes from the discounted count of just these two words. Rare
  words that never followed it fall back to their shares among all rare words, where all words
  never seen share one more place.

So every two neighbours of the corpus have a count of their own, whatever their frequency.

Counts cover all training texts. They are kept in tables partitioned by a hash: of the pair for two
frequent words, so that no word's pairs meet in one task, and of the rare word for the others; two
rare words lie with the first. Texts are scored where their counts are: a task that reads texts scores
the most frequent pairs itself and sends the rest to their partitions, four bytes a pair, ten a rare
word and eight more before another one; partial sums come back by text. Nothing that grows with the
corpus is broadcast or held in one task.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.storage import stored, wide_rows

RARE, END, START = 0, 1, 2**16 - 1
#: Most words with an id of their own, and most pairs that every task scores by itself.
VOCABULARY, FREQUENT_PAIRS = 2**16 - 3, 2**19
#: Counts up to this are discounted.
DISCOUNTED = 5
#: Added to counts where nothing may have probability zero.
ADDED = 0.1
#: Training tokens for each partition of the count tables; texts' tokens handled at once.
PARTITION_TOKENS, SLICE_TOKENS = 2_000_000, 500_000
#: Texts turned into Python strings at once, texts sent to a task at once, and keys in one stored value.
TEXTS, SENT_TEXTS, BLOCK_KEYS = 256, 1024, 2**18
#: Different words counted in a task before they are passed on.
COUNTED_WORDS = 100_000

BLOCK = "bucket int, kind string, slice long, keys binary, docs binary, sizes binary, next binary, partners binary"
_NAMES = ["bucket", "kind", "slice", "keys", "docs", "sizes", "next", "partners"]
_TYPES = [pa.int32(), pa.string(), pa.int64(), *[pa.binary()] * 5]
#: Low bits of a word's key, left free for the id of a neighbour.
ID_BITS, ID_MASK = np.uint64(16), np.uint64(0xFFFF)


def tokens(text: str | None) -> list[bytes]:
    """Words of a text; splitting and lower case act on ASCII only, as bytes do."""
    return (text or "").encode().lower().split()


def word_keys(words: list[bytes]) -> np.ndarray:
    """48-bit hashes of words, above room for an id."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) >> ID_BITS << ID_BITS


def two_word_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """64-bit hashes of two words, from the keys of both."""
    return (first >> ID_BITS) * np.uint64(0x9E3779B97F4A7C15) + (second >> ID_BITS) * np.uint64(0xC2B2AE3D27D4EB4F)


def weights(total: np.ndarray, kept: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the counts after a word are divided by, and the weight of the step down from it.

    Takes the sums, over all ids seen after the word, of counts, of discounted counts and of the
    ids' probabilities one step down.
    """
    rest = 1 - mass
    full = rest < 1e-12  # every id was seen here: nothing to fall back to
    exact = ~full & (total - kept < 1e-9)  # nothing was discounted: leave room for one more
    total = np.where(full, kept, total + exact)
    return total, np.where(full, 0, np.maximum(1 - kept / total, 0) / np.where(full, 1, rest))


@dataclass
class Model:
    """What every task needs: of fixed size, whatever the corpus."""

    n_tokens: int
    n_types: int
    buckets: int
    ids: dict[bytes, int]
    counts: np.ndarray  # by id
    rare_types: int
    discounts: np.ndarray | None = None  # by count, up to DISCOUNTED
    rare_discounts: np.ndarray | None = None  # the same for what follows single rare words
    word_discounts: np.ndarray | None = None  # the same for single rare words after any word
    totals: np.ndarray | None = None  # by first id: what counts are divided by
    backoff: np.ndarray | None = None  # by first id
    word_totals: np.ndarray | None = None  # the same for the single rare words after an id
    word_backoff: np.ndarray | None = None
    pairs: np.ndarray | None = None  # most frequent pairs, sorted, with their counts
    pair_counts: np.ndarray | None = None
    after_rare: np.ndarray | None = None  # probability of every id after rare words taken together

    @property
    def unigram(self) -> np.ndarray:
        p = self.counts + ADDED
        p[len(self.ids) + 2 :] = 0
        return p / p.sum()

    def bucket(self, pairs: np.ndarray) -> np.ndarray:
        """Partition of a pair, by a hash of both ids."""
        mixed = (pairs ^ pairs >> np.uint32(15)) * np.uint32(2654435761)
        return (mixed ^ mixed >> np.uint32(16)) % np.uint32(self.buckets)

    def word_bucket(self, keys: np.ndarray) -> np.ndarray:
        """Partition of a rare word and of all that follows it."""
        return ((keys >> ID_BITS) % np.uint64(self.buckets)).astype(np.int64)

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return _discounted(counts, self.discounts)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Shares among all rare words, given their counts."""
        return (counts + ADDED) / (self.counts[RARE] + ADDED * (self.rare_types + 1))

    def log_pairs(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 probability of the second id of each pair after the first, given its count."""
        first, second = pairs >> np.uint32(16), pairs & np.uint32(0xFFFF)
        with np.errstate(divide="ignore"):
            seen = self.discounted(counts) / self.totals[first]
            return np.log10(np.where(counts > 0, seen, self.backoff[first] * self.unigram[second]))


def _discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]


def _rows(batches, *names: str):
    """Values of the named columns, row by row; few texts are Python strings at a time."""
    for batch in batches:
        for lo in range(0, batch.num_rows, TEXTS):
            part = batch.slice(lo, TEXTS)
            yield from zip(*(part.column(n).to_pylist() for n in names), strict=True)


def _block(rows: list[tuple]) -> pa.RecordBatch:
    rows = [(*row, *[None] * (len(_TYPES) - len(row))) for row in rows]
    columns = list(zip(*rows, strict=True)) or [[]] * len(_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], names=_NAMES)


def _blocks(table: pa.Table | pa.RecordBatch) -> list[dict]:
    """Rows with their binary values as views: these large values are not copied."""
    columns = (table.column(n) for n in _NAMES)
    values = ([v.as_buffer() for v in c] if c.type == pa.binary() else c.to_pylist() for c in columns)
    return [dict(zip(_NAMES, row, strict=True)) for row in zip(*values, strict=True)]


def _give_back() -> None:
    """Return to the system what earlier groups and batches of a task no longer need; Arrow would keep it."""
    pa.default_memory_pool().release_unused()


def _by_bucket(blocks: DataFrame, model: Model):
    """Blocks of a bucket as two groups: pairs of ids, and all that rare words need.

    Few groups share a partition, so none becomes a file that takes much memory to read.
    """
    blocks = blocks.withColumn("ids", F.col("kind") == "pairs")
    return blocks.repartition(4 * model.buckets, "bucket", "ids").groupBy("bucket", "ids")


def _split(buckets: np.ndarray, *columns: np.ndarray):
    """Each bucket with its part of the columns, in their order."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    bounds = [*np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets)]
    columns = [c[order] for c in columns]
    for s, e in zip(bounds[:-1], bounds[1:], strict=True):
        yield int(buckets[s]), [c[s:e] for c in columns]


def _counted_words(batches):
    """Words with their counts, summed within a task before the shuffle."""
    counts: Counter = Counter()
    for (text,) in _rows(batches, "text"):
        counts.update(tokens(text))
        if len(counts) > COUNTED_WORDS:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def _read_ids(text: str | None, ids: dict[bytes, int]) -> tuple[np.ndarray, list[bytes]]:
    """Ids of a text between its start and end, and its rare words."""
    words = tokens(text)
    out = np.empty(len(words) + 2, np.uint32)
    out[0], out[-1] = START, END
    out[1:-1] = np.fromiter((ids.get(w, RARE) for w in words), np.uint32, len(words))
    return out, [words[k] for k in np.flatnonzero(out[1:-1] == RARE)]


def _pairs(ids: np.ndarray) -> np.ndarray:
    """Pairs of neighbours in texts written one after another."""
    pairs = ids[:-1] << np.uint32(16) | ids[1:]
    return pairs[ids[1:] != START]


def _around_rare(ids: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids before and after every rare word, and the key of the word after it where that is rare, else 0.

    ``words`` are the keys of the rare words of ``ids``, in their order.
    """
    at = np.flatnonzero(ids == RARE)
    after = ids[at + 1].astype(np.uint64)
    return ids[at - 1].astype(np.uint64), after, np.where(after == RARE, np.roll(words, -1), 0)


def _counted_pairs(shared):
    """Counts of neighbours: ids (``pairs``), and single rare words with the id ``after`` or ``before`` them or with ``both`` rare."""

    def work(batches):
        model, held, rare, size = shared.value, [], [], 0

        def flush():
            ids, words, rows = np.concatenate(held), np.concatenate(rare), []
            before, after, partners = _around_rare(ids, words)
            own = {"pairs": _pairs(ids), "after": words | after, "before": (words | before)[before != RARE]}
            for kind, keys in own.items():
                keys, counts = np.unique(keys, return_counts=True)
                buckets = model.bucket(keys) if kind == "pairs" else model.word_bucket(keys)
                parts = _split(buckets, keys, counts.astype(np.uint64))
                rows += [(b, kind, 0, k.tobytes(), None, n.tobytes()) for b, (k, n) in parts]
            first, second = words[after == RARE], partners[after == RARE]
            _, at, counts = np.unique(two_word_keys(first, second), return_index=True, return_counts=True)
            # They meet the count of the second word first, and go on to the partition of the first with it.
            parts = _split(model.word_bucket(second[at]), first[at], counts.astype(np.uint64), second[at])
            rows += [(b, "both", 0, k.tobytes(), None, n.tobytes(), None, p.tobytes()) for b, (k, n, p) in parts]
            return _block(rows)

        for (text,) in _rows(batches, "text"):
            ids, words = _read_ids(text, model.ids)
            held.append(ids)
            rare.append(word_keys(words))
            size += len(ids)
            if size >= SLICE_TOKENS:
                yield flush()
                held, rare, size = [], [], 0
                _give_back()
        if held:
            yield flush()

    return work


#: Kinds of blocks with the type of their keys.
KEYS = {"pairs": np.uint32, "after": np.uint64, "before": np.uint64, "words": np.uint64}


def _counts(rows: list[dict], kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All keys of one kind in order, each once, with their counts."""
    own = [r for r in rows if r["kind"] == kind and r["docs"] is None]
    keys = np.frombuffer(b"".join(r["keys"] for r in own), KEYS[kind])
    sizes = np.frombuffer(b"".join(r["sizes"] for r in own), np.uint64)
    order = np.argsort(keys, kind="stable")
    keys, sizes = keys[order], sizes[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[starts], np.add.reduceat(sizes, starts) if len(starts) else sizes


def _merged(shared):
    """One block for each kind of a bucket's counts; those of rare second words come with the count of that word."""

    def work(table: pa.Table) -> pa.Table:
        _give_back()
        rows, out = _blocks(table), []
        counts = {kind: _counts(rows, kind) for kind in KEYS}
        for kind, (keys, sizes) in counts.items():
            for lo in range(0, len(keys), BLOCK_KEYS):
                k, n = keys[lo : lo + BLOCK_KEYS], sizes[lo : lo + BLOCK_KEYS]
                single = _lookup(*counts["words"], k & ~ID_MASK).tobytes() if kind == "before" else None
                out.append((rows[0]["bucket"], kind, 0, k.tobytes(), None, n.tobytes(), single))
        both = [r for r in rows if r["kind"] == "both"]
        first, second, sizes = (np.frombuffer(b"".join(r[c] for r in both), np.uint64) for c in ("keys", "partners", "sizes"))
        _, at, place = np.unique(two_word_keys(first, second), return_index=True, return_inverse=True)
        sizes = np.bincount(place, sizes, len(at)).astype(np.uint64)
        first, second = first[at], second[at]
        for b, (k, n, c, p) in _split(shared.value.word_bucket(first), first, sizes, _lookup(*counts["words"], second), second):
            out.append((b, "both", 0, k.tobytes(), None, n.tobytes(), c.tobytes(), p.tobytes()))
        return pa.Table.from_batches([_block(out)])

    return work


def _word_blocks(shared):
    """Counts of rare words in blocks by bucket."""

    def flush(held):
        keys, counts = (np.concatenate(own) for own in zip(*held, strict=True))
        parts = _split(shared.value.word_bucket(keys), keys, counts)
        return _block([(b, "words", 0, k.tobytes(), None, n.tobytes()) for b, (k, n) in parts])

    def work(batches):
        held, size = [], 0
        for batch in batches:
            counts = batch.column("n").to_numpy(zero_copy_only=False).astype(np.uint64)
            held.append((word_keys(batch.column("word").to_pylist()), counts))
            size += len(counts)
            if size >= SLICE_TOKENS:
                yield flush(held)
                held, size = [], 0
        if held:
            yield flush(held)

    return work


def _arrays(batch: pa.RecordBatch):
    """Keys and counts of the blocks of pairs."""
    for r in _blocks(batch):
        if r["kind"] == "pairs":
            yield np.frombuffer(r["keys"], np.uint32), np.frombuffer(r["sizes"], np.uint64)


def _below(histogram: dict[int, int], most: int) -> int:
    """The least power step from which on at most ``most`` counts lie."""
    for step in sorted(histogram, reverse=True):
        most -= histogram[step]
        if most < 0:
            return step + 1
    return 0


def _steps(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(counts) * 8).astype(np.int64)


def _discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Good-Turing discount by count, from the number of pairs with each count."""
    n = [float(of_counts.get(r, 0)) for r in range(DISCOUNTED + 2)]
    out = np.ones(DISCOUNTED + 2)
    if all(n[1:]):
        cut = (DISCOUNTED + 1) * n[-1] / n[1]
        if cut < 1:
            out[1:-1] = [((r + 1) * n[r + 1] / n[r] / r - cut) / (1 - cut) for r in range(1, DISCOUNTED + 1)]
    if not all(n[1:]) or (out[1:-1] <= 0).any() or (out[1:-1] >= 1).any():
        # Too few counts for the estimate: take the same part off every count.
        off = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        out[1:-1] = 1 - off / np.arange(1, DISCOUNTED + 1)
    return out


def train(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Train on all of ``texts`` (``text``; null counts as empty).

    Returns the model's fixed part and its tables of counts as partitioned blocks.
    """
    context = texts.sparkSession.sparkContext
    texts = texts.select("text")
    words = texts.mapInArrow(_counted_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    with wide_rows(texts.sparkSession, SENT_TEXTS):
        words = stored(words, "backoff-lm")
    step = F.floor(F.log2("n") * 8)
    rows = words.groupBy(step.alias("step")).agg(F.count("*").alias("types"), F.sum("n").alias("n")).collect()
    ends = texts.count()
    n_tokens, n_types = sum(r["n"] for r in rows) + ends, sum(r["types"] for r in rows) + bool(ends)
    least = _below({r["step"]: r["types"] for r in rows}, VOCABULARY)
    known = sorted(words.where(step >= least).collect(), key=lambda r: (-r["n"], bytes(r["word"])))
    counts = np.zeros(2**16)
    counts[END] = ends
    counts[2 : len(known) + 2] = [r["n"] for r in known]
    counts[RARE] = sum(r["n"] for r in rows if r["step"] < least)
    model = Model(
        n_tokens, n_types, max(8, -(-n_tokens // PARTITION_TOKENS)), {bytes(r["word"]): k + 2 for k, r in enumerate(known)},
        counts, sum(r["types"] for r in rows if r["step"] < least),
    )

    shared = context.broadcast(model)
    pairs = texts.mapInArrow(_counted_pairs(shared), BLOCK).union(words.where(step < least).mapInArrow(_word_blocks(shared), BLOCK))
    with wide_rows(texts.sparkSession, SENT_TEXTS):
        pairs = stored(_by_bucket(pairs, model).applyInArrow(_merged(shared), BLOCK), "backoff-lm")

    def of_counts(batches):
        """How many counts of each kind have each small value, and how many pairs lie on each power step."""
        for batch in batches:
            rows = []
            for r in _blocks(batch):
                kind, n = r["kind"], np.frombuffer(r["sizes"], np.uint64)
                rows += [(kind, k, own) for k, own in enumerate(np.bincount(n[n <= DISCOUNTED + 1].astype(np.int64)).tolist())]
                if kind == "pairs":
                    rows += [("step", *own) for own in zip(*(a.tolist() for a in np.unique(_steps(n), return_counts=True)), strict=True)]
            cols = list(zip(*rows, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, (pa.string(), pa.int64(), pa.int64()), strict=True)], names=["kind", "value", "n"])

    found: dict[str, Counter] = {kind: Counter() for kind in ("pairs", "after", "before", "both", "words", "step")}
    numbers = pairs.mapInArrow(of_counts, "kind string, value long, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    with wide_rows(texts.sparkSession, 4):
        numbers = numbers.collect()
    for r in numbers:
        found[r["kind"]][r["value"]] = r["n"]
    model = replace(
        model, discounts=_discounts(found["pairs"]), rare_discounts=_discounts(found["after"]),
        word_discounts=_discounts(found["before"] + found["both"]),
    )
    frequent = _below(found["step"], FREQUENT_PAIRS)
    shared = context.broadcast(model)

    def sums(batches):
        """For every first id: the count, discounted counts and mass one step down of the ids and of the rare words seen after it."""
        model = shared.value
        for batch in batches:
            for r in _blocks(batch):
                kind = r["kind"]
                if kind not in ("pairs", "before"):
                    continue
                keys, n = np.frombuffer(r["keys"], KEYS[kind]), np.frombuffer(r["sizes"], np.uint64)
                if kind == "pairs":
                    first, parts = keys >> np.uint32(16), (n, model.discounted(n), model.unigram[keys & np.uint32(0xFFFF)])
                else:
                    first, parts = keys & ID_MASK, (n, _discounted(n, model.word_discounts), model.share(np.frombuffer(r["next"])))
                own = [np.bincount(first.astype(np.int64), w, 2**16) for w in parts]
                ids = np.flatnonzero(own[0])
                columns = [pa.array([kind] * len(ids), pa.string()), pa.array(ids), *(pa.array(o[ids]) for o in own)]
                yield pa.RecordBatch.from_arrays(columns, names=["kind", "id", "n", "kept", "mass"])

    after = pairs.mapInArrow(sums, "kind string, id long, n double, kept double, mass double").groupBy("kind", "id")
    totals, backoff = ({kind: np.ones(2**16) for kind in ("pairs", "before")} for _ in range(2))
    with wide_rows(texts.sparkSession, 4):
        after = after.agg(*[F.sum(c).alias(c) for c in ("n", "kept", "mass")]).collect()  # 131,072 rows at most
    for r in after:
        found_weights = weights(*(np.float64(r[c]) for c in ("n", "kept", "mass")))
        totals[r["kind"]][r["id"]], backoff[r["kind"]][r["id"]] = found_weights

    def top(batches):
        for batch in batches:
            chosen = [(k, n, (_steps(n) >= frequent) | (k >> np.uint32(16) == RARE)) for k, n in _arrays(batch)]
            yield _block([(0, "pairs", 0, k[s].tobytes(), None, n[s].tobytes()) for k, n, s in chosen if s.any()])

    with wide_rows(texts.sparkSession, 4):
        best = pairs.where("kind = 'pairs'").mapInArrow(top, BLOCK).collect()  # FREQUENT_PAIRS pairs and those of one first id at most
    keys, sizes = _counts([r.asDict() for r in best], "pairs")
    model = replace(
        model, totals=totals["pairs"], backoff=backoff["pairs"], word_totals=totals["before"], word_backoff=backoff["before"],
        pairs=keys, pair_counts=sizes,
    )
    every = np.arange(2**16, dtype=np.uint32) | np.uint32(RARE << 16)
    return replace(model, after_rare=10 ** model.log_pairs(every, _lookup(keys, sizes, every))), pairs


def _lookup(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Counts of the wanted keys; 0 where a key is missing. ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0).astype(np.float64)


def _runs(docs: np.ndarray) -> tuple[bytes, bytes]:
    """Documents in ascending order as each one's distance from the one before and how often it stands."""
    found, sizes = np.unique(docs, return_counts=True)
    return np.diff(found, prepend=0).astype(np.uint32).tobytes(), sizes.astype(np.uint32).tobytes()


def _read(shared):
    """Texts as slices: what is known at once of each document, and blocks of what is left."""

    def work(batches):
        model = shared.value
        base = np.log10((model.counts + ADDED) / (model.n_tokens + ADDED * (model.n_types + 1)))
        best = model.log_pairs(model.pairs, model.pair_counts.astype(float))
        number = TaskContext.get().partitionId() << 32
        docs: list[int | None] = []
        ids: list[np.ndarray] = []
        rare: list[np.ndarray] = []
        size = 0

        def flush():
            sizes = np.array([len(i) - 1 for i in ids])
            doc, pairs = np.repeat(np.arange(len(ids)), sizes), _pairs(np.concatenate(ids))
            second, after = pairs & np.uint32(0xFFFF), pairs >> np.uint32(16) == RARE
            at = np.minimum(np.searchsorted(model.pairs, pairs), max(len(model.pairs) - 1, 0))
            here = ~after & (model.pairs[at] == pairs) if len(model.pairs) else np.zeros(len(pairs), bool)
            facts = np.zeros((4, len(ids)))
            facts[0] = sizes
            facts[1] = np.bincount(doc, second != RARE, len(ids))
            facts[2] = np.bincount(doc, np.where(second != RARE, base[second], 0), len(ids))
            facts[3] = np.bincount(doc[here], best[at[here]], len(ids))
            named = np.array([d is not None for d in docs], np.uint8).tobytes()
            own = np.array([d or 0 for d in docs], np.int64).tobytes()
            rows = [(number % model.buckets, "docs", number, facts.tobytes(), own, named)]
            sent = ~here & ~after
            for b, (k, d) in _split(model.bucket(pairs[sent]), pairs[sent], doc[sent]):
                rows.append((b, "pairs", number, k.tobytes(), *_runs(d)))
            doc, keys = np.repeat(np.arange(len(ids)), [len(r) for r in rare]), np.concatenate(rare)
            before, following, partners = _around_rare(np.concatenate(ids), keys)
            for b, (k, d, n, p) in _split(model.word_bucket(keys), keys | before, doc, following.astype(np.uint16), partners):
                rows.append((b, "words", number, k.tobytes(), *_runs(d), n.tobytes(), p[n == RARE].tobytes()))
            return _block(rows)

        for doc, text in _rows(batches, "doc_id", "text"):
            own, words = _read_ids(text, model.ids)
            docs.append(doc)
            ids.append(own)
            rare.append(word_keys(words))
            size += len(own)
            if size >= SLICE_TOKENS:
                yield flush()
                number += 1
                docs, ids, rare, size = [], [], [], 0
                _give_back()
        if ids:
            yield flush()

    return work


@dataclass
class Followers:
    """What was counted after single rare words: sorted keys with their counts, and the ``weights`` of every word."""

    keys: np.ndarray
    counts: np.ndarray
    words: np.ndarray
    totals: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, words: np.ndarray, kept: np.ndarray, below: np.ndarray) -> Followers:
        order = np.argsort(words, kind="stable")
        words = words[order]
        starts = np.flatnonzero(np.diff(words, prepend=~words[:1]))
        if not len(starts):
            return cls(keys, counts, words, np.empty(0), np.empty(0))
        sums = (np.add.reduceat(p[order], starts).astype(float) for p in (counts, kept, below))
        return cls(keys, counts, words[starts], *weights(*sums))

    def after(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What counts after each word are divided by, and the weight of the step down from it."""
        total, weight = np.ones(len(words)), np.ones(len(words))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            met = self.words[at] == words
            total[met], weight[met] = self.totals[at[met]], self.steps[at[met]]
        return total, weight


def followers(model: Model, rows: list[dict]) -> tuple[Followers, Followers, np.ndarray]:
    """Ids and rare words after the rare words of a bucket, and the shares of the latter among all rare words."""
    keys, n = _counts(rows, "after")
    ids = Followers.of(keys, n, keys & ~ID_MASK, _discounted(n, model.rare_discounts), model.after_rare[keys & ID_MASK])
    own = [r for r in rows if r["kind"] == "both"]
    first, second, n = (np.frombuffer(b"".join(r[c] for r in own), np.uint64) for c in ("keys", "partners", "sizes"))
    share = model.share(np.frombuffer(b"".join(r["next"] for r in own)))
    keys = two_word_keys(first, second)
    order = np.argsort(keys)
    keys, first, n, share = keys[order], first[order], n[order], share[order]
    return ids, Followers.of(keys, n, first, _discounted(n, model.word_discounts), share), share


def log_after_rare(model: Model, seen: Followers, words: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """log10 probability of each id after a rare word."""
    n, (total, weight) = _lookup(seen.keys, seen.counts, words | ids), seen.after(words)
    with np.errstate(divide="ignore"):
        return np.log10(np.where(n > 0, _discounted(n, model.rare_discounts) / total, weight * model.after_rare[ids]))


def log_gain(model: Model, seen: Followers, shares: np.ndarray, words: np.ndarray, partners: np.ndarray) -> np.ndarray:
    """How much likelier each partner is after a rare word than its share among all rare words, as log10."""
    keys, (total, weight) = two_word_keys(words, partners), seen.after(words)
    n = _lookup(seen.keys, seen.counts, keys)
    share = np.where(n > 0, _lookup(seen.keys, shares, keys), 1)
    return np.log10(np.where(n > 0, _discounted(n, model.word_discounts) / total / share, weight))


def _score(shared):
    """Sums over a bucket's blocks by document, from the counts that lie in the same bucket."""

    def work(table: pa.Table) -> pa.Table:
        _give_back()
        model, rows = shared.value, _blocks(table)
        counts = {kind: _counts(rows, kind) for kind in ("pairs", "before", "words")}
        ids_after, words_after, shares = followers(model, rows)
        out = []
        for r in rows:
            if r["kind"] == "docs":
                out.append(tuple(v.to_pybytes() if isinstance(v, pa.Buffer) else v for v in r.values()))
            elif r["docs"] is not None:
                sizes = np.frombuffer(r["sizes"], np.uint32).astype(np.int64)
                keys = np.frombuffer(r["keys"], KEYS[r["kind"]])
                facts = np.zeros((4, len(keys)))
                if r["kind"] == "pairs":
                    facts[3] = model.log_pairs(keys, _lookup(*counts["pairs"], keys))
                else:
                    words, before, after = keys & ~ID_MASK, keys & ID_MASK, np.frombuffer(r["next"], np.uint16).astype(np.uint64)
                    n, together = _lookup(*counts["words"], words), _lookup(*counts["before"], keys)
                    facts[1] = n > 0
                    facts[2] = np.log10((n + ADDED) / (model.n_tokens + ADDED * (model.n_types + 1)))
                    # After another rare word this is the share alone; that word's partition adds the rest.
                    kept = _discounted(together, model.word_discounts) / model.word_totals[before]
                    facts[3] = np.log10(np.where(together > 0, kept, model.word_backoff[before] * model.share(n)))
                    facts[3] += log_after_rare(model, ids_after, words, after)
                    both = after == RARE
                    facts[3, both] += log_gain(model, words_after, shares, words[both], np.frombuffer(r["partners"], np.uint64))
                summed = np.add.reduceat(facts, np.cumsum(sizes) - sizes, axis=1)
                summed = summed[3:] if r["kind"] == "pairs" else summed[1:]
                out.append((0, r["kind"], r["slice"], summed.tobytes(), r["docs"].to_pybytes()))
        return pa.Table.from_batches([_block(out)])

    return work


def _gathered(table: pa.Table) -> pa.Table:
    """The documents of a slice with the sums of all their parts."""
    rows = table.to_pylist()
    head = next(r for r in rows if r["kind"] == "docs")
    ids, named = np.frombuffer(head["docs"], np.int64), np.frombuffer(head["sizes"], np.uint8) == 1
    facts = np.frombuffer(head["keys"]).reshape(4, -1).copy()
    for r in sorted((r for r in rows if r["kind"] != "docs"), key=lambda r: (r["kind"], r["docs"], r["keys"])):
        docs = np.cumsum(np.frombuffer(r["docs"], np.uint32))
        part = np.frombuffer(r["keys"]).reshape(-1, len(docs))
        facts[4 - len(part) :, docs] += part
    columns = [pa.array(ids, mask=~named), *(pa.array(facts[k].round().astype(np.int64)) for k in (0, 1)), pa.array(facts[2]), pa.array(facts[3])]
    return pa.table(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """log10 probability of every whole ``text`` of ``docs`` (``doc_id``, ``text``; null is empty).

    Returns ``doc_id``, ``n_tokens`` (with the end), ``n_known`` (tokens seen in training),
    ``base_score`` (under frequencies of single tokens) and ``score`` (under the model).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = docs.mapInArrow(_read(shared), BLOCK).union(counts)
    sums = _by_bucket(blocks, model).applyInArrow(_score(shared), BLOCK)
    return sums.groupBy("slice").applyInArrow(
        _gathered, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
