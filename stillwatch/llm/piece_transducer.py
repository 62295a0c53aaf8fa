"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer has three parts that are compiled from a model file's vocabulary:

* the normaliser writes a leading space mark and turns spaces into marks;
* every piece is a path that reads its characters and writes its id;
* a character outside the vocabulary is read as its UTF-8 bytes, one byte piece each.

An input is composed with the transducer word by word (no piece reads on past a word's end) and
encoded as the path of least total weight, where weights add along a path and the least of
several paths counts. In a unigram model a piece weighs its negative log probability. A BPE model
is given by merges, which become weights between neighbours: a piece may follow another at no cost
if merging the two texts together yields just these two pieces, and at infinite cost otherwise.
Exactly one path then has finite weight, and it is the result of the merges.

Ids equal those of the public SentencePiece library, except that a text's own U+2581 characters
are written as bytes, so that decoding returns every text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillwatch.llm.rows import with_columns
from stillwatch.llm.words import Cache

MARK = "▁"
#: Weight of a character read as bytes in a unigram model: more than that of any piece.
UNKNOWN_WEIGHT = 100.0
#: A text's own mark while words are cut: no character, and so never part of a piece.
OWN_MARK = "\udfff"
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+").findall


@dataclass
class Vocabulary:
    """Pieces with their scores; ``merges`` tells a BPE model from a unigram model."""

    pieces: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    texts: list[bytes] = field(default_factory=list)
    merges: bool = True


def load(model_file: str, merges: bool = True) -> Vocabulary:
    """Read the vocabulary of a SentencePiece model file with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    names = [model.id_to_piece(i) for i in ids]
    plain = {n: i for i, n in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    texts = [n.replace(MARK, " ").encode() if n in plain else b"" for n in names]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    return Vocabulary(plain, [model.get_score(i) for i in ids], byte_ids, texts, merges)


class Transducer:
    """Encodes texts with a vocabulary; paths of words already met are kept up to a fixed number."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.names = {i: piece for piece, i in vocabulary.pieces.items()}
        self.children: list[dict[str, int]] = [{}]
        self.ids = [-1]
        for piece, i in vocabulary.pieces.items():
            node = 0
            for letter in piece:
                node = self.children[node].setdefault(letter, len(self.ids))
                if node == len(self.ids):
                    self.children.append({})
                    self.ids.append(-1)
            self.ids[node] = i
        self.splits = Cache(self._split, 100_000)
        self.follows = Cache(self._follows, 500_000)
        self.halves = Cache(self._finite_path, 200_000)
        self.words = Cache(lambda w: np.array(self.path(w), np.int32).tobytes(), 400_000)

    def _split(self, piece: str) -> tuple[float, str, str]:
        """Rank of a piece's last merge with the two texts it joined; -1 for a single character."""
        parts, pieces, scores = list(piece), self.v.pieces, self.v.scores
        last = (-1.0, "", "")
        while len(parts) > 1:
            ranks = [(-scores[i], k) for k in range(len(parts) - 1) if (i := pieces.get(parts[k] + parts[k + 1])) is not None]
            if not ranks:
                return (-1.0, "", "")
            rank, k = min(ranks)
            last = (rank, parts[k], parts[k + 1])
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return last

    def _follows(self, pair: tuple[int, int]) -> bool:
        """Whether merges leave the border between two pieces alone.

        Undoes the pieces' merges from the last to the first: the border goes if the texts beside
        it at that time join to a piece that ranks before the merge undone.
        """
        left, right = map(self.names.get, pair)
        if left is None or right is None:  # bytes are never merged
            return True
        limit = float("inf")
        while True:
            i = self.v.pieces.get(left + right)
            if i is not None and -self.v.scores[i] < limit:
                return False
            a, b = self.splits[left], self.splits[right]
            if a[0] < 0 and b[0] < 0:
                return True
            if a[0] > b[0]:
                limit, left = a[0], a[2]
            else:  # of two merges of one rank the left goes first
                limit, right = b[0] + 0.5, b[1]

    def path(self, word: str) -> list[int]:
        """Ids along the lightest path that reads ``word``."""
        if not self.v.merges:
            return self._lightest_path(word)
        # The path of two halves is that of the word if its weight at the cut is finite. Halves
        # repeat far more often than words.
        middle = len(word) // 2
        for cut in (middle, middle + 1, middle - 1, middle + 2, middle - 2) if middle > 2 else ():
            left, right = self.halves[word[:cut]], self.halves[word[cut:]]
            if self.follows[left[-1], right[0]]:
                return left + right
        return self._finite_path(word)

    def _arcs(self, word: str, at: int) -> list[tuple[int, int]]:
        """Ends and ids of the pieces that read ``word`` from ``at``, shortest first."""
        node, out, children, ids = 0, [], self.children, self.ids
        for end in range(at, len(word)):
            node = children[node].get(word[end])
            if node is None:
                break
            if ids[node] >= 0:
                out.append((end + 1, ids[node]))
        return out

    def _bytes(self, letter: str) -> list[int]:
        return [self.v.byte_ids[b] for b in (MARK if letter == OWN_MARK else letter).encode()]

    def _finite_path(self, word: str) -> list[int]:
        """The only path of finite weight, searched depth first with the longest pieces first.

        What precedes a place on a path of finite weight is itself the only one to get there, so
        no place is searched twice.
        """
        follows = self.follows
        # Each step: where it ends, its ids, the piece read last, and the arcs not yet tried from there.
        steps = [(0, [], None, self._arcs(word, 0))]
        while (at := steps[-1][0]) < len(word):
            _, _, before, arcs = steps[-1]
            if not arcs and word[at] not in self.v.pieces:
                steps.append((at + 1, self._bytes(word[at]), None, self._arcs(word, at + 1)))
                continue
            while arcs:
                end, i = arcs.pop()
                if before is None or follows[before, i]:
                    steps.append((end, [i], i, self._arcs(word, end)))
                    break
            else:
                steps.pop()
        return [i for step in steps for i in step[1]]

    def _lightest_path(self, word: str) -> list[int]:
        weight = [0.0] + [float("inf")] * len(word)
        back: list[tuple[int, list[int]]] = [(0, [])] * (len(word) + 1)
        for at in range(len(word)):
            arcs = [(end, [i], -self.v.scores[i]) for end, i in self._arcs(word, at)]
            if word[at] not in self.v.pieces:
                arcs.append((at + 1, self._bytes(word[at]), UNKNOWN_WEIGHT))
            for end, ids, w in arcs:
                if weight[at] + w < weight[end]:
                    weight[end], back[end] = weight[at] + w, (at, ids)
        out, at = [], len(word)
        while at:
            at, ids = back[at]
            out.append(ids)
        return [i for ids in reversed(out) for i in ids]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; the empty text has none."""
        if not text:
            return np.empty(0, np.int32)
        marked = MARK + text.replace(MARK, OWN_MARK).replace(" ", MARK)
        return np.frombuffer(b"".join(map(self.words.__getitem__, WORDS(marked))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids: their bytes without the leading space."""
        return b"".join(map(self.v.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _transducers(df: DataFrame, vocabulary: Vocabulary):
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # the vocabulary's size is fixed
    made = {}
    return lambda: made.get(0) or made.setdefault(0, Transducer(shared.value))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of every whole ``text`` (null for null)."""
    transducer = _transducers(docs, vocabulary)

    def made(batch: pa.RecordBatch) -> list[pa.Array]:
        run = transducer().encode
        texts = batch.column("text").to_pylist()
        ids = [run(t or "") for t in texts]
        ends = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(i) for i in ids], out=ends[1:])
        null = pa.array([t is None for t in texts], pa.bool_())
        return [pa.ListArray.from_arrays(ends, np.concatenate(ids or [np.empty(0, np.int32)]), mask=null)]

    return with_columns(docs, made, "piece_ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``text``, decoded from ``piece_ids`` (null for null)."""
    transducer = _transducers(encoded, vocabulary)

    def made(batch: pa.RecordBatch) -> list[pa.Array]:
        run = transducer().decode
        ids = batch.column("piece_ids")
        flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        null = ids.is_null().to_pylist()
        texts = [None if z else run(flat[s:e]) for z, s, e in zip(null, ends[:-1], ends[1:], strict=True)]
        return [pa.array(texts, pa.string())]

    return with_columns(encoded, made, "text string")
