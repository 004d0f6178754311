"""SentencePiece encoding and decoding by the most likely pieces (unigram Viterbi).

The vocabulary is a double-array trie over bytes, built once and sent to the
tasks.  Pieces never join two words, so each distinct word is encoded once per
task, and all new words of a batch go through the trie together: one numpy
step moves every word on by a byte.  Characters without a piece become bytes.

A BPE file ranks its pieces by merge order and has no probabilities.  These
are then learned from how often the texts' words use each piece: at first as
the merges split them, then as the most likely pieces do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from quayside.llm.frequencies import token_counts
from quayside.llm.token_counts import SPACE_MARK, load_model, pre_tokens
from quayside.llm.words import slices, utf8
from quayside.workspace import Workspace

_NORMAL, _BYTE = 1, 6
# Bytes of the character that a byte begins.
_WIDTHS = np.array([1 + (b >= 0xC0) + (b >= 0xE0) + (b >= 0xF0) for b in range(256)])
# Places of words that go through the trie together.
_BLOCK = 1 << 17
# A character without a piece scores this much less than the least likely piece.
UNKNOWN_PENALTY = 10.0
# Words whose ids a task keeps.
CACHED_WORDS = 300_000
# Times that all words are encoded anew to count their pieces, after the merges' split.
LEARNING_ROUNDS = 2
# Every piece counts as used this often besides, so that unused ones stay possible.
PRIOR_COUNT = 0.5


@dataclass
class Trie:
    """``step[node] + byte`` is the next node if its ``parent`` is ``node``; ``piece`` is -1 where none ends."""

    step: np.ndarray
    parent: np.ndarray
    piece: np.ndarray


def build_trie(keys: dict[bytes, int]) -> Trie:
    """Place each node's children at a free base, in order of depth.

    Single children fill gaps from the left; larger families look for room only
    near where the last one found it.
    """
    children: dict[bytes, list[int]] = {b"": []}
    for key in sorted(keys):
        for i in range(len(key)):
            if key[: i + 1] not in children:
                children[key[: i + 1]] = []
                children[key[:i]].append(key[i])
    size = 2 * len(children) + 512
    step, parent, piece = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1)
    used = bytearray(size)
    used[0] = 1
    # A base is never negative, so the first 256 places are left to the root.
    free, wide, places = 256, 1, {b"": 0}
    for prefix in sorted(children, key=len):
        node, below = places[prefix], children[prefix]
        piece[node] = keys.get(prefix, -1)
        if not below:
            continue
        while used[free]:
            free += 1
        base = max((free if len(below) == 1 else wide) - below[0], 0)
        while any(used[base + c] for c in below):
            base += 1
        if len(below) > 1:
            wide = max(wide, base + below[0] - 64)
        if base + 512 > len(used):
            used.extend(bytes(len(used)))
            step, parent, piece = (np.concatenate([x, np.full(len(x), v)]) for x, v in ((step, 0), (parent, -1), (piece, -1)))
        step[node] = base
        for c in below:
            used[base + c], parent[base + c], places[prefix + bytes([c])] = 1, node, base + c
    return Trie(*(x.astype(np.int32) for x in (step, parent, piece)))


class Vocabulary:
    """Pieces and scores of a SentencePiece file, as the encoder and the decoder need them."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces = {p.piece.encode(): i for i, p in enumerate(spec.pieces) if p.type == _NORMAL}
        self.model = model
        self.ranked = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        self.normal = np.array(list(pieces.values()))
        self.scores = np.array([p.score for p in spec.pieces])
        self.unknown = self.scores[self.normal].min() - UNKNOWN_PENALTY
        self.bytes = np.zeros(256, np.int32)
        self.texts = [b""] * len(spec.pieces)
        for text, i in pieces.items():
            self.texts[i] = text.replace(SPACE_MARK.encode(), b" ")
        for i, p in enumerate(spec.pieces):
            if p.type == _BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
                self.texts[i] = bytes([int(p.piece[3:5], 16)])
        self.trie = build_trie(pieces)

    def with_counts(self, counts: np.ndarray) -> Vocabulary:
        """The same pieces, scored by the logarithm of their share in ``counts``."""
        new = copy(self)
        used = counts[self.normal] + PRIOR_COUNT
        new.scores = np.zeros(len(self.scores))
        new.scores[self.normal] = np.log(used / used.sum())
        new.unknown = new.scores[self.normal].min() - UNKNOWN_PENALTY
        new.ranked = False
        return new

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit numbers; words of like length go through the trie together."""
        out: list[bytes] = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        at = 0
        while at < len(order):
            longest = max(2 * len(words[order[at]]), 16)
            end = at
            while end < len(order) and len(words[order[end]]) <= longest and (end - at) * longest < _BLOCK:
                end += 1
            end = max(end, at + 1)
            for i, ids in zip(order[at:end], self._viterbi([words[i] for i in order[at:end]])):
                out[i] = ids
            at = end
        return out

    def _viterbi(self, words: list[bytes]) -> Iterator[bytes]:
        sizes = np.array([len(w) for w in words])
        length, trie = int(sizes.max()), self.trie
        inside = np.arange(length + 1) < sizes[:, None]
        # No word has a byte 255, so no piece goes on past a word's end.
        text = np.full(inside.shape, 255, np.uint8)
        text[inside] = np.frombuffer(b"".join(words), np.uint8)
        # A row for each place, as all words are at the same one.
        text = np.ascontiguousarray(text.T)
        best = np.full(text.shape, -np.inf)
        best[0] = 0
        came, via = np.zeros(text.shape, np.int32), np.full(text.shape, -1, np.int32)
        for start in range(length):
            rows = np.flatnonzero((best[start] > -np.inf) & (text[start] < 255))
            if not len(rows):
                continue
            width = _WIDTHS[text[start]]
            alone = np.ones(len(words), dtype=bool)
            alone[rows] = False
            node, at = np.zeros(len(rows), np.int32), start
            while len(rows):
                after = trie.step[node] + text[at, rows]
                on = np.flatnonzero(trie.parent[after] == node)
                rows, node, at = rows[on], after[on], at + 1
                found = trie.piece[node]
                ends = np.flatnonzero(found >= 0)
                if not len(ends):
                    continue
                done, found = rows[ends], found[ends]
                if at - start <= 4:
                    alone[done[width[done] == at - start]] = True
                self._reach(best, came, via, done, at, start, self.scores[found], found)
            lost = np.flatnonzero(~alone)
            for size in np.unique(width[lost]) if len(lost) else ():
                self._reach(best, came, via, lost[width[lost] == size], start + size, start, self.unknown, -1)
        # Each piece's id stands where the piece begins, those of bytes at each byte.
        ids, rows, at = np.full((len(words), length), -1, np.int32), np.arange(len(words)), sizes
        while len(rows):
            start, piece = came[at, rows], via[at, rows]
            ids[rows, start] = piece
            for i in np.flatnonzero(piece < 0):
                ids[rows[i], start[i] : at[i]] = self.bytes[text[start[i] : at[i], rows[i]]]
            rows, at = rows[start > 0], start[start > 0]
        used = ids >= 0
        data, ends = ids[used].astype("<i4").tobytes(), (4 * np.cumsum(used.sum(axis=1))).tolist()
        return (data[i:j] for i, j in zip([0, *ends], ends))

    @staticmethod
    def _reach(best, came, via, rows, at, start, scores, pieces) -> None:
        """Keep the better way to place ``at``; of equal ones the earlier start."""
        total = best[start, rows] + scores
        better = np.flatnonzero(total > best[at, rows])
        rows = rows[better]
        best[at, rows], came[at, rows] = total[better], start
        via[at, rows] = pieces if np.isscalar(pieces) else pieces[better]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts before it."""
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def _marked(words: list[bytes]) -> list[bytes]:
    mark = SPACE_MARK.encode()
    return [mark + w.replace(b" ", mark) for w in words]


def _merged(model: bytes) -> Callable[[list[bytes]], list[bytes]]:
    """Split words as the merges of a BPE file do."""

    def split(words: list[bytes]) -> list[bytes]:
        encode = load_model(model).encode
        lead = len(encode("a"))
        # After a word and a space, a word is split as it is within a text.
        return [np.array(ids[lead:], "<i4").tobytes() for ids in encode(["a " + w.decode() for w in words], num_threads=1)]

    return split


def _count_pieces(words: DataFrame, split: Callable[[list[bytes]], list[bytes]], size: int) -> np.ndarray:
    """How often the words of ``words(token, n)`` use each of ``size`` pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size)
        for batch in batches:
            ids = split(batch["token"].to_pylist())
            times = np.repeat(batch["n"].to_numpy(), [len(x) // 4 for x in ids])
            counts += np.bincount(np.frombuffer(b"".join(ids), "<i4"), weights=times, minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used].astype(np.int64))], names=["piece", "n"])

    total = np.zeros(size)
    found = words.mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    total[found["piece"].to_numpy()] = found["n"].to_numpy()
    return total


def learn_scores(texts: DataFrame, vocabulary: Vocabulary) -> Vocabulary:
    """``vocabulary`` with log probabilities of its pieces in all of ``texts(text)``."""
    words = Workspace(texts.sparkSession, "piece-scores").save(token_counts(texts, pre_tokens), "words")
    size = len(vocabulary.scores)
    learned = vocabulary.with_counts(_count_pieces(words, _merged(vocabulary.model), size))
    for _ in range(LEARNING_ROUNDS):
        encode = learned.encode_words
        learned = learned.with_counts(_count_pieces(words, lambda found, encode=encode: encode(_marked(found)), size))
    return learned


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_pieces, ids``; a null text is empty and has no pieces.

    If ``vocabulary`` has merge ranks only, its scores are learned from ``docs`` first.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    if vocabulary.ranked:
        vocabulary = learn_scores(texts, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for batch in batches:
            # The words of a run of texts are held at once, so runs are cut by bytes, not rows.
            for first, last in slices(utf8(batch["text"])[1]):
                part = batch.slice(first, last - first)
                split = [pre_tokens(text or "") for text in part["text"].to_pylist()]
                found = set().union(*split)
                new = list(found - known.keys())
                if len(known) + len(new) > CACHED_WORDS:
                    known.clear()
                    new = list(found)
                known.update(zip(new, vocabulary.encode_words(_marked(new))))
                ids = [b"".join(map(known.__getitem__, words)) for words in split]
                bounds = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(bounds), pa.int64()), lists], names=["doc_id", "n_pieces", "ids"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_pieces long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``text`` read back from ``ids``; a space mark in the original comes back as a space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([vocabulary.decode(ids.values.to_numpy().tolist()) for ids in batch["ids"]], pa.string())
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in batch.schema.names} | {"text": texts})

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, text string")
