"""Log-probabilities of documents under a hashed maximum-entropy model of words.

A word's probability is that of its class, given the words before it, times
that of the word within its class.  A class holds the words that end in the
same letters, by hash, so new words have one too.  The class softmax weighs
three hashed features of the context: the last word, the last two, and the
word before the last, which skips one.  Each feature contributes how much more
often a class follows it than usual, which is counted over the whole corpus;
the weights of the features and classes are learned by gradient steps on all
partitions at once, whose results are averaged.

A row for each context would take more disk than the corpus.  So texts are
handled in chunks: a chunk sends its distinct words and contexts with their
counts as compressed arrays, dealt out by hash, and gets back the counts of the
whole corpus in the same order.  Those of the commonest words and contexts, which
nearly every chunk would get, are in a dictionary of bounded size that every task has.

The end of a text is a word of its own class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from quayside.llm.words import mix, utf8, words
from quayside.workspace import Workspace, settings

CLASSES = 32
FEATURES = 3
# The usual class frequencies count as this many words after each feature value.
PRIOR = 20
# Events that go through the softmax at once.
_BLOCK = 1 << 14
# Words whose counts are looked up at once; each can have a hundred.
_WORDS = 1 << 11
RATE = 0.5
_END_HASH = np.uint64(0x9E3779B97F4A7C15)
# Words of a chunk, but for its last text, and words whose contexts are counted in one group.
CHUNK_WORDS = 1 << 20
GROUP_WORDS = 1 << 21
# Bound of the dictionary: its words and contexts.
COMMON_KEYS = 1 << 21
# A task handles a chunk's events in so many runs at most, as those of all contexts at once take most of its memory.
RUNS = 8
# Chunks meet their answers in so many parts at most, as the shuffle of a part is deleted before the next.
PARTS = 4
# Chunks are saved in so many folders, which make up 1 to PARTS equal parts.
SLICES = 12
# What is counted of a word: the classes after it, those one word later, and itself under its own class.
_AFTER, _LATER, _ITSELF, _CODES = 0, CLASSES, 2 * CLASSES, 3 * CLASSES
_COUNTS = "bucket long, chunk long, keys binary, sizes binary, codes binary, counts binary"
_LEARNED = "answers array<struct<bucket: bigint, chunk: bigint, sizes: binary, codes: binary, counts: binary>>, learned array<double>, seen bigint"
# A chunk with its answers has some megabytes, so tasks write and read them one by one.
_WRITE_ONE = {"parquet.block.size": str(1 << 20), "parquet.page.size.row.check.min": "1"}
_READ_ONE = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}


def _class_of(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Class of a word by its last two bytes; class 0 is the end of a text."""
    return (mix(last.astype(np.uint64) << np.uint64(8) | before) % np.uint64(CLASSES - 1)).astype(np.uint8) + np.uint8(1)


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers with all their lowest bytes first, then the next ones."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + (pa.compress(planes, codec="zstd", asbytes=True) if planes else b"")


def _unpack(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], n * width, codec="zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T).view(kind).reshape(n)


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _places(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` stand among sorted ``known`` ones, of which there must be some, and which of them do."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, where one of each stands, and each value's place among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    of = np.empty(len(values), np.int32)
    of[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return ordered[new], order[new], of


@dataclass
class Chunk:
    """Whole texts, each word as its place in the sorted hashes of the chunk's words."""

    words: np.ndarray
    classes: np.ndarray  # of each of ``words``
    said: np.ndarray  # the texts' words and ends
    starts: np.ndarray  # where each text begins in ``said``
    trained: np.ndarray  # for each of ``said``, whether the model learns from it

    @classmethod
    def read(cls, row: dict) -> Chunk:
        lengths = row["docs"].field("n_tokens").to_numpy()
        trained = ~row["docs"].field("held_out").to_numpy(zero_copy_only=False)
        return cls(_unpack_sorted(row["words"]), _unpack(row["classes"], np.uint8), _unpack(row["said"], np.uint32), np.cumsum(lengths) - lengths, np.repeat(trained, lengths))

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """For each word said, the last word and the one before it; before a text there are ends."""
        end = np.searchsorted(self.words, _END_HASH).astype(np.uint32)
        last = np.concatenate([[end], self.said[:-1]])
        before = np.concatenate([[end], last[:-1]])
        before[self.starts] = end
        return last, before

    def contexts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The :meth:`neighbours` of each word said and a hash of both."""
        last, before = self.neighbours()
        hashes = np.empty(len(last), np.uint64)
        for at in range(0, len(last), _BLOCK):
            part = slice(at, at + _BLOCK)
            hashes[part] = mix(self.words[last[part]] * np.uint64(0xD1342543DE82EF95) + self.words[before[part]]) >> np.uint64(16)
        return last, before, hashes


class Events:
    """The distinct pairs of a context and the class after it, in order of the contexts' hashes.

    They are those of the words said ``at`` some places of a chunk, given its ``contexts()``.
    A hash has 48 bits, so one context in 100,000 shares its own with another
    if there are some three billion.
    """

    def __init__(self, chunk: Chunk, contexts: tuple[np.ndarray, np.ndarray, np.ndarray], at: np.ndarray | slice = slice(None)):
        last, before, hashes = (x[at] for x in contexts)
        codes, first, self.of = _distinct(hashes * np.uint64(CLASSES) + chunk.classes[chunk.said[at]])
        self.label = (codes % np.uint64(CLASSES)).astype(np.uint8)
        self.last, self.before = last[first], before[first]
        self.trained = np.bincount(self.of[chunk.trained[at]], minlength=len(codes)).astype(np.uint32)
        contexts = codes // np.uint64(CLASSES)
        new = np.diff(contexts, prepend=~contexts[:1]) != 0
        self.contexts, self.context = contexts[new], np.cumsum(new, dtype=np.int32) - np.int32(1)


def _chunks(texts: DataFrame, work: Workspace) -> DataFrame:
    """Save ``texts(text, held_out, ...)`` as rows that :meth:`Chunk.read` takes; ``docs`` has the other columns."""
    others = [f for f in texts.schema if f.name != "text"]
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)

    def packed(parts: list[tuple]) -> pa.RecordBatch:
        hashes, classes = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        found, first, said = _distinct(hashes)
        docs = pa.concat_arrays([p[2] for p in parts])
        docs = pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs)
        arrays = [_pack_sorted(found), _pack(classes[first]), _pack(said.astype(np.uint32))]
        return pa.RecordBatch.from_arrays([pa.array([len(said)], pa.int64()), docs, *(pa.array([a], pa.binary()) for a in arrays)], names=["n_tokens", "docs", "words", "classes", "said"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            data, _ = utf8(batch["text"])
            for part in words(batch["text"], lower=True):
                last = lower[data[part.stops - 1]]
                before = np.where(part.stops - part.starts > 1, lower[data[np.maximum(part.stops - 2, 0)]], np.uint64(0))
                ends, lengths = part.bounds[1:], np.diff(part.bounds) + 1
                docs = [batch[f.name].slice(part.first, len(lengths)) for f in others]
                docs = pa.StructArray.from_arrays([*docs, pa.array(lengths, pa.int64())], names=[*(f.name for f in others), "n_tokens"])
                parts.append((np.insert(part.hashes, ends, _END_HASH), np.insert(_class_of(last, before), ends, 0), docs))
                size += len(parts[-1][0])
                if size >= CHUNK_WORDS:
                    yield packed(parts)
                    parts, size = [], 0
        if parts:
            yield packed(parts)

    docs = ArrayType(StructType([*others, StructField("n_tokens", LongType())]))
    schema = StructType([StructField("n_tokens", LongType()), StructField("docs", docs), *(StructField(c, BinaryType()) for c in ("words", "classes", "said"))])
    chunks = texts.mapInArrow(run, schema).withColumn("chunk", F.monotonically_increasing_id())
    return work.save_parts(chunks.withColumn("slice", F.pmod(F.xxhash64("chunk"), F.lit(SLICES))), "chunks", "slice")


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    """Rows of chunks, with ``docs`` left as an Arrow array."""
    for i in range(len(table)):
        yield {c: table[c][i].values if c == "docs" else table[c][i].as_py() for c in table.schema.names}


def _word_counts(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the chunk's training texts say of each of its words: number of counts, their codes, the counts."""
    label = chunk.classes[chunk.said[chunk.trained]]
    codes, counts = [], []
    for near, start in zip((*chunk.neighbours(), chunk.said), (_AFTER, _LATER, _ITSELF)):
        found = near[chunk.trained] * np.int64(_CODES) + (label + np.uint8(start))
        found.sort()
        first = np.flatnonzero(np.diff(found, prepend=-1))
        codes.append(found[first])
        counts.append(np.diff(first, append=len(found)))
    codes, counts = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(codes)
    return np.bincount(codes // _CODES, minlength=len(chunk.words)), (codes[order] % _CODES).astype(np.uint8), counts[order]


def _bucket(top: np.ndarray, buckets: int) -> np.ndarray:
    """Which of the ``buckets`` a key is in, by the highest 32 bits of its hash."""
    return top * np.uint64(buckets) >> np.uint64(32)


def _requests(chunks: DataFrame, buckets: int) -> DataFrame:
    """Words (``bucket`` below ``buckets``) and contexts (from there on) of each chunk with their counts in training."""

    def dealt(chunk: int, first: int, keys: np.ndarray, top: np.ndarray, sizes: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        cuts = np.searchsorted(_bucket(top, buckets), np.arange(buckets + 1, dtype=np.uint64))
        inner = np.concatenate([[0], np.cumsum(sizes)])[cuts]
        rows = [
            (first + b, chunk, _pack_sorted(keys[i:j]), _pack(sizes[i:j].astype(np.uint8)), _pack(codes[k:m]), _pack(counts[k:m]))
            for b, (i, j, k, m) in enumerate(zip(cuts[:-1], cuts[1:], inner[:-1], inner[1:])) if i < j
        ]
        kinds = [pa.int64()] * 2 + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["bucket", "chunk", "keys", "sizes", "codes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                chunk = Chunk.read(row)
                yield dealt(row["chunk"], 0, chunk.words, chunk.words >> np.uint64(32), *_word_counts(chunk))
                events = Events(chunk, chunk.contexts())
                known = events.trained > 0
                sizes = np.bincount(events.context[known], minlength=len(events.contexts))
                yield dealt(row["chunk"], buckets, events.contexts, events.contexts >> np.uint64(16), sizes, events.label[known], events.trained[known].astype(np.int64))

    return chunks.drop("n_tokens", "slice").mapInArrow(run, _COUNTS)


def _merged(requests: pa.Table) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, each request's places among them, where each key's counts start, their codes, the counts."""
    keys = [_unpack_sorted(k) for k in requests["keys"].to_pylist()]
    found, _, at = _distinct(np.concatenate(keys))
    sizes, codes, counts = (np.concatenate([_unpack(x, kind) for x in requests[c].to_pylist()]) for c, kind in (("sizes", np.uint8), ("codes", np.uint8), ("counts", np.int64)))
    codes = np.repeat(at, sizes) * np.int64(_CODES) + codes
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    counts = np.add.reduceat(counts[order], first) if len(first) else counts
    starts = np.searchsorted(codes[first], np.arange(len(found) + 1) * _CODES)
    return found, np.split(at, np.cumsum([len(k) for k in keys])[:-1]), starts, codes[first] % _CODES, counts


def _answers(least: int):
    """The counts of all chunks for each request.

    A row without a chunk has those of the keys with ``least`` counts or more,
    which the others leave out, and the tokens and distinct words of each class.
    """

    def run(requests: pa.Table) -> pa.Table:
        found, places, starts, codes, counts = _merged(requests)
        own = codes >= _ITSELF
        totals = np.concatenate([np.bincount(codes[own] - _ITSELF, weights=w, minlength=CLASSES) for w in (counts[own], None)])
        sizes = np.diff(starts)
        common = np.diff(np.concatenate([[0], np.cumsum(counts)])[starts]) >= least

        def row(at: np.ndarray, sizes: np.ndarray) -> tuple[bytes, bytes, bytes]:
            take = _ranges(starts[at], sizes)
            return _pack(sizes.astype(np.uint8)), _pack(codes[take].astype(np.uint8)), _pack(counts[take])

        rare = np.where(common, 0, sizes)
        at = np.flatnonzero(common)
        rows = [(c, None, *row(p, rare[p]), None) for c, p in zip(requests["chunk"].to_pylist(), places)]
        rows.append((None, _pack_sorted(found[at]), *row(at, sizes[at]), totals.astype(np.int64).tolist()))
        kinds = [pa.int64(), *[pa.binary()] * 4, pa.list_(pa.int64())]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        bucket = pa.array([requests["bucket"][0].as_py()] * len(rows), pa.int64())
        return pa.Table.from_arrays([bucket, *columns], names=["bucket", "chunk", "keys", "sizes", "codes", "counts", "totals"])

    return run


@dataclass
class Counts:
    """Counts of sorted keys: those of key ``i`` are ``sizes[i]`` from ``starts[i]`` on."""

    starts: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table) -> Counts:
        columns = []
        for name, kind in (("sizes", np.uint8), ("codes", np.uint8), ("counts", np.int64)):
            parts = (_unpack(x.as_py(), kind) for x in rows[name])
            columns.append(np.concatenate([np.zeros(0, np.uint8), *(p.astype(np.min_scalar_type(p.max(initial=0))) for p in parts)]))
        sizes, codes, counts = columns
        return cls(np.cumsum(sizes, dtype=np.int64) - sizes, sizes.astype(np.int64), codes, counts)

    def of(self, at: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each count of the keys ``at``: the key's place there, the code, the count."""
        sizes = self.sizes[at]
        take = _ranges(self.starts[at], sizes)
        return np.repeat(np.arange(len(sizes)), sizes), self.codes[take], self.counts[take]

    def completed(self, keys: np.ndarray, common: tuple[np.ndarray, Counts]) -> Counts:
        """With the counts that the dictionary has of some ``keys``."""
        known, more = common
        if not len(known):
            return self
        at, hit = _places(known, keys)
        starts = np.where(hit, more.starts[at] + len(self.codes), self.starts)
        return Counts(starts, np.where(hit, more.sizes[at], self.sizes), np.concatenate([self.codes, more.codes]), np.concatenate([self.counts, more.counts]))


def _dictionary(rows: pa.Table) -> tuple[np.ndarray, Counts]:
    """Sorted keys and their counts, from the rows of all buckets."""
    rows = rows.sort_by("bucket")
    keys = [_unpack_sorted(k) for k in rows["keys"].to_pylist()]
    return np.concatenate([np.zeros(0, np.uint64), *keys]), Counts.read(rows)


def _said(chunks: DataFrame) -> int:
    return chunks.agg(F.sum("n_tokens")).first()[0] or 0


def count_contexts(texts: DataFrame, work: Workspace) -> DataFrame:
    """``(context, n)``: every distinct context in ``texts(text, held_out)`` by its hash, and how often training has it."""

    def run(requests: pa.Table) -> pa.Table:
        found, _, starts, _, counts = _merged(requests)
        n = np.diff(np.concatenate([[0], np.cumsum(counts)])[starts])
        return pa.Table.from_arrays([pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], names=["context", "n"])

    chunks = _chunks(texts, work)
    buckets = _said(chunks) // GROUP_WORDS + 1
    return _requests(chunks, buckets).where(F.col("bucket") >= buckets).groupBy("bucket").applyInArrow(run, "context long, n long")


class ClassModel:
    """Probability of the next word's class: a softmax over weighted features."""

    def __init__(self, usual: np.ndarray):
        self.usual = ((usual + 1) / (usual + 1).sum()).astype(np.float32)
        self.weights = np.full(FEATURES, 1 / FEATURES, dtype=np.float32)
        self.bias = np.zeros(CLASSES, dtype=np.float32)

    def features(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """How much more often ``classes`` follow than usual, but for a term that all classes of a feature share."""
        return np.log1p(counts.astype(np.float32) / (self.usual[classes] * np.float32(PRIOR)))

    def _chances(self, found: np.ndarray) -> np.ndarray:
        chance = np.exp(np.tensordot(self.weights, found, 1) + (np.log(self.usual) + self.bias))
        chance /= chance.sum(axis=1, keepdims=True)
        return chance

    def log_chances(self, found: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Natural logarithm of each event's class probability, from its features."""
        return np.log(self._chances(found)[np.arange(len(label)), label])

    def learn(self, found: np.ndarray, label: np.ndarray, times: np.ndarray) -> None:
        """A gradient step on events that occur ``times`` in training, each without its own count."""
        at = np.arange(len(label)), label
        others = np.expm1(found[:, at[0], at[1]]) - 1 / (self.usual[label] * np.float32(PRIOR))
        found[:, at[0], at[1]] = np.log1p(np.maximum(others, 0))
        miss = -self._chances(found)
        miss[at] += 1
        miss *= (times / times.sum()).astype(np.float32)[:, None]
        self.bias += RATE * miss.sum(axis=0)
        self.weights += RATE * (found.reshape(FEATURES, -1) @ miss.ravel())


class Answered:
    """A chunk with the corpus's counts of its words and contexts."""

    def __init__(self, chunks: pa.Table, answers: pa.Table, buckets: int, common: list[tuple[np.ndarray, Counts]], model: ClassModel):
        (row,) = _rows(chunks)
        self.model, self.buckets, self.common = model, buckets, common[1]
        self.docs, self.chunk = row["docs"], Chunk.read(row)
        answers = answers.sort_by("bucket")
        first = int((answers["bucket"].to_numpy() < buckets).sum())
        self.answers = answers.slice(first)
        words = self.chunk.words
        self.known = np.zeros(len(words), np.int64)
        self.near = np.zeros((len(words), 2 * CLASSES), np.float32)
        self._take(Counts.read(answers.slice(0, first)), np.arange(len(words)), np.arange(len(words)))
        known, more = common[0]
        if len(known):
            at, hit = _places(known, words)
            self._take(more, at[hit], np.flatnonzero(hit))

    def _take(self, said: Counts, keys: np.ndarray, words: np.ndarray) -> None:
        """Note what is ``said`` of some keys as the features of these words."""
        for at in range(0, len(keys), _WORDS):
            word, codes, counts = said.of(keys[at : at + _WORDS])
            word, own = words[at + word], codes >= _ITSELF
            self.known[word[own]] = counts[own]
            self.near[word[~own], codes[~own]] = self.model.features(counts[~own], codes[~own] % CLASSES)

    def runs(self) -> Iterator[tuple[np.ndarray, Events, Counts]]:
        """Places of words said whose contexts are in the same buckets, their events, and the contexts' counts."""
        contexts = self.chunk.contexts()
        runs = min(RUNS, self.buckets)
        run_of = (_bucket(contexts[2] >> np.uint64(16), self.buckets) * np.uint64(runs) // np.uint64(self.buckets)).astype(np.uint8)
        told = (self.answers["bucket"].to_numpy() - self.buckets) * runs // self.buckets
        for run in range(runs):
            at = np.flatnonzero(run_of == run)
            if len(at):
                events = Events(self.chunk, contexts, at)
                first, last = np.searchsorted(told, [run, run + 1])
                yield at, events, Counts.read(self.answers.slice(first, last - first)).completed(events.contexts, self.common)

    def blocks(self, events: Events, pairs: Counts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each event's features by class, its class, and its count in the chunk's training texts."""
        for at in range(0, len(events.label), _BLOCK):
            part = slice(at, at + _BLOCK)
            event, codes, counts = pairs.of(events.context[part])
            pair = np.zeros((len(events.label[part]), CLASSES), np.float32)
            pair[event, codes] = self.model.features(counts, codes)
            yield np.stack([self.near[events.last[part], :CLASSES], self.near[events.before[part], CLASSES:], pair]), events.label[part], events.trained[part]


def _learn(model: ClassModel, buckets: int, common: Broadcast):
    """Gradient steps on a chunk.

    Gives the chunk with its ``answers``, what was ``learned`` (weights and biases), and from how many words.
    """

    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        seen = 0
        found = Answered(chunks, answers, buckets, common.value, model)
        for _, events, pairs in found.runs():
            for features, label, trained in found.blocks(events, pairs):
                known = trained > 0
                if known.any():
                    model.learn(features[:, known], label[known], trained[known])
                    seen += int(trained.sum())
        learned = np.concatenate([model.weights, model.bias]).astype(np.float64) * seen
        told = answers.to_struct_array().combine_chunks()
        more = {"answers": pa.ListArray.from_arrays([0, len(told)], told), "learned": pa.array([learned]), "seen": pa.array([seen])}
        return pa.table({c: chunks[c] for c in chunks.schema.names} | more)

    return run


def _score(model: ClassModel, buckets: int, common: Broadcast, sizes: np.ndarray, room: float):
    """Sums over each text: known words, log10 add-one probability, log10 P(word | context)."""

    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        found = Answered(chunks, answers, buckets, common.value, model)
        said, starts = found.chunk.said, found.chunk.starts
        chances = np.empty(len(said))
        for at, events, pairs in found.runs():
            chances[at] = np.concatenate([model.log_chances(features, label) / math.log(10) - sizes[label] for features, label, _ in found.blocks(events, pairs)])[events.of]
        plain = np.log10(found.known + 1)
        columns = {f.name: found.docs.field(f.name) for f in found.docs.type}
        columns["n_known"] = np.add.reduceat((found.known > 0).astype(np.int64)[said], starts)
        columns["base_score"] = np.add.reduceat((plain - room)[said], starts)
        columns["score"] = np.add.reduceat(plain[said] + chances, starts)
        return pa.table(columns)

    return run


def _with_answers(run):
    """Run on each chunk and the ``answers`` that it has from :func:`_learn`."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                answers = pa.Table.from_struct_array(batch["answers"][i].values)
                yield from run(pa.Table.from_batches([batch.slice(i, 1)]).drop(["answers"]), answers).to_batches()

    return each


def score_documents(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Everything is learned from the rows where ``held_out`` is false or null.
    ``base_score`` is the add-one unigram log10 probability of the words and
    the end; ``score`` is the model's.  A null text is empty: its end alone
    counts.  Words are in lower case (A-Z only).
    """
    work = Workspace(docs.sparkSession, "language-model")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    chunks = _chunks(texts, work)
    said = _said(chunks)
    buckets = said // GROUP_WORDS + 1
    # Each word said is counted four times: after, later, itself and in its context.
    least = 4 * said // COMMON_KEYS + 1
    answers = _requests(chunks, buckets).groupBy("bucket").applyInArrow(_answers(least), f"{_COUNTS}, totals array<long>")
    parts = min(PARTS, buckets)
    part = F.when(F.col("chunk").isNotNull(), F.pmod(F.xxhash64("chunk"), F.lit(parts)))
    answers = work.save_parts(answers.withColumn("part", part), "answers", "part")
    common = answers.where("part IS NULL").drop("totals", "part")
    common = [_dictionary(common.where(which).toArrow()) for which in (F.col("bucket") < buckets, F.col("bucket") >= buckets)]

    sums = answers.where("part IS NULL").select(F.posexplode("totals").alias("i", "n")).groupBy("i").agg(F.sum("n").alias("n"))
    totals = np.zeros(2 * CLASSES)
    for r in sums.collect():
        totals[r["i"]] = r["n"]
    usual, types = totals[:CLASSES], totals[CLASSES:]
    total = int(usual.sum())
    room = math.log10(total + int(types.sum()) + 1)
    # Each class has room for one unknown word, as the whole vocabulary has in the base score.
    sizes = np.log10(usual + types + 1)

    common = docs.sparkSession.sparkContext.broadcast(common)
    model = ClassModel(usual)
    schema = StructType([*chunks.drop("n_tokens", "slice").schema, *StructType.fromDDL(_LEARNED)])
    answered = []
    for i in range(parts):
        asked = chunks.where(F.col("slice") % parts == i).drop("n_tokens", "slice")
        told = answers.where(F.col("part") == i).drop("keys", "totals", "part")
        learned = asked.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(_learn(model, buckets, common), schema)
        with settings(docs.sparkSession, _WRITE_ONE):
            answered.append(work.save(learned, "answered"))
        work.discard("answers", folder=f"part={i}")
        for k in range(i, SLICES, parts):
            work.discard("chunks", folder=f"slice={k}")
    answered = reduce(DataFrame.union, answered)
    steps = answered.select("seen", F.posexplode("learned").alias("i", "value")).groupBy("i").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    learned = np.array([r["value"] / max(r["seen"], 1) for r in steps.orderBy("i").collect()], dtype=np.float32)
    if len(learned) and learned.any():
        model.weights, model.bias = learned[:FEATURES], learned[FEATURES:]

    schema = StructType([*chunks.schema["docs"].dataType.elementType]).add("n_known", "long").add("base_score", "double").add("score", "double")
    score = _with_answers(_score(model, buckets, common, sizes, room))
    with settings(docs.sparkSession, _READ_ONE):
        scores = work.save(answered.drop("learned", "seen").mapInArrow(score, schema), "scores")
    work.discard("chunks", "answers", "answered")
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
