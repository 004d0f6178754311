"""Quality rules: base counts of a text, and a line labeller that tells content from boilerplate.

The labeller is a linear-chain conditional random field with two labels.  Each
line with a word gets a label by Viterbi decoding, and a document stays if
enough of its words lie in content lines.  The field is trained on the lines
of labelled documents; a labelled document has no labels for its lines, so
lines of rejected documents that look like accepted ones count as content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import Words, mix, utf8, words

# Labelled documents that the field is trained on, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 1500
# Training cuts documents into runs of so many lines, which all count, so that a long one doesn't pad the others.
RUN_LINES = 32
CONTENT_SHARE = 0.5
MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _byte_classes() -> np.ndarray:
    """For each byte value, one column each: code point in a word, symbol, capital, digit, other mark, letter."""
    value = np.arange(256)

    def letter(a: str, z: str) -> np.ndarray:
        return (value >= ord(a)) & (value <= ord(z))

    space = (value == 32) | ((value >= 9) & (value <= 13))
    symbol = np.isin(value, np.frombuffer(SYMBOLS, np.uint8))
    letters = letter("a", "z") | letter("A", "Z") | (value >= 192)
    digit = letter("0", "9")
    starts = ((value < 128) | (value >= 192)) & ~space
    return np.stack([starts, symbol, letter("A", "Z"), digit, starts & ~(symbol | letters | digit), letters], axis=1)


_CLASSES = _byte_classes()


@dataclass
class Field:
    """Weights of the random field: of line features per label, and of each label after each."""

    emit: np.ndarray
    move: np.ndarray


def _repeat_words(part: Words) -> np.ndarray:
    """Per text, the words in windows that occur twice or more in it."""
    grams, inside = part.grams(REPEAT_WORDS)
    owner = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
    own = mix(grams ^ mix(owner.astype(np.uint64)))[inside]
    _, which, counts = np.unique(own, return_inverse=True, return_counts=True)
    edge = np.zeros(len(grams) + REPEAT_WORDS + 1, dtype=np.int64)
    at = np.flatnonzero(inside)[counts[which] > 1]
    edge[at] += 1
    edge[at + REPEAT_WORDS] -= 1
    return np.bincount(owner[np.cumsum(edge)[: len(grams)] > 0], minlength=len(part.bounds) - 1)


@dataclass
class Measured:
    """Base counts of a run of texts, and the features of their lines with a word."""

    counts: np.ndarray  # one row per text, in the order of COUNTS
    features: np.ndarray
    line_words: np.ndarray
    bounds: np.ndarray  # line offsets of the texts


def measure(column: pa.Array) -> Iterator[Measured]:
    data, offsets = utf8(column)
    for part in words(column):
        n = len(part.bounds) - 1
        begin = offsets[part.first : part.first + n + 1]
        text = data[begin[0] : begin[-1]]
        breaks = np.flatnonzero(text == 10) + 1
        starts = np.union1d(breaks, begin[:-1] - begin[0])
        starts = starts[starts < len(text)]
        line_words = np.diff(np.searchsorted(part.starts - begin[0], np.append(starts, len(text))))
        if len(starts):
            classes = np.stack([np.add.reduceat(c[text], starts, dtype=np.int64) for c in _CLASSES.T], axis=1)
        else:
            classes = np.zeros((0, _CLASSES.shape[1]), np.int64)
        bounds = np.searchsorted(starts, begin - begin[0])
        total = np.concatenate([np.zeros((1, classes.shape[1]), np.int64), np.cumsum(classes, axis=0)])
        per_text = total[bounds[1:]] - total[bounds[:-1]]

        repeated = np.zeros(len(starts), dtype=bool)
        ends = np.append(starts[1:], len(text))
        buffer = text.tobytes()
        for i in range(n):
            seen = set()
            for k in range(bounds[i], bounds[i + 1]):
                if line_words[k]:
                    line = buffer[starts[k] : ends[k]].removesuffix(b"\n")
                    repeated[k] = line in seen
                    seen.add(line)
        held = line_words > 0
        dup_lines = np.bincount(np.repeat(np.arange(n), np.diff(bounds))[repeated], minlength=n)
        counts = np.stack([np.diff(part.bounds), per_text[:, 0], per_text[:, 1], dup_lines, _repeat_words(part)], axis=1)

        shares = classes[held] / np.maximum(classes[held, :1], 1)
        size = np.log1p(line_words[held]) / 4
        width = np.minimum(classes[held, 0] / np.maximum(line_words[held], 1), 20) / 10
        features = np.column_stack([np.ones(held.sum()), size, width, shares[:, 1:], repeated[held]])
        kept = np.concatenate([[0], np.cumsum(held)])
        yield Measured(counts, features, line_words[held], kept[bounds])


def _likelihood_gradient(field: Field, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed less expected features and moves, by forward and backward sums over padded sequences."""
    n, length, _ = x.shape
    score = x @ field.emit.T
    ahead, back = np.zeros((length, n, 2)), np.zeros((length, n, 2))
    ahead[0] = score[:, 0]
    for t in range(1, length):
        step = np.logaddexp.reduce(ahead[t - 1][:, :, None] + field.move, axis=1) + score[:, t]
        ahead[t] = np.where(real[:, t, None], step, ahead[t - 1])
    for t in range(length - 2, -1, -1):
        step = np.logaddexp.reduce(field.move + (score[:, t + 1] + back[t + 1])[:, None, :], axis=2)
        back[t] = np.where(real[:, t + 1, None], step, 0)
    norm = np.logaddexp.reduce(ahead[-1], axis=1)
    label = np.exp(ahead + back - norm[:, None]).transpose(1, 0, 2) * real[..., None]
    wanted = np.eye(2)[y] * real[..., None]
    emit = np.einsum("ntl,ntf->lf", wanted - label, x)
    move = np.zeros((2, 2))
    for t in range(1, length):
        pair = np.exp(ahead[t - 1][:, :, None] + field.move + (score[:, t] + back[t])[:, None, :] - norm[:, None, None])
        move += ((wanted[:, t - 1, :, None] * wanted[:, t, None, :] - pair) * real[:, t, None, None]).sum(axis=0)
    return emit, move


def train(sequences: list[np.ndarray], labels: list[int], steps: int = 80) -> Field:
    """Fit the field to the line features of documents labelled 0 or 1."""
    length = max(map(len, sequences))
    x = np.zeros((len(sequences), length, sequences[0].shape[1]))
    real = np.zeros(x.shape[:2], dtype=bool)
    for i, lines in enumerate(sequences):
        x[i, : len(lines)], real[i, : len(lines)] = lines, True
    accepted = np.array(labels)[:, None]
    y = np.repeat(accepted, length, axis=1)
    field = Field(np.zeros((2, x.shape[2])), np.zeros((2, 2)))
    for chained in (False, True):
        speed = [np.zeros_like(field.emit), np.zeros_like(field.move)]
        for _ in range(steps):
            for i, (weights, slope) in enumerate(zip((field.emit, field.move), _likelihood_gradient(field, x, y, real))):
                if i == 0 or chained:
                    speed[i] = 0.9 * speed[i] + slope / real.sum() - 1e-4 * weights
                    weights += speed[i]
        score = x @ field.emit.T
        y = np.where(accepted == 1, 1, (score[..., 1] > score[..., 0]).astype(int))
    return field


def viterbi(field: Field, features: np.ndarray) -> np.ndarray:
    """The most likely labels of one document's lines."""
    score = (features @ field.emit.T).tolist()
    (m00, m01), (m10, m11) = field.move.tolist()
    a = b = 0.0
    came = []
    for i, (s0, s1) in enumerate(score):
        if i:
            from0, from1 = a + m00 >= b + m10, a + m01 > b + m11
            came.append((0 if from0 else 1, 0 if from1 else 1))
            a, b = (a + m00 if from0 else b + m10) + s0, (a + m01 if from1 else b + m11) + s1
        else:
            a, b = s0, s1
    label = int(b >= a)
    out = [label]
    for step in reversed(came):
        label = step[label]
        out.append(label)
    return np.array(out[::-1])


def fit_field(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Field | None:
    """Train on at most ``TRAINING_DOCUMENTS`` of the documents that ``labels(doc_id, quality)`` covers.

    Their texts count whole.  None if there are no labelled documents of both
    kinds; then only the base counts decide.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).join(F.broadcast(sample), "doc_id")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [m.features[a:b] for m in measure(batch["text"]) for a, b in zip(m.bounds, m.bounds[1:])]
            packed = pa.array([x.astype(np.float64).tobytes() for x in own], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.string()), batch["quality"].cast(pa.int32()), packed], names=["id", "quality", "lines"])

    rows = texts.mapInArrow(lines, "id string, quality int, lines binary").where("length(lines) > 0").collect()
    rows.sort(key=lambda r: (r["id"], r["lines"]))
    if len({r["quality"] for r in rows}) < 2:
        return None
    width = next(measure(pa.array(["a"]))).features.shape[1]
    runs, accepted = [], []
    for r in rows:
        own = np.frombuffer(r["lines"]).reshape(-1, width)
        runs += [own[i : i + RUN_LINES] for i in range(0, len(own), RUN_LINES)]
        accepted += [int(r["quality"] > 0)] * (len(runs) - len(accepted))
    return train(runs, accepted)


def _verdicts(column: pa.Array, field: Field | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Base counts, whether they fail the base rules, and the share of words in content lines, per text."""
    counts, shares = [], []
    for part in measure(column):
        counts.append(part.counts)
        for a, b in zip(part.bounds, part.bounds[1:]):
            if a == b or field is None:
                shares.append(float(a < b))
            else:
                own = part.line_words[a:b]
                shares.append(float(own[viterbi(field, part.features[a:b]) == 1].sum() / own.sum()))
    counts = np.concatenate(counts) if counts else np.zeros((0, len(COUNTS)), np.int64)
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
    return counts, failed, np.array(shares)


def quality_report(docs: DataFrame, field: Field | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the base counts, ``base_failed``, ``content_share`` and ``kept``.

    A document fails the base rules if it has fewer than 20 words or more than
    30 percent of them lie in repeated windows of eight; a null text has no
    words.  It stays if it passes them and half of its words at least lie in
    content lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, shares = _verdicts(batch["text"], field)
            kept = ~failed & (shares >= CONTENT_SHARE)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, counts.T.astype(np.int64)), pa.array(failed), pa.array(shares, pa.float64()), pa.array(kept)],
                names=["doc_id", *COUNTS, "base_failed", "content_share", "kept"],
            )

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in COUNTS)
    return texts.mapInArrow(run, f"doc_id {kind}, {longs}, base_failed boolean, content_share double, kept boolean")


def keep_good(docs: DataFrame, field: Field | None, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`quality_report` would keep, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, failed, shares = _verdicts(batch[text_column], field)
            yield batch.filter(pa.array(~failed & (shares >= CONTENT_SHARE)))

    return docs.mapInArrow(run, docs.schema)
