"""Passages that occur more than once in a corpus, found by counting the hashes of word windows.

Every sequence of ``WINDOW`` words is hashed, and the hashes are indexed in
blocks, each holding a range of them.  Windows whose hash occurs more than
once are repeated, and the stretches of words that they cover are the spans to
remove.  No window is skipped, so no repeated passage of ``WINDOW`` words is
missed.

Looking up every window would move as many bytes as the corpus has.  So a
coarse index of anchors comes first: an anchor is the sequence with the
smallest hash in its window, hence equal windows have equal anchors, and only
windows whose anchor occurs twice are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import Words, utf8, words
from quayside.workspace import Workspace

WINDOW = 35
ANCHOR_WORDS = 8
# Bytes of text whose sequences share one block of the index.
BLOCK_BYTES = 64 << 20

_ENTRIES = "block long, known boolean, rows binary, grams binary"
_FOUND = "row long, grams binary"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over the ``width`` values from each place on (fewer at the end)."""
    out, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        out[:-step] = pick(out[:-step], out[step:])
        have += step
    return out


def _anchors(part: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor hash (0 where none begins), and which words begin an anchor."""
    size = min(ANCHOR_WORDS, window)
    grams, _ = part.grams(size)
    width = window - size + 1
    left = np.repeat(part.bounds[1:], np.diff(part.bounds)) - np.arange(len(grams))
    least = np.where(left >= window, _sliding(grams, width, np.minimum), np.uint64(0))
    covering = _sliding(least[::-1], width, np.maximum)[::-1]
    return least, (covering == grams) & (covering > 0)


def _entries(rows: np.ndarray, grams: np.ndarray, blocks: int, turn: int) -> Iterator[dict]:
    """Index entries of one run of texts, packed by block.

    A sequence that repeats within the run is settled here: its texts get
    their answer as a ``known`` entry, spread over the blocks, and the index
    gets it once, without a text.  So a passage that very many texts share
    adds one entry per run to its block, not one per text.
    """
    order = np.argsort(grams, kind="stable")
    rows, grams = rows[order], grams[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = grams[1:] != grams[:-1]
    again = ~fresh
    again[:-1] |= ~fresh[1:]
    if again.any():
        yield {"block": turn % blocks, "known": True, "rows": rows[again].tobytes(), "grams": grams[again].tobytes()}
    rows = np.where(again, 0, rows)[fresh]
    grams = grams[fresh]
    block = (grams >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(block, prepend=block[:1] + np.uint64(1)))
    for begin, end in zip(cuts, [*cuts[1:], len(grams)]):
        own = np.argsort(rows[begin:end], kind="stable") + begin
        yield {"block": int(block[begin]), "known": False, "rows": rows[own].tobytes(), "grams": grams[own].tobytes()}


def _packed(entries: list[dict]) -> pa.RecordBatch:
    schema = pa.schema([("block", pa.int64()), ("known", pa.bool_()), ("rows", pa.binary()), ("grams", pa.binary())])
    return pa.RecordBatch.from_pylist(entries, schema=schema)


def _spread(batch: pa.RecordBatch, part: Words) -> np.ndarray:
    """The row key of every word of ``part``."""
    keys = batch["row"].to_numpy(zero_copy_only=False)[part.first : part.first + len(part.bounds) - 1]
    return np.repeat(keys, np.diff(part.bounds))


def _repeated(batch: pa.RecordBatch, part: Words) -> np.ndarray:
    """All sequences known to repeat that the index returned for the texts of ``part``."""
    lists = batch["found"].slice(part.first, len(part.bounds) - 1).to_pylist()
    return np.unique(np.frombuffer(b"".join(x for found in lists for x in found or ()), np.uint64))


def _index_anchors(window: int, blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            for part in words(batch["text"]):
                grams, _ = part.grams(min(ANCHOR_WORDS, window))
                _, chosen = _anchors(part, window)
                turn += 1
                yield _packed(list(_entries(_spread(batch, part)[chosen], grams[chosen], blocks, turn)))

    return run


def _index_windows(window: int, blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            for part in words(batch["text"]):
                least, _ = _anchors(part, window)
                likely = np.isin(least, _repeated(batch, part)) & (least > 0)
                turn += 1
                yield _packed(list(_entries(_spread(batch, part)[likely], part.grams(window)[0][likely], blocks, turn)))

    return run


def _match(table: pa.Table) -> pa.Table:
    """Answer one block of the index: per text, its sequences that occur more than once."""
    known = table["known"].to_numpy()
    packed = [(np.frombuffer(r, np.int64), np.frombuffer(g, np.uint64)) for r, g in zip(table["rows"].to_pylist(), table["grams"].to_pylist())]
    rows, grams = (np.concatenate([p[i] for p, k in zip(packed, known) if not k] or [np.zeros(0, t)]) for i, t in ((0, np.int64), (1, np.uint64)))
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    found = (counts[which] > 1) & (rows != 0)
    rows = np.concatenate([rows[found], *(p[0] for p, k in zip(packed, known) if k)])
    grams = np.concatenate([grams[found], *(p[1] for p, k in zip(packed, known) if k)])
    order = np.argsort(rows, kind="stable")
    rows, grams = rows[order], grams[order]
    cuts = np.flatnonzero(np.diff(rows, prepend=rows[:1] - 1))
    lists = [grams[begin:end].tobytes() for begin, end in zip(cuts, [*cuts[1:], len(rows)])]
    return pa.table({"row": pa.array(rows[cuts], pa.int64()), "grams": pa.array(lists, pa.binary())})


def _stretches(found: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches of words covered by windows that were found."""
    edge = np.zeros(len(found) + window + 1, dtype=np.int64)
    at = np.flatnonzero(found)
    edge[at] += 1
    edge[at + window] -= 1
    inside = np.cumsum(edge) > 0
    turns = np.flatnonzero(np.diff(inside, prepend=False))
    return turns[::2], turns[1::2]


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            texts, counts, removed, spans = batch["text"].to_pylist(), [], [], []
            for part in words(batch["text"]):
                grams, inside = part.grams(window)
                begins, ends = _stretches(np.isin(grams, _repeated(batch, part)) & inside, window)
                counts += np.diff(part.bounds).tolist()
                # Windows never cross texts, but the stretches of two texts in a row may touch.
                cuts = part.bounds[1:-1]
                split = cuts[(np.searchsorted(begins, cuts, "left") - np.searchsorted(ends, cuts, "right")) > 0]
                begins, ends = np.sort(np.concatenate([begins, split])), np.sort(np.concatenate([ends, split]))
                first, last = np.searchsorted(begins, part.bounds[:-1]), np.searchsorted(begins, part.bounds[1:])
                for i in range(len(part.bounds) - 1):
                    own = [(int(b), int(e)) for b, e in zip(begins[first[i] : last[i]], ends[first[i] : last[i]]) if b < e]
                    removed.append(sum(e - b for b, e in own))
                    spans.append([{"start": b - int(part.bounds[i]), "length": e - b} for b, e in own])
                    if own:
                        end = offsets[part.first + i + 1]
                        at, kept = offsets[part.first + i], []
                        for b, e in own:
                            kept.append(data[at : part.starts[b]].tobytes())
                            at = part.starts[e] if e < part.bounds[i + 1] else end
                        texts[part.first + i] = b"".join([*kept, data[at:end].tobytes()]).decode()
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64())}
            new |= {"n_removed": pa.array(removed, pa.int64()), "spans": pa.array(spans, kind)}
            kept = {c: batch[c] for c in batch.schema.names if c not in ("text", "found")}
            yield pa.RecordBatch.from_pydict(kept | new)

    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with its text cleaned, and ``n_words``, ``n_removed`` and ``spans``.

    A word goes if ``window`` consecutive words around it begin anywhere else
    too, in the same text or another; all copies go, the first included.
    ``spans`` gives start and length, in words, of what went; ``text`` is what
    stays, with its white space.  A null text has no words and stays null, and
    a text shorter than the window stays whole.  A row that is repeated counts
    as another text.  The new columns replace columns so named.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-total // BLOCK_BYTES))

    def looked_up(entries: DataFrame, name: str) -> DataFrame:
        """What the index holds twice, per row."""
        found = entries.groupBy("block").applyInArrow(_match, _FOUND)
        return work.save(found.groupBy("row").agg(F.collect_list("grams").alias("found")), name)

    anchors = looked_up(texts.select("row", "text").mapInArrow(_index_anchors(window, blocks), _ENTRIES), "anchors")
    likely = texts.join(anchors, "row")
    windows = looked_up(likely.mapInArrow(_index_windows(window, blocks), _ENTRIES), "windows")

    others = [c for c in docs.columns if c not in (text_column, "n_words", "n_removed", "spans")]
    whole = docs.select(F.xxhash64(id_column, text_column).alias("__row"), F.struct(*others).alias("others"), F.col(text_column).alias("text"))
    whole = whole.join(windows.withColumnRenamed("row", "__row"), "__row", "left").drop("__row")
    kind = whole.schema["others"].dataType.simpleString()
    spans = "array<struct<start: long, length: long>>"
    cleaned = whole.mapInArrow(_remove(window), f"others {kind}, text string, n_words long, n_removed long, spans {spans}")
    return cleaned.select("others.*", F.col("text").alias(text_column), "n_words", "n_removed", "spans")
