"""Packing of tokenised documents into sequences of fixed length by minimum bin slack.

Only lengths matter for packing, and there are no more different lengths than
a sequence has tokens.  So the plan is made from the count of pieces of each
length, whatever the corpus size: for the longest piece left, a subset-sum
over a bitset finds the combination of lengths that fills the sequence best,
and that combination is used as often as its lengths last.  The pieces then
look up their places by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.byte_bpe import encoder
from quayside.workspace import Workspace

SEQUENCE_TOKENS = 1024
END_ID = 2


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The lengths, each used as often as there are pieces at most, whose sum comes closest to ``room``."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:
            used[length] += 1
            total -= length
    return used


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences each of them fills; every piece is used once."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        others = {**left, longest: left[longest] - 1}
        used = fullest(others, capacity - longest) + Counter([longest])
        times = min(left[n] // k for n, k in used.items())
        plan.append((sorted(used.elements(), reverse=True), times))
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """Per length, columns of: first rank, first sequence and offset of each run of places."""
    taken, runs, sequence = Counter(), defaultdict(list), 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            runs[n].append((taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return {n: np.array(r, dtype=np.int64).T for n, r in runs.items()}


def _pieces(source: str, capacity: int, end_id: int):
    """Cut each document's ids; only its first piece may be short.  ``place`` counts equal lengths within a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, part = encoder(source).encode, Counter(), TaskContext.get().partitionId()
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for i, text in enumerate(batch["text"].to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % capacity + 1
                for piece in range(-(-total // capacity)):
                    n = stop - start
                    own = ids[4 * start : 4 * stop]
                    rows.append((i, piece, start, n, zlib.crc32(own), part, seen[n], own))
                    seen[n] += 1
                    start, stop = stop, stop + capacity
            columns = list(zip(*rows)) or [()] * 8
            numbers = [pa.array(c, pa.int64()) for c in columns[1:7]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(columns[0], pa.int64())), *numbers, pa.array(columns[7], pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place", "ids"],
            )

    return run


def pack(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID, with_ids: bool = False,
) -> DataFrame:
    """Per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, if asked for, ``ids``.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file.  A
    document is its text's ids and ``end_id``; a null text is empty, so each
    row gives at least one piece.  Documents longer than ``capacity`` are cut.
    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    work = Workspace(docs.sparkSession, "packing")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    numbers = "piece long, start long, length long, ids_crc32 long, part long, place long"
    pieces = texts.mapInArrow(_pieces(tokenizer, capacity, end_id), f"doc_id {kind}, {numbers}, ids binary")
    pieces = work.save(pieces if with_ids else pieces.drop("ids"), "pieces")

    counts = pieces.groupBy("length", "part").count()
    places = _places(plan_bins({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    # Spark knows the size of a saved table, so it sends this small one to the pieces and does not shuffle their ids.
    befores = work.save(counts.select("length", "part", before.alias("before")), "befores")
    ranked = pieces.join(befores, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("place")).drop("before", "place", "part")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            found = np.zeros((2, len(rank)), dtype=np.int64)
            for n in np.unique(length):
                own = np.flatnonzero(length == n)
                first, sequence, offset = places[int(n)]
                run = np.searchsorted(first, rank[own], side="right") - 1
                found[:, own] = sequence[run] + rank[own] - first[run], offset[run]
            kept = [batch[c] for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found)], names=[*columns, "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.select(columns).schema)
    packed = ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
    return packed.withColumn("piece", F.col("piece").cast("int"))
