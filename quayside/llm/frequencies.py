"""Corpus-wide token counts, and sums over each document's tokens of a value that a table holds.

A join of every document's tokens with the table would move more bytes than
the corpus has.  The commonest tokens make up most of them, so these are
looked up in a dictionary of bounded size that every task gets; only the
others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.workspace import Workspace

Tokens = Callable[[str], Iterable[bytes]]

# Tokens that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 400_000
# Bounds of the dictionary: its tokens, and the bytes of each of them.
COMMON_TOKENS = 300_000
COMMON_BYTES = 64


def token_counts(texts: DataFrame, tokens: Tokens) -> DataFrame:
    """``(token, n)``: how often each token occurs in all of ``texts(text)``."""

    def packed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["token", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text.as_py() or ""))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield packed(counts)
                    counts.clear()
        yield packed(counts)

    return texts.select("text").mapInArrow(run, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _common(table: DataFrame) -> dict[bytes, float]:
    """Values of the most frequent tokens, at most ``COMMON_TOKENS`` of them."""
    short = table.where(F.octet_length("token") <= COMMON_BYTES)
    sizes = short.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, None
    for size in sizes:
        total += size["count"]
        if total > COMMON_TOKENS:
            break
        least = 2 ** size["power"]
    if least is None:
        return {}
    found = short.where(F.col("n") >= least).select("token", "value").toArrow()
    return dict(zip(found["token"].to_pylist(), found["value"].to_pylist()))


def document_sums(texts: DataFrame, tokens: Tokens, table: DataFrame, missing: float, work: Workspace) -> DataFrame:
    """The other columns of ``texts(text, ...)`` with ``n_tokens``, ``n_known`` and ``total``.

    ``table(token, n, value)`` has each token once.  ``total`` adds up the
    values of a document's tokens, each as often as it occurs; a token that the
    table lacks counts as ``missing`` and not as known.
    """
    common = texts.sparkSession.sparkContext.broadcast(_common(table))
    others = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, uid = common.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            counts, known, totals, rare = [], [], [], []
            for text in batch["text"]:
                here, total, rest = 0, 0.0, []
                found = Counter(tokens(text.as_py() or ""))
                for token, n in found.items():
                    value = values.get(token)
                    if value is None:
                        rest.append((token, n))
                    else:
                        here += n
                        total += n * value
                counts.append(found.total())
                known.append(here)
                totals.append(total)
                rare.append(rest)
            kind = pa.map_(pa.binary(), pa.int64())
            new = {"n_tokens": pa.array(counts, pa.int64()), "n_common": pa.array(known, pa.int64()), "common": pa.array(totals, pa.float64())}
            new |= {"rare": pa.array(rare, kind), "uid": pa.array(range(uid, uid + len(counts)), pa.int64())}
            uid += len(counts)
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in others} | new)

    schema = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in others)
    counted = texts.select(*others, "text").mapInArrow(run, f"{schema}, n_tokens long, n_common long, common double, rare map<binary, long>, uid long")
    counted = work.save(counted, "counted")
    rare = counted.select("uid", F.explode("rare").alias("token", "times")).join(table.select("token", "value"), "token", "left")
    known = F.when(F.col("value").isNull(), 0).otherwise(F.col("times"))
    sums = rare.groupBy("uid").agg(
        F.sum(known).alias("n_rare"), F.sum(F.col("times") * F.coalesce("value", F.lit(missing))).alias("rare_total")
    )
    joined = counted.drop("rare").join(sums, "uid", "left")
    return joined.select(
        *others, "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("common") + F.coalesce("rare_total", F.lit(0.0))).alias("total"),
    )
