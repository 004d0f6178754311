"""Sharding of documents by bytes, with equal texts together, by Karmarkar-Karp differencing.

Only sizes matter for the plan.  A group of equal texts can't be divided.  Large
groups are planned one by one; small ones are first thrown together by a hash
of their text, so the plan has a bounded number of items, however many texts
there are.  Every item begins as a partition of its own, with all its bytes in
one shard.  The two partitions with the largest spread are combined again and
again, the fullest shard of one with the emptiest of the other, until one is left.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.sinks.files import write_dataset
from quayside.workspace import Workspace, settings

SHARDS = 16
# A group is planned on its own if it has more than 1 / ITEMS of all bytes.
ITEMS = 16384
# Up to so many names of files, the row counts behind them are sent to every task, which spares moving the texts.
BROADCAST_FILES = 100_000


def differencing(sizes: list[int], parts: int) -> list[int]:
    """The part (from 0) that each of the ``sizes`` goes to, so that the parts' sums come close to each other."""
    # A partition is its sums, falling, less the smallest one, and the items behind each sum as a tree of pairs.
    heap = [(-size, i, [size] + [0] * (parts - 1), [i] + [None] * (parts - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, sums, items = heapq.heappop(heap)
        _, _, others, more = heap[0]
        joined = sorted(((a + b, k) for k, (a, b) in enumerate(zip(sums, reversed(others)))), reverse=True)
        least = joined[-1][0]
        trees = [(items[k], more[-1 - k]) for _, k in joined]
        heapq.heapreplace(heap, (least - joined[0][0], i, [s - least for s, _ in joined], trees))
    chosen = [0] * len(sizes)
    for part, tree in enumerate(heap[0][3] if heap else []):
        left = [tree]
        while left:
            node = left.pop()
            if isinstance(node, tuple):
                left += node
            elif node is not None:
                chosen[node] = part
    return chosen


def _content(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def document_bytes(text: Column) -> Column:
    """Size of a document: its text in UTF-8 and one byte that ends it."""
    return F.octet_length(_content(text)).cast("long") + 1


def with_shard(docs: DataFrame, text_column: str = "text", shards: int = SHARDS) -> DataFrame:
    """Each row of ``docs`` as ``document``, and its ``shard``, from 0.

    Equal texts share a shard; a null text is an empty one.  One group may have
    more bytes than a shard should; then it has a shard for itself, as far as
    the others allow.
    """
    key = F.xxhash64(_content(F.col(text_column)))
    groups = docs.groupBy(key.alias("key")).agg(F.sum(document_bytes(F.col(text_column))).alias("bytes"))
    groups = Workspace(docs.sparkSession, "sharding").save(groups, "groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = F.col("bytes") > total // ITEMS
    # A small group's item is one of ITEMS hash values; no more than that many groups are large.
    item = F.struct(large.alias("alone"), F.when(large, F.col("key")).otherwise(F.pmod("key", F.lit(ITEMS))).alias("number"))
    items = sorted(tuple(r) for r in groups.groupBy(item.alias("item")).agg(F.sum("bytes")).select("item.*", "sum(bytes)").collect())
    plan = [(alone, number, shard) for (alone, number, _), shard in zip(items, differencing([i[2] for i in items], shards))]
    spark = docs.sparkSession

    def looked_up(alone: bool, name: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame([p[1:] for p in plan if p[0] == alone], f"{name} long, {name}_shard int"))

    rows = docs.select(F.struct(*docs.columns).alias("document"), key.alias("alone"), F.pmod(key, F.lit(ITEMS)).alias("shared"))
    rows = rows.join(looked_up(True, "alone"), "alone", "left").join(looked_up(False, "shared"), "shared", "left")
    return rows.select("document", F.coalesce("alone_shard", "shared_shard").alias("shard"))


def write_shards(docs: DataFrame, path: str, text_column: str = "text", shards: int = SHARDS) -> DataFrame:
    """Write ``docs`` to one folder per shard and return :func:`read_shards` of them.

    Each task writes a file for every shard, which spares a shuffle of all texts.
    With more than ``SHARDS`` of them these files would be too small, so the texts are shuffled.
    """
    sharded = with_shard(docs, text_column, shards)
    # With a writer for each shard, a task needn't sort its texts.
    with settings(docs.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(SHARDS)}):
        write_dataset(sharded, path, "parquet", mode="error", partition_by=["shard"], balance=shards > SHARDS)
    return read_shards(docs.sparkSession, path, sharded.schema)


def read_shards(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Documents of written shards as ``document, shard, slot``; ``slot`` is the place in the shard, from 0.

    A place is the row's place in its file, after the rows of the shard's files
    before it.  ``schema`` is needed only if there may be no file.
    """
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    rows = rows.select("document", "shard", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = rows.groupBy("shard", "file").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("file")) - F.col("count")
    # A task gives its files in all shards the same name, so there are far fewer names than files.
    files = files.select("file", F.struct("shard", before.alias("rows")).alias("before"))
    files = files.groupBy("file").agg(F.map_from_entries(F.collect_list("before")).alias("before"))
    files = Workspace(spark, "shard-files").save(files, "files")
    if files.count() <= BROADCAST_FILES:
        files = F.broadcast(files)
    return rows.join(files, "file").select("document", "shard", (F.col("before")[F.col("shard")] + F.col("place")).alias("slot"))
