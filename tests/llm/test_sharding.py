"""Sharding: equal texts stay together, bytes are balanced, places have no gaps."""

import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

from quayside.llm.sharding import differencing, read_shards, write_shards


def sums(sizes, parts):
    out = [0] * parts
    for size, part in zip(sizes, differencing(sizes, parts)):
        out[part] += size
    return out


def test_differencing_known_and_odd_cases():
    # The textbook case: the best split is 15 and 15, differencing reaches 14 and 16.
    assert sorted(sums([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert differencing([], 3) == [] and differencing([5], 1) == [0]
    assert sorted(sums([100, 1, 1, 1], 4)) == [1, 1, 1, 100]
    rng = random.Random(1)
    for _ in range(30):
        sizes = [rng.randint(1, 40) for _ in range(7)]
        best = min(max(sum(s for s, p in zip(sizes, chosen) if p == k) for k in range(3)) for chosen in product(range(3), repeat=7))
        assert best <= max(sums(sizes, 3)) <= best * 4 / 3
    sizes = [rng.randint(1, 10**6) for _ in range(5000)]
    assert max(sums(sizes, 16)) - min(sums(sizes, 16)) < 1000


def test_shards_hold_every_document_once(spark, docs, rows, scratch):
    rows = sorted((i, text, "r", "w") for i, text in rows)
    found = write_shards(docs, f"{scratch}/shards", shards=5).collect()
    assert sorted(tuple(r["document"]) for r in found) == rows
    shards, slots = defaultdict(set), defaultdict(list)
    for r in found:
        shards[r["document"]["text"] or ""].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert read_shards(spark, f"{scratch}/shards").count() == len(rows)


def test_a_text_with_a_third_of_all_bytes_leaves_the_other_shards_balanced(spark, scratch):
    # Invented texts: one has 400 copies, and columns are named like those that sharding adds.
    texts = ["x" * 99] * 400 + [f"{i:099}" for i in range(800)] + [None, ""]
    made = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, shard int, slot int")
    found = write_shards(made, f"{scratch}/shards", shards=6)
    counts = {r["shard"]: r["count"] for r in found.groupBy("shard").count().collect()}
    assert sorted(counts.values())[-1] == 400 and min(counts.values()) >= 160
    assert {tuple(r)[:2] for r in found.select("document.shard", "document.slot").collect()} == {(1, 2)}


def test_each_task_writes_its_own_file_of_every_shard(spark, scratch):
    # Invented texts; some are null or empty, and ids repeat.
    made = [(i // 3, None if i % 50 == 0 else "" if i % 50 == 1 else f"text {i % 150}") for i in range(600)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(made, 4), "doc_id long, text string")
    found = write_shards(docs, f"{scratch}/shards", shards=3).collect()
    files = [list(Path(scratch, "shards", f"shard={k}").glob("part-*.parquet")) for k in range(3)]
    assert [len(f) for f in files] == [4, 4, 4]
    assert Counter(tuple(r["document"]) for r in found) == Counter(made)
    for k in range(3):
        assert sorted(r["slot"] for r in found if r["shard"] == k) == list(range(sum(r["shard"] == k for r in found)))
    assert len({(r["document"]["text"] or "", r["shard"]) for r in found}) == len({text or "" for _, text in made})


def test_many_shards_get_few_files(spark, scratch):
    # Invented texts.
    docs = spark.createDataFrame(spark.sparkContext.parallelize([(f"text {i}",) for i in range(800)], 4), "text string")
    assert write_shards(docs, f"{scratch}/shards", shards=20).count() == 800
    assert len(list(Path(scratch, "shards").glob("*/part-*.parquet"))) < 80


def test_no_documents(no_docs, scratch):
    assert write_shards(no_docs, f"{scratch}/shards").collect() == []
