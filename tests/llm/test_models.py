"""Fingerprints, quality labels and language model: invariants, plain counts and held-out accuracy."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm import language_model
from quayside.llm.language_model import count_contexts, score_documents
from quayside.llm.order_minhash import _PLACES, PLACE_BITS, _element, _with_numbers, fingerprint_text, likeness, with_fingerprint
from quayside.llm.quality import fit_field, keep_good, quality_report
from quayside.workspace import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_fingerprints_tell_copies_edits_and_new_orders_apart(spark, docs, no_docs):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    text, edited = " ".join(words), " ".join([*words[:390], "x", *words[391:]])
    moved = " ".join(words[200:] + words[:200])
    made = spark.createDataFrame([(text, other) for other in (text, edited, moved, "other words here")], "a string, b string")
    prints = with_fingerprint(with_fingerprint(made, "a", "fa"), "b", "fb")
    same, near, turned, far = (r[0] for r in prints.select(likeness("fa", "fb")).collect())
    assert same == 1 and near > 0.8 and far == 0 and turned < near
    found = with_fingerprint(docs, "text", "own").groupBy("text").agg(F.count_distinct(fingerprint_text("own")).alias("n"))
    assert {r["n"] for r in found.collect()} == {1}
    assert with_fingerprint(no_docs, "text", "own").collect() == []


def test_fingerprints_tell_how_often_a_text_repeats_itself(spark):
    rng = random.Random(4)
    # Invented passages.
    a, b = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(2))
    made = spark.createDataFrame([(f"{a} {a}", " ".join([a] * 5)), (f"{a} {b} {a} {b}", f"{a} {a} {b} {b}")], "a string, b string")
    prints = with_fingerprint(with_fingerprint(made, "a", "fa"), "b", "fb")
    number, order = (r[0] for r in prints.select(likeness("fa", "fb")).collect())
    assert number < 0.4 and order < 0.95


def test_occurrences_are_numbered_within_their_text(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("ab", k=n)) for n in (1, 2, 3, 4, 40, 3000)]
    made = spark.createDataFrame([(t,) for t in texts], "text string").select("text", F.transform(F.split("text", " "), lambda w, i: _element(F.xxhash64(w), i)).alias("e"))
    made = made.withColumn("e", F.sort_array("e"))
    for r in _with_numbers(made, "e", "again").collect():
        places = Counter(x & _PLACES for x in r["e"])
        assert places == Counter(range(len(r["text"].split())))
        assert len({x >> PLACE_BITS for x in r["e"]}) == len(r["e"]) and r["e"] == sorted(r["e"])


def test_base_counts_match_plain_counts(docs, rows):
    found = {r["doc_id"]: tuple(r)[1:7] for r in quality_report(docs, None).collect()}
    for i, text in rows:
        text = text or ""
        words = WORD.findall(text)
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert found[i] == (len(words), sum(map(len, words)), symbols, lines.total() - len(lines), len(repeated), failed)


def test_labeller_tells_menus_from_prose_it_has_not_seen(spark):
    rng = random.Random(5)

    def prose():
        return "\n".join(" ".join(rng.choices(["quiet", "river", "walked", "towards", "morning", "and", "the"], k=14)) + "." for _ in range(5))

    def menu():
        return "\n".join(f"HOME | {rng.randrange(999)} >> {rng.choice('ABC')}" for _ in range(12))

    made = spark.createDataFrame([(i, prose() if i % 2 else menu()) for i in range(120)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    field = fit_field(made, labels)
    kept = {r["doc_id"] for r in keep_good(made.where("doc_id >= 60"), field).collect()}
    assert kept == set(range(61, 120, 2))
    assert fit_field(made, labels.where("quality = 1")) is None


def test_labeller_learns_from_the_ends_of_long_documents(spark):
    rng = random.Random(6)

    def prose(n):
        return [" ".join(rng.choices(["quiet", "river", "walked", "towards", "morning", "and", "the"], k=14)) + "." for _ in range(n)]

    # Invented documents; rejected ones begin like the others and end in menus.
    menu = [f"HOME | {i} >> {i % 7}" for i in range(50)]
    made = [(i, "\n".join(prose(40) + ([] if i % 2 else menu))) for i in range(40)] + [(100, "\n".join(prose(9))), (101, "\n".join(menu[:20]))]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    field = fit_field(docs, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int"))
    assert [r["doc_id"] for r in keep_good(docs.where("doc_id >= 100"), field).collect()] == [100]


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(11)
    # Invented texts in which nouns and verbs take turns.
    nouns, verbs = ([f"{rng.choice('bcdfgk')}{i}{end}" for i in range(40)] for end in ("on", "et"))
    texts = [(i, " ".join(rng.choice(nouns if k % 2 else verbs) for k in range(60))) for i in range(300)]
    texts += [(300, None), (301, ""), (302, "Unseen WORDS")]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    found = score_documents(made, F.col("doc_id") % 5 == 2).collect()
    training = Counter()
    for i, text in texts:
        if i % 5 != 2:
            training.update([*(text or "").lower().split(), "\n"])
    room = training.total() + len(training) + 1
    for r in found:
        tokens = [*(dict(texts)[r["doc_id"]] or "").lower().split(), "\n"]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in training for t in tokens), training.total())
        assert math.isclose(r["base_score"], sum(math.log10((training[t] + 1) / room) for t in tokens), rel_tol=1e-9)
    held_out = [r for r in found if r["held_out"] and r["n_tokens"] > 10]
    assert sum(r["score"] for r in held_out) > 0.9 * sum(r["base_score"] for r in held_out)


def test_context_counts_keep_every_pair_of_words_apart(spark):
    # Invented words; more pairs than a table of some ten thousand places could tell apart.
    texts = [(" ".join(f"w{(i * k) % 401}" for k in range(400)), False) for i in range(1, 120)]
    pairs = set()
    for text, _ in texts:
        said = ["\n", "\n", *text.split()]
        pairs |= set(zip(said, said[1:]))
    made = spark.createDataFrame(texts, "text string, held_out boolean")
    assert len(pairs) > 40_000
    assert count_contexts(made, Workspace(spark, "test-contexts")).count() == len(pairs)


def test_language_model_in_many_chunks_has_the_counts_of_all(spark, monkeypatch):
    rng = random.Random(12)
    # Invented texts.
    made = [(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(rng.randrange(90)))) for i in range(400)]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(2)
    whole = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") % 5 == 2).collect()}
    for name, value in (("CHUNK_WORDS", 2000), ("GROUP_WORDS", 5000), ("COMMON_KEYS", 1000)):
        monkeypatch.setattr(language_model, name, value)
    found = score_documents(docs, F.col("doc_id") % 5 == 2).collect()
    assert len(found) == len(whole) == 400
    for r in found:
        one = whole[r["doc_id"]]
        assert tuple(r)[:5] == tuple(one)[:5] and math.isclose(r["base_score"], one["base_score"], rel_tol=1e-9)
        assert math.isclose(r["score"], one["score"], rel_tol=0.05)


def test_language_model_takes_few_bytes_for_each_word(spark, monkeypatch):
    rng = random.Random(13)
    # Invented texts in which hardly any pair of words occurs twice.
    made = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(1000))) for i in range(200)]
    sizes = {}

    def measured(save):
        def run(work, df, name, *column):
            saved = save(work, df, name, *column)
            sizes[name] = sizes.get(name, 0) + sum(os.path.getsize(f.removeprefix("file:")) for f in saved.inputFiles())
            return saved

        return run

    monkeypatch.setattr(Workspace, "save", measured(Workspace.save))
    monkeypatch.setattr(Workspace, "save_parts", measured(Workspace.save_parts))
    assert score_documents(spark.createDataFrame(made, "doc_id long, text string"), F.lit(False)).count() == 200
    assert sum(sizes.values()) < 10 * 200_000


def test_chunks_move_to_their_answers_once(spark, monkeypatch):
    # Invented texts; some are null or empty, and ids repeat.
    made = [(i // 2, None if i % 20 == 0 else "" if i % 20 == 1 else " ".join(f"w{i * k % 701}" for k in range(300))) for i in range(60)]
    for name, value in (("CHUNK_WORDS", 2000), ("GROUP_WORDS", 2000)):
        monkeypatch.setattr(language_model, name, value)
    plans, save = {}, Workspace.save

    def noted(work, df, name):
        plans.setdefault(name, []).append(df._jdf.queryExecution().executedPlan().toString())
        return save(work, df, name)

    monkeypatch.setattr(Workspace, "save", noted)
    found = score_documents(spark.createDataFrame(made, "doc_id long, text string"), F.lit(False)).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"]) for r in found) == Counter((i, *[len((text or "").split()) + 1] * 2) for i, text in made)
    assert len(plans["answered"]) == language_model.PARTS
    assert not any("Exchange" in plan for plan in plans["scores"])


def test_words_of_a_chunk_are_counted_in_little_memory():
    said = np.arange(200_000, dtype=np.uint32) % 100_000
    chunk = language_model.Chunk(
        np.append(np.arange(99_999, dtype=np.uint64), language_model._END_HASH), (np.arange(100_000) % 32).astype(np.uint8), said, np.array([0]), np.ones(len(said), bool)
    )
    tracemalloc.start()
    try:
        sizes, codes, counts = language_model._word_counts(chunk)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.sum() == 3 * len(said) and sizes.sum() == len(codes)
    assert peak < 120 * len(said)


def test_a_chunk_with_many_contexts_is_scored_in_little_memory():
    lm, buckets, none = language_model, 8, np.zeros(0, np.int64)
    words = np.append(np.arange(1999, dtype=np.uint64), lm._END_HASH)
    said = np.random.default_rng(14).integers(0, 1999, 400_000).astype(np.uint32)
    docs = pa.StructArray.from_arrays([pa.array([1]), pa.array([False]), pa.array([len(said)])], names=["doc_id", "held_out", "n_tokens"])
    classes = np.arange(2000).astype(np.uint8) % 32
    chunk = {"chunk": [0], "docs": pa.ListArray.from_arrays([0, 1], docs), "words": [lm._pack_sorted(words)], "classes": [lm._pack(classes)], "said": [lm._pack(said)]}
    last = np.concatenate([[1999], said[:-1]])
    before = np.concatenate([[1999], last[:-1]])
    contexts = np.unique(lm.mix(words[last] * np.uint64(0xD1342543DE82EF95) + words[before]) >> np.uint64(16))
    # No word or context has been counted.
    keys = [len(words), *np.bincount((contexts >> np.uint64(45)).astype(np.int64), minlength=buckets)]
    empty = lm._pack(np.zeros(0, np.uint8)), lm._pack(none)
    rows = [(0 if i == 0 else buckets + i - 1, 0, lm._pack(np.zeros(n, np.uint8)), *empty) for i, n in enumerate(keys)]
    answers = pa.table(dict(zip(("bucket", "chunk", "sizes", "codes", "counts"), map(list, zip(*rows)))))
    nothing = np.zeros(0, np.uint64), lm.Counts(none, none, none, none)
    score = lm._score(lm.ClassModel(np.ones(32)), buckets, SimpleNamespace(value=[nothing, nothing]), np.zeros(32), 1.0)
    tracemalloc.start()
    try:
        (found,) = score(pa.table(chunk), answers).to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found["n_known"] == 0 and math.isclose(found["score"], len(said) * math.log10(1 / 32), rel_tol=1e-4)
    assert peak < 95 * len(said)


def test_language_model_of_an_empty_table(no_docs):
    assert score_documents(no_docs, F.lit(False)).collect() == []
