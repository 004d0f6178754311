"""Pipeline stages on rows with odd values and with columns named like those that the stages add."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, row string, n_removed int, n_words string, spans string, document string, n_chars int"


@pytest.fixture(scope="module")
def made(spark):
    """Invented documents: 1 repeats a line of 0, 3 is a near copy of 2, and 5 shares a passage with 4."""
    rng = random.Random(12)

    def words(n):
        return [f"{rng.choice('bcdfgh')}{rng.randrange(10**5)}" for _ in range(n)]

    line, near, passage = " ".join(words(12)), words(200), " ".join(words(60))
    texts = [f"{line}\n{' '.join(words(9))}", f"{' '.join(words(9))}\n{line}", " ".join(near), " ".join([*near[:-1], "x"])]
    texts += [f"{' '.join(words(90))} {passage}", f"{passage} {' '.join(words(90))}", None, ""]
    rows = [(i, t, "r", 5, "w", "s", "d", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "alone", *rows[0][2:])], SCHEMA)


@pytest.mark.parametrize("stage", [pipeline.line_dedup, pipeline.near_dedup, pipeline.substring_dedup])
def test_stages_take_effect_and_keep_all_other_columns(spark, made, stage):
    found = stage(spark, made, "")
    assert found.columns == made.columns
    rows = found.collect()
    assert {tuple(r)[2:7] for r in rows} == {("r", 5, "w", "s", "d")}
    texts = {r["doc_id"]: r["text"] for r in rows}
    before = {r["doc_id"]: r["text"] for r in made.collect()}
    changed = {i for i in before if texts.get(i, "gone") != before[i]}
    assert changed >= {pipeline.line_dedup: {1}, pipeline.near_dedup: {3}, pipeline.substring_dedup: {4, 5}}[stage]
    assert not changed & {pipeline.line_dedup: {0, 2, 4}, pipeline.near_dedup: {0, 1, 2, 4, 5}, pipeline.substring_dedup: {None, 1}}[stage]
    assert {None, 6, 7} <= set(texts) and texts[None] == "alone"
    assert stage(spark, made.limit(0), "").collect() == []
