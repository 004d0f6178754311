import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_near_dedup_keeps_different_texts_without_an_id_or_under_one(spark):
    # Invented texts: three differ, the others nearly equal the first or repeat it.
    text, other, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    near = f"{text} more"
    rows = [(None, text), (None, text), (None, near), (None, other), (5, third), (5, "a short text of its own"), (6, f"{other} more"), (None, "one more text")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.near_dedup(spark, made, "").collect()]
    first = [r for r in kept if r in ((None, text), (None, near))]
    assert len(first) == 1
    assert sorted((r for r in kept if r not in first), key=str) == sorted(rows[4:], key=str)


def test_stages_carry_each_text_once(spark):
    made = spark.createDataFrame([(1, "a text", "en")], "doc_id long, text string, lang string")
    assert corpus_pipeline._packed(made).schema["document"].dataType.names == ["doc_id", "lang"]
