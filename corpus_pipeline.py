"""From raw documents to packed training sequences: filter, deduplicate three times, pack.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that
the next one works on; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.line_dedup import remove_repeated_lines
from quayside.llm.near_duplicates import near_duplicates
from quayside.llm.packing import pack
from quayside.llm.quality import fit_field, keep_good
from quayside.llm.repeated_passages import remove_repeated_passages
from quayside.llm.tokenizer_files import tokenizer_source
from quayside.workspace import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and consist of content lines for the most part."""
    return keep_good(docs, fit_field(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text of ``docs``, and the row without its text as ``document``, so that no column clashes with one that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _unpacked(columns: list[str]) -> list[Column]:
    """The ``columns`` that :func:`_packed` put together."""
    return [F.col("text" if c == "text" else f"document.`{c}`").alias(c) for c in columns]


def _cleaned(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the texts of ``changed``; those that lost their last word are left out."""
    changed = changed.where("n_removed = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    cleaned = changed.select(*_unpacked(docs.columns))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier line repeats; one with no line left goes."""
    return _cleaned(docs, remove_repeated_lines(_packed(docs)))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; rows with the same id and text are one document.

    Different texts are different documents, also under one id or without an
    id.  Of a group, a document with an id is kept before one without.
    """
    rows = _packed(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    keyed = rows.select("text", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row").alias("key"))
    kept = near_duplicates(keyed, "key").where("kept").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(*_unpacked(docs.columns))


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words that occur elsewhere too; one with no word left goes."""
    return _cleaned(docs, remove_repeated_passages(_packed(docs)))


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents in pieces, with their places in sequences of 1024 tokens."""
    return pack(docs, tokenizer_source("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("substring dedup", substring_dedup),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder before the next reads it."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
