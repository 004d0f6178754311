"""The operators of this package applied to whole tables, each as ``fn(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.chat_format import format_chats, read_chats
from quayside.llm.language_model import score_documents
from quayside.llm.line_dedup import remove_repeated_lines
from quayside.llm.near_duplicates import near_duplicates
from quayside.llm.order_minhash import fingerprint_text, likeness, with_fingerprint
from quayside.llm.packing import pack
from quayside.llm.quality import fit_field, quality_report
from quayside.llm.repeated_passages import remove_repeated_passages
from quayside.llm.sharding import document_bytes, write_shards
from quayside.llm.token_counts import count_tokens
from quayside.llm.tokenizer_files import tokenizer_bytes, tokenizer_source
from quayside.llm.unigram import Vocabulary, decode_documents, encode_documents
from quayside.llm.whitening import fit_whitening, identity_error, whiten
from quayside.workspace import Workspace


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: who stays, and the smallest id of each group."""
    return near_duplicates(_documents(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur elsewhere too, as word counts and a digest."""
    cleaned = remove_repeated_passages(_documents(spark, data_dir))
    words = F.trim(F.regexp_replace(F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", "     "), " {2,}", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and verdict of every document, with a line labeller trained on the labelled ones."""
    docs = _documents(spark, data_dir)
    field = fit_field(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_report(docs, field).drop("content_share")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier line of the corpus."""
    return remove_repeated_lines(_documents(spark, data_dir)).select("doc_id", "n_lines", "n_removed", "text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in as few sequences of 1024 tokens as can be."""
    return pack(_documents(spark, data_dir), tokenizer_source("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece token counts of every document, and which exceed a context of 4096 tokens."""
    return count_tokens(_documents(spark, data_dir), tokenizer_bytes("piece_bpe_32k.model"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(_documents(spark, data_dir), held_out)


def compared_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare the fingerprint ``own`` of each text with that of ``edited`` and with ``next_own``."""
    docs = with_fingerprint(docs, "edited", "changed")
    return docs.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text("own").alias("fingerprint"), fingerprint_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next_own").alias("near_next"),
    )


def chat_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Format conversations, read them back from their tokens, and sum up what was read."""
    chats = read_chats(format_chats(turns, tokenizer), tokenizer)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely pieces of every document, and whether they decode to its text again."""
    vocabulary = Vocabulary(tokenizer_bytes("piece_bpe_32k.model"))
    docs = _documents(spark, data_dir)
    encoded = encode_documents(docs.withColumn("doc_id", F.struct("doc_id", F.xxhash64(F.translate(F.coalesce("text", F.lit("")), "▁", " ")))), vocabulary)
    decoded = decode_documents(encoded, vocabulary)
    return decoded.select("doc_id.doc_id", "n_pieces", "ids", (F.xxhash64("text") == F.col("doc_id.col2")).alias("restored"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 8 leading principal components, with what each explains and how white the result is."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = fit_whitening(vectors)
    whitened = Workspace(spark, "whitening").save(whiten(vectors, model), "whitened")
    error = identity_error(whitened, len(model.eigenvalues))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    rows = whitened.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("at", "on"))
    return rows.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "on.whitened", "on.explained", F.lit(error).cast("double").alias("identity_error"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together, with their places there."""
    sharded = write_shards(_documents(spark, data_dir).select("doc_id", "text"), Workspace(spark, "shards").path("shards"))
    text = F.coalesce("document.text", F.lit(""))
    return sharded.select(
        "document.doc_id", document_bytes(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
