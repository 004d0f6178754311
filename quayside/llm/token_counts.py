"""Token counts of documents without encoding them: each distinct pre-token is encoded once.

The tokenizer is a SentencePiece model whose pieces never join two words, so a
text's pieces are those of its pre-tokens: a word with the spaces before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frequencies import document_sums, token_counts
from quayside.workspace import Workspace

MAX_TOKENS = 4096
SPACE_MARK = "▁"
_RUNS = re.compile(" ([ ]*[^ ]*)")


@lru_cache(maxsize=2)
def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """One processor per process and model; pieces that join words are refused."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(SPACE_MARK in loaded.id_to_piece(i).lstrip(SPACE_MARK) for i in range(loaded.get_piece_size())):
        raise ValueError("the model has pieces that join words, so words cannot be counted one by one")
    return loaded


def pre_tokens(text: str) -> list[bytes]:
    """The words of a text, each with the spaces before it but the first one."""
    if not text:
        return []
    text = text.replace(SPACE_MARK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [run.encode() for run in _RUNS.findall(" " + text)]
    return text.encode().split(b" ")


def _count_pieces(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_model(model).encode
        lead = len(encode("a"))
        for batch in batches:
            # After a word and a space, a pre-token is encoded as it is within a text.
            pieces = encode(["a " + t.decode() for t in batch["token"].to_pylist()], num_threads=1)
            value = pa.array([float(len(p) - lead) for p in pieces], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["token"], batch["n"], value], names=["token", "n", "value"])

    return run


def count_tokens(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``model`` is the content of a SentencePiece file.  The counts are those of
    the whole text without begin and end tokens; a null text is empty and has
    none.
    """
    load_model(model)
    work = Workspace(docs.sparkSession, "token-counts")
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_column).alias("text"),
    )
    table = token_counts(texts, pre_tokens).mapInArrow(_count_pieces(model), "token binary, n long, value double")
    sums = document_sums(texts, pre_tokens, work.save(table, "pieces"), 0.0, work)
    n_tokens = F.col("total").cast("long")
    return sums.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > max_tokens).alias("over_limit"))
