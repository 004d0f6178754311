"""Conversations as token sequences for training, with a mask of what is to be learned.

Each turn is assembled from separately encoded segments and reserved ids that
no text can produce.  The printed form marks turns with control strings; such
strings inside a text get a backslash, and lose it when they are read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.byte_bpe import encoder

# The reserved ids follow the tokenizer's own, in this order.  A line break parts each control string from the
# text before it, so that a text's last backslash is never taken for an escape.
CONTROLS = ("<|turn|>", "\n<|text|>", "\n<|end|>\n")
_MARK = r"(\\*<\|(?:turn|text|end)\|>)"
_ESCAPE, _UNESCAPE = re.compile(_MARK), re.compile(r"\\" + _MARK)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Put a backslash before every control string in a text, ahead of any that it has."""
    return _ESCAPE.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def format_chats(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Per conversation: ``conv_id, formatted, ids, learned``.

    ``turns`` has ``conv_id, turn, role, text``, a row for each turn; rows with
    the same turn number are ordered by role and text.  ``formatted`` is the
    printed form, ``ids`` the tokens, and ``learned`` tells for each token
    whether it belongs to an assistant's text.  A null role or text is empty;
    turns without a conversation id form one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        reserved = [(encode.size + i).to_bytes(4, "little") for i in range(len(CONTROLS))]
        for batch in batches:
            printed, ids, learned = [], [], []
            for chat in batch["turns"].to_pylist():
                segments, learn, text = [], [], []
                for turn in chat:
                    role, said = (escape(turn[c] or "") for c in ("role", "text"))
                    opening, middle, end = reserved
                    segments += [opening, encode.encode(role, False), middle, encode.encode(said, False), end]
                    learn += [False, False, False, turn["role"] == LEARNED_ROLE, False]
                    text += [CONTROLS[0], role, CONTROLS[1], said, CONTROLS[2]]
                ends = np.cumsum([len(s) // 4 for s in segments])
                mask = np.zeros(ends[-1], dtype=bool)
                for i in np.flatnonzero(learn):
                    mask[ends[i - 1] : ends[i]] = True
                printed.append("".join(text))
                ids.append(np.frombuffer(b"".join(segments), np.uint32).astype(np.int32))
                learned.append(mask)
            columns = [batch["conv_id"], pa.array(printed), pa.array(ids, pa.list_(pa.int32())), pa.array(learned, pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "formatted", "ids", "learned"])

    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(run, f"conv_id {kind}, formatted string, ids array<int>, learned array<boolean>")


def read_chats(chats: DataFrame, tokenizer: str) -> DataFrame:
    """``chats`` with ``turns(role, text)`` and ``learned_text`` read back from ``ids`` and ``learned``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)

        def text_of(ids: np.ndarray) -> str:
            return unescape(known.bpe.decode_bytes(ids.tolist()).decode())

        for batch in batches:
            turns, texts = [], []
            for ids, learned in zip(batch["ids"], batch["learned"]):
                ids, mask = ids.values.to_numpy(), ids_mask(learned)
                marks = np.flatnonzero(ids >= known.size)
                parts = [text_of(ids[a + 1 : b]) for a, b in zip(marks, marks[1:])]
                turns.append([{"role": role, "text": text} for role, text in zip(parts[::3], parts[1::3])])
                turn = np.flatnonzero(np.diff(mask, prepend=False, append=False))
                texts.append("".join(text_of(ids[a:b]) for a, b in zip(turn[::2], turn[1::2])))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            kept = {c: batch[c] for c in batch.schema.names}
            yield pa.RecordBatch.from_pydict(kept | {"turns": pa.array(turns, kind), "learned_text": pa.array(texts, pa.string())})

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chats.schema)
    return chats.mapInArrow(run, f"{schema}, turns array<struct<role: string, text: string>>, learned_text string")


def ids_mask(learned: pa.ListScalar) -> np.ndarray:
    return learned.values.to_numpy(zero_copy_only=False).astype(bool)
