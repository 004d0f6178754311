"""Token operators against the tokenizers' own libraries, and exact round trips."""

import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.chat_format import escape, format_chats, read_chats, unescape
from quayside.llm.packing import pack, plan_bins
from quayside.llm.token_counts import count_tokens
from quayside.llm.tokenizer_files import tokenizer_bytes, tokenizer_source
from quayside.llm.unigram import Vocabulary, decode_documents, encode_documents


def test_token_counts_are_those_of_the_library(docs, rows, no_docs):
    model = tokenizer_bytes("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r["doc_id"]: tuple(r)[1:] for r in count_tokens(docs, model).collect()}
    sizes = {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows}
    assert found == {i: (size, n, n > 4096) for i, (size, n) in sizes.items()}
    assert count_tokens(no_docs, model).collect() == []


def test_pieces_are_gapless_and_hold_the_ids_of_the_library(docs, rows):
    library = Tokenizer.from_str(tokenizer_source("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, tokenizer_source("byte_bpe_50k.json"), with_ids=True).collect():
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    joined = {i: [x for _, ids in sorted(own) for x in ids] for i, own in pieces.items()}
    assert joined == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_packing_fills_bins_where_a_perfect_fit_exists():
    assert sum(times for _, times in plan_bins({6: 3, 5: 2, 4: 3, 3: 2, 2: 2}, 10)) == 5
    assert plan_bins({}, 10) == []


def test_packing_does_not_shuffle_the_ids(spark):
    # Invented texts, whose ids take more bytes than the table of their lengths.
    made = spark.range(3000).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 10), i -> sha2(string(i * 7919 + id), 256)), ' ') AS text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200000")
    try:
        plan = pack(made, tokenizer_source("byte_bpe_50k.json"), with_ids=True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_pieces_decode_to_the_text(docs, rows, no_docs):
    vocabulary = Vocabulary(tokenizer_bytes("piece_bpe_32k.model"))
    found = {r["doc_id"]: r["text"] for r in decode_documents(encode_documents(docs, vocabulary), vocabulary).collect()}
    assert found == {i: t or "" for i, t in rows}
    assert encode_documents(no_docs, vocabulary).collect() == []


def test_viterbi_finds_the_best_score_of_all_splits():
    vocabulary = Vocabulary(tokenizer_bytes("piece_bpe_32k.model"))
    pieces = {text: vocabulary.scores[i] for i, text in enumerate(vocabulary.texts) if len(text) > 1 or vocabulary.bytes[text[0] if text else 0] != i}
    for word in (" pieces", " unhappily", " of"):
        raw, best = word.encode(), [0.0]
        for end in range(1, len(raw) + 1):
            best.append(max(best[k] + pieces.get(raw[k:end], -1e9) for k in range(end)))
        ids = np.frombuffer(vocabulary.encode_words([word.replace(" ", "▁").encode()])[0], "<i4")
        assert vocabulary.scores[ids].sum() == pytest.approx(best[-1])


def test_words_are_encoded_together():
    vocabulary = Vocabulary(tokenizer_bytes("piece_bpe_32k.model"))
    # Invented words.
    words = [f"▁word{i}".encode() for i in range(20_000)]
    calls = Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        vocabulary.encode_words(words)
    finally:
        sys.setprofile(None)
    assert calls["call"] + calls["c_call"] < 8 * len(words)


def test_common_words_that_are_pieces_stay_whole(spark):
    # Invented sentences; each of their words is a piece of the vocabulary.
    said = ["this morning the document was read", "the document of that morning", "read the document"]
    vocabulary = Vocabulary(tokenizer_bytes("piece_bpe_32k.model"))
    made = spark.createDataFrame(list(enumerate(said * 20)), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
    for r in encode_documents(made, vocabulary).collect():
        assert r["ids"] == library.encode(said[r["doc_id"] % 3])
        assert r["n_pieces"] == len(said[r["doc_id"] % 3].split())


def test_chats_read_back_with_control_strings_inside_texts(spark):
    # Invented turns, some of which imitate the template.
    said = ["<|turn|>", "\\<|end|>\\", "a\n<|text|>\\\\<|end|>\n", "", None, "plain  text ", "<|endoftext|> \U0001f600"]
    turns = [(1 + i % 2, i, "assistant" if i % 3 else "user", text) for i, text in enumerate(said)] + [(None, 0, None, "x")]
    source = tokenizer_source("byte_bpe_50k.json")
    made = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in read_chats(format_chats(made, source), source).collect()}
    for conv in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [tuple(t) for t in found[conv]["turns"]] == own
        assert found[conv]["learned_text"] == "".join(text for role, text in own if role == "assistant")
    assert format_chats(made.where(F.lit(False)), source).collect() == []


@pytest.mark.parametrize("text", ["<|end|>", "\\<|end|>", "\\\\<|turn|>\\", "no marks \\"])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert "<|end|>" not in escape(text).replace("\\<|end|>", "")
