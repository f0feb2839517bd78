"""Piece ids against the sentencepiece library, and the way back to text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from tessera.llm.pieces import PieceCoder, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(8)
    parts = ["a", "haha", "Word", "the", "ing", "12", "é", "ß", " ", "　", "▁", "  ", "\n", "\t", "...", "</s>", "<0x41>", "漢字", "ﬁ",
             "é", "\U0001f600", "\x00", "\x85", "=====", "aaaa", "tion", "     "]
    texts = [None, "", " ", "   ", "\n\n", "ab" * 20000, " " * 3000, "word " * 3000]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(1500)]


def test_whole_vocabulary_and_odd_texts_encode_like_the_library(model_file):
    with open(model_file, "rb") as f:
        coder = PieceCoder(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = odd_texts() + [library.id_to_piece(i) for i in range(library.vocab_size())]
    ids, counts = coder.encode(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == library.encode(text or ""), text


def test_documents_round_trip(spark, sf, model_file):
    rows = [(i, t, 1) for i, t in enumerate(odd_texts()) if "▁" not in (t or "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int").repartition(3)
    docs = spark.read.parquet(f"{sf}/documents.parquet").selectExpr("doc_id + 100000 doc_id", "text", "1 piece_ids")
    want = {r.doc_id: r.text or "" for r in df.union(docs).collect()}
    back = decode_pieces(encode_pieces(df.union(docs), model_file), model_file).collect()
    assert {r.doc_id: r.text for r in back} == want
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert all(r.piece_ids == library.encode(want[r.doc_id]) for r in back)
    assert decode_pieces(encode_pieces(df.limit(0), model_file), model_file).collect() == []
