"""Token counts and token files against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.range_coder import decode, encode
from tessera.llm.token_counts import token_counts
from tessera.llm.token_files import read_token_files, token_digests, write_token_files
from tessera.session import new_path


def odd_texts():
    rng = random.Random(5)
    parts = ["a", "Word", "it's", "12", "é", "ß", " ", "　", " ", "  ", "\n", "\t", "\r\n", "...", "<|endoftext|>", "漢字",
             "é", "̈", "\U0001f600", "\x85", "\x1c", "'", "'s", " ", "x​", "İ"]
    texts = [None, "", " ", "\n\n", "<|endoftext|>", " " * 5000, "long" * 20000]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(600)]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    library = Tokenizer.from_file(path)
    want = {(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert {tuple(r) for r in token_counts(df, path).collect()} == want
    assert token_counts(df.limit(0), path).collect() == []


@pytest.mark.parametrize("n, top", [(1, 5), (127, 1), (40_000, 60_000), (300_000, 300), (700_001, 50_000)])
def test_range_coder_round_trip(n, top):
    ids = (np.random.default_rng(n).pareto(1, n) * 20).astype(np.int64) % top
    coded = encode(ids)
    assert np.array_equal(decode(coded), ids)
    if len(coded.words) > 10:
        coded.words = coded.words.copy()
        coded.words[5] ^= 1
        with pytest.raises(ValueError):
            decode(coded)


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts()
    rows = [(i * 3 - 50, t, 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    write_token_files(df, path, 2, folder := new_path(spark, "tokens"))
    library, start, want = Tokenizer.from_file(path), 0, {}
    for i, t, _ in rows:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), ids)
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids) for r in read_token_files(spark, folder).collect()} == want
    sums = {r.doc_id: r.ids_crc32 for r in token_digests(spark, folder).collect()}
    assert sums == {i: zlib.crc32(np.array(w[2], "<u4").tobytes()) for i, w in want.items()}


def test_token_files_of_an_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, 2, folder := new_path(spark, "tokens"))
    assert token_digests(spark, folder).collect() == []
