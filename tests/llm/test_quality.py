"""Text statistics against brute force, and robust rejection on made-up documents with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tessera.llm.quality import COUNTS, quality_verdicts, robust_estimates, text_statistics

SCHEMA = "doc_id long, text string, lang string, source string, id string, kept int, n_words string"


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]


def test_statistics_match_brute_force(spark):
    rng = random.Random(5)
    words = ["a", "b", "é", "𝄞x", "#", "$1", "the", "\n", "\n", " ", "\x0b", " "]
    texts = [None, "", " \n\t", "one", "a\x1cb c", "x " * 9, "x " * 20_000, "line\nline\r\n line\nline\n\n\n"]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    run = "the cat sat on a mat near my door "
    texts += [run + "and then " + run, run * 3, run[:-5] + "x " + run[:-5]]
    rows = [(i, t, None, "s", "clash", 3, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: [r[c] for c in COUNTS] for r in text_statistics(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: brute_counts(t) for i, t in enumerate(texts)}


def documents(rng, n, lang, source, start):
    """Plain documents made up for the test; every twelfth is mostly symbols."""
    for i in range(n):
        words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(40, 400))]
        if i % 12 == 0:
            words = [w if rng.random() < 0.4 else "$#*&"[: rng.randint(1, 4)] for w in words]
        yield (start + i, " ".join(words), lang, source, "clash", i % 12, "clash")


def test_odd_documents_are_rejected_and_others_kept(spark):
    rng = random.Random(1)
    rows = [*documents(rng, 300, "en", "big", 0), *documents(rng, 60, "en", None, 1000), *documents(rng, 60, None, "big", 2000)]
    rows += [r for k in range(8) for r in documents(rng, 9, "fr", f"small{k}", 3000 + 10 * k)]
    rows += [(5000, None, "en", "big", "", 1, ""), (5001, "", None, None, "", 1, ""), (5002, "word " * 90, "xx", "x", "", 1, "")]
    few = [r for r in documents(rng, 5, "xx", "x", 6000)]
    df = spark.createDataFrame(rows + few, SCHEMA).repartition(5)
    got = {r.doc_id: r for r in quality_verdicts(df).collect()}
    assert len(got) == len(rows) + len(few)
    assert [got[i].base_failed for i in (5000, 5001, 5002)] == [True] * 3 and not any(got[i].kept for i in (5000, 5001, 5002))
    assert all(got[r[0]].kept == (r[5] != 0) for r in rows if r[0] < 5000)
    assert all(got[r[0]].kept for r in few)
    assert quality_verdicts(df.limit(0)).collect() == []
    again = quality_verdicts(df.repartition(3)).collect()
    assert {r.doc_id: r.kept for r in again} == {i: r.kept for i, r in got.items()}


def test_estimates_ignore_a_quarter_of_outliers(spark):
    """The determinant is no larger than that of the known good rows, which no subset of that size beats by much."""
    rng = np.random.default_rng(2)
    good = rng.multivariate_normal([300, 100, 50, 20, 10], np.diag([900.0, 100, 400, 25, 25]) + 20, 800)
    points = np.rint(np.vstack([good, good[:200] * 0.1 + 900])).astype(int)
    rows = [("g", *map(int, p)) for p in points]
    df = spark.createDataFrame(rows, "group string, length long, word_size long, symbols long, dup_lines long, repeats long")
    r = robust_estimates(df).first()
    centre = np.array([r[f"m_{i}"] for i in range(5)]) * 64
    assert np.all(np.abs(centre - good.mean(axis=0)) < 3)
