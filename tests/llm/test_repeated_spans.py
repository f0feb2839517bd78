"""Repeated byte strings against brute force over all windows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm.repeated_spans import anchors, cut_repeats

SPAN = 300


def odd_rows():
    rng = random.Random(21)
    some = lambda n: "".join(rng.choice("abcdeé fghij漢k\n") for _ in range(n))
    passages = [some(rng.randint(200, 900)) for _ in range(8)]
    texts = [None, "", "x", some(SPAN - 40), "a" * 2000, "ab " * 500, passages[0] * 2, passages[0], passages[0]]
    for _ in range(70):
        parts = [some(rng.randint(0, 700))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 3)
            parts += [p[a : rng.randint(a, len(p))], some(rng.randint(0, 500))]
        texts.append("".join(parts))
    near = some(3000)
    for _ in range(12):
        at = rng.randrange(3000)
        texts.append(near[:at] + "#" + near[at + 1 :])
    return [(i, t, 5, b"x") for i, t in enumerate(texts)]


def brute(rows, keep_first):
    seen = defaultdict(list)
    for r, (i, t, *_) in enumerate(rows):
        data = (t or "").encode()
        for at in range(len(data) - SPAN + 1):
            seen[data[at : at + SPAN]].append((i, r, at))
    gone = defaultdict(set)
    for places in seen.values():
        if len(places) > 1:
            for _, r, at in sorted(places)[keep_first:]:
                gone[r] |= set(range(at, at + SPAN))
    out = []
    for r, (i, t, *_) in enumerate(rows):
        data = (t or "").encode()
        out.append((i, len(data), bytes(b for j, b in enumerate(data) if j not in gone[r])))
    return sorted(out)


@pytest.mark.parametrize("keep_first", [False, True])
def test_cuts_match_brute_force(spark, keep_first):
    rows = odd_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, id int, kept binary").repartition(4)
    found = cut_repeats(df, span=SPAN, keep_first=keep_first).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == brute(rows, keep_first)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_bytes - len(r.kept) for r in found)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "z" + "y" * 10 + str(list(range(200)))), (None, "short")]
    df = spark.createDataFrame(rows * 2, "doc_id long, text string")
    found = cut_repeats(df, span=SPAN, keep_first=False).collect()
    assert sorted(len(r.kept) for r in found) == [0, 0, 5, 5]
    assert cut_repeats(df.limit(0), span=SPAN).collect() == []


def test_anchors_in_parts_are_those_of_the_whole():
    data = np.random.default_rng(6).integers(97, 100, 5000).astype(np.uint8)
    data[1000:2500] = 97
    assert (anchors(data, 700) == anchors(data)).all()


def test_one_passage_in_most_documents(spark):
    passage = " ".join(f"word{i}" for i in range(90))
    rows = [(i, f"{i} begins {passage} and ends {i}" if i % 4 else f"nothing {i}" * 60) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = cut_repeats(df, span=SPAN, keep_first=False).collect()
    shared = len(f" begins {passage} and ends ")
    assert all(len(r.removed) == 1 and r.n_bytes - len(r.kept) in range(shared, shared + 5) for r in found if r.doc_id % 4)
