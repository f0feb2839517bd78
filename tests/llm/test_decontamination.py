"""Decontamination against brute force over all windows."""

from __future__ import annotations

import random
import re

from tessera.llm.decontamination import contamination, drop_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = {}
    for i, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for item, other in items:
            v = words(other)
            size = min(10, len(v))
            spans = {tuple(v[j : j + size]) for j in range(len(v) - size + 1)} if size else set()
            for j in range(len(w) - size + 1):
                if tuple(w[j : j + size]) in spans:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
        out[i] = (len(w), len(hit), sorted(found))
    return out


def tables():
    rng = random.Random(11)
    some = lambda n: [rng.choice(["ant", "Bee", "cat", "dôg", "e2", "漢", "fly"]) + str(rng.randint(0, 30)) for _ in range(n)]
    items = [(i, " ".join(some(rng.randint(10, 40)))) for i in range(30)]
    items += [(100, "tiny"), (101, "Two words"), (102, ""), (103, None), (9, items[0][1]), (104, "one one one one one one one"), (105, " ".join(["same"] * 14))]
    docs = [(0, None), (1, ""), (2, "..."), (3, "tiny"), (4, "two, WORDS tiny"), (5, "same " * 30), (6, "one " * 50)]
    for i in range(7, 120):
        text = some(rng.randint(0, 80))
        if rng.random() < 0.6:
            v = words(rng.choice(items)[1])
            a, at = rng.randint(0, max(0, len(v) - 9)), rng.randint(0, len(text))
            text[at:at] = v[a : a + rng.randint(8, 25)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    docs.append((500, " ".join(some(30_000)) + " " + items[3][1]))
    return [(*d, 1) for d in docs], items


def test_contamination_matches_brute_force(spark):
    docs, items = tables()
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id int").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute(docs, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(df, bench).collect()} == want
    clean = drop_contaminated(df, bench)
    assert clean.columns == df.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, w in want.items() if not w[1])


def test_empty_sides(spark):
    docs, items = tables()
    df = spark.createDataFrame(docs[:20], "doc_id long, text string, n int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert contamination(df.limit(0), bench).collect() == []
    assert {r.n_hit for r in contamination(df, bench.limit(0)).collect()} == {0}
