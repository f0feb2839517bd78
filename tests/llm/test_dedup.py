"""Exact and SimHash deduplication against brute force on small, odd tables."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash

from tessera.llm.components import connected_components
from tessera.llm.exact_dedup import drop_exact_copies, exact_groups
from tessera.llm.simhash import drop_near_copies, simhash_groups

SCHEMA = "doc_id long, text string, id long, keep_id string"


def odd_rows():
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma", "délta", "é", "x", " ", "the"]
    texts = [None, "", " \t\n", "a b", "ab", "a\x0bb", "a b", "A b", "a " * 5000, "a" * 9000]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 6))) for _ in range(80)]
    base = [rng.choice(words) + str(rng.randint(0, 99)) for _ in range(300)]
    for _ in range(40):
        near = list(base)
        near[rng.randrange(300)] = "changed"
        texts.append(" ".join(near))
    return [(i, t, 7, "clash") for i, t in enumerate(texts)]


def brute_groups(rows):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    out = set()
    for bare, members in groups.items():
        keep = min(members)[1]
        out |= {(i, keep, len(members), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for _, i in members}
    return out


def test_exact_groups_match_brute_force(spark):
    rows = odd_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert {tuple(r) for r in exact_groups(df).collect()} == brute_groups(rows)


def test_exact_copies_dropped_once_even_if_rows_repeat(spark):
    rows = odd_rows()
    df = spark.createDataFrame(rows + rows[:20], SCHEMA)
    left = drop_exact_copies(df)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(g[0] for g in brute_groups(rows) if g[3])
    assert exact_groups(df.limit(0)).collect() == [] == drop_exact_copies(df.limit(0)).collect()


def brute_simhash(rows, bits=2):
    prints = {}
    for i, t, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if root[j] < root[i] and (prints[i] ^ prints[j]).bit_count() <= bits:
                    root[i], changed = root[j], True
    return {(i, f"{p:016x}", root[i]) for i, p in prints.items()}


def test_simhash_groups_match_brute_force(spark):
    rows = odd_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = brute_simhash(rows)
    assert {tuple(r) for r in simhash_groups(df).collect()} == want
    left = drop_near_copies(df)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({w[2] for w in want})
    assert simhash_groups(df.limit(0)).collect() == []


def test_long_chains_form_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001), (5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 201), 0), 1001: 1000}
