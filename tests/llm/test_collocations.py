"""Collocations against a brute-force version on small corpora made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from tessera.llm import collocations as module
from tessera.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def brute(rows, longest, least, top):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    absorbed = {
        (p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) - 1 and 100 * a >= 100 * counts[(p[0], *p[i:j])]
    }
    out = set()
    for lang in totals:
        own = []
        for p, a in frequent.items():
            if p[0] == lang and p not in absorbed:
                cuts = [(1000 * a * totals[lang] // (counts[p[:k]] * counts[(lang, *p[k:])]), k) for k in range(2, len(p))]
                score, k = min(cuts)
                own.append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k]], counts[(lang, *p[k:])]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def corpus(seed, n):
    rng = random.Random(seed)
    words = ["New", "york", "CITY", "é", "École", "the", "of", "a\x0bb", "x\x1cy", " ", "1", "-", "\t", "  ", "\n", ",", ". "]
    texts = [None, "", " \t ", "the " * 3000, "lone", "." * 50, "of the city of the york " * 40]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 80))) + rng.choice(["", " new york city of the"]) for _ in range(n)]
    rows = [(i, t, rng.choice(["en", "en", "fr", None, ""]), "clash", 1) for i, t in enumerate(texts)]
    return rows + rows[5:9]


def test_phrases_match_brute_force(spark):
    rows = corpus(1, 300)
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for longest, least, top in [(5, 5, 2000), (5, 20, 7), (2, 3, 2000), (3, 10, 50)]:
        assert {tuple(r) for r in collocations(df, longest=longest, least=least, top=top).collect()} == brute(rows, longest, least, top)
    assert collocations(df.limit(0)).collect() == []


def test_common_first_words_are_united_in_parts(spark, monkeypatch):
    monkeypatch.setattr(module, "RANGE_WORDS", 50)
    rows = corpus(2, 200)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert {tuple(r) for r in collocations(df, least=5).collect()} == brute(rows, 5, 5, 2000)
