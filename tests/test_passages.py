"""Passage jobs: DuckDB checks, and brute-force Python versions of cleaning, repair, ranking and TF-IDF."""

import math
import re
import string
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.operators import text as tx
from tessera.plans import passages as ps
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (ps.keyword_counts_by_author, ps.KEYWORD_COUNTS_BY_AUTHOR_SQL),
    (ps.passages_csv_roundtrip, ps.PASSAGES_CSV_ROUNDTRIP_SQL),
    (ps.author_label_index, ps.AUTHOR_LABEL_INDEX_SQL),
    (ps.author_stratified_split, ps.AUTHOR_STRATIFIED_SPLIT_SQL),
]

# A short stop-word list made up for these tests.
TEST_STOP_WORDS = ["the", "and", "of", "was", "his", "her"]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


def python_clean(text):
    if text is None:
        return None
    t = text.lower().replace("$", "s").replace("@", "a")
    t = re.sub(r"http\S+", "", t)
    t = re.sub(r"www\.\S+", "", t)
    t = re.sub(r"<.*?>", "", t)
    t = re.sub(r"\s+", " ", t).strip()
    t = t.translate(str.maketrans("", "", string.punctuation))
    toks = [w for w in t.split(" ") if len(w) >= 3 and w not in TEST_STOP_WORDS]
    return " ".join(re.sub(r"(.)\1{2,}", r"\1\1", w) for w in toks)


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame([(w,) for w in TEST_STOP_WORDS], "word string")


def test_clean_matches_python(spark, sf, stop):
    got = {r.passage_id: r.clean_text for r in ps.clean_passages_of(ps.passages(spark, sf), stop).collect()}
    want = {r.passage_id: python_clean(r.text) for r in ps.passages(spark, sf).collect()}
    assert got == want


def test_clean_edge_cases(spark, stop):
    # Made-up texts: a link, a tag, an e-mail address, a stretched word, money and tabs.
    rows = [Row(passage_id=1, author="a", text="Sooooo GREAT!!! see http://x.io <br/>and\tthe  $ale @ me@mail.com"),
            Row(passage_id=2, author="a", text=""), Row(passage_id=3, author=None, text=None)]
    got = {r.passage_id: r.clean_text for r in ps.clean_passages_of(spark.createDataFrame(rows), stop).collect()}
    assert got == {1: python_clean(rows[0].text), 2: "", 3: None}
    assert "meamailcom" in got[1] and "sale" in got[1] and got[1].startswith("soo great")


def test_large_stop_list_takes_the_join_path(spark, sf, monkeypatch):
    stop = spark.createDataFrame([(w,) for w in TEST_STOP_WORDS], "word string")
    small = {r.passage_id: r.clean_text for r in ps.clean_passages_of(ps.passages(spark, sf), stop).collect()}
    monkeypatch.setattr(tx, "LITERAL_LIMIT", 2)
    joined = {r.passage_id: r.clean_text for r in ps.clean_passages_of(ps.passages(spark, sf), stop).collect()}
    assert small == joined


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_repair_matches_brute_force(spark, sf, stop):
    got = {r.token: r.repaired for r in ps.repair_stretched_words_of(ps.passages(spark, sf), stop).collect()}
    toks = tx.cleaned_tokens(ps.passages(spark, sf), "passage_id", "text", stop).select(F.explode("tokens").alias("t"))
    freq = Counter(r.t for r in toks.collect())
    stretched = re.compile(r"(.)\1{2,}")
    words = {w: n for w, n in freq.items() if not stretched.search(w)}
    want = {}
    for s in (w for w in freq if stretched.search(w)):
        found = None
        for d in (1, 2):
            cands = [w for w in words if _lev(s, w) == d]
            if cands:
                found = sorted(cands, key=lambda w: (-words[w], w))[0]
                break
        want[s] = found or stretched.sub(lambda m: m.group(1) * 2, s)
    assert got == want and len(want) > 0


def test_top_k_per_group_matches_sort(spark):
    rows = [("a", f"w{i}", i % 7) for i in range(300)] + [("b", "x", 3), ("b", "y", 3)]
    df = spark.createDataFrame(rows, "g string, w string, n long")
    got = rows_of(tx.top_k_per_group(df, "g", "w", "n", 5, buckets=8).select("g", "w", "rank"))
    want = []
    for g in ("a", "b"):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, r[1], i + 1) for i, r in enumerate(ranked)]
    assert got == sorted(want, key=repr)


def test_tfidf_laws(spark, sf, stop):
    data = ps.author_data(ps.passages(spark, sf), stop)
    weights, vocab = ps.passage_tfidf_of(data)
    norms = weights.groupBy("passage_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n")).collect()
    assert all(abs(r.n - 1) < 1e-9 for r in norms)
    # One document by hand.
    n_train = data.train.count()
    voc = {r.term: r.doc_freq for r in vocab.collect()}
    doc = data.rows.filter("clean_text IS NOT NULL AND length(clean_text) > 40").orderBy("passage_id").first()
    counts = Counter(t for t in re.findall(r"\w{2,}", doc.clean_text.lower()) if t in voc)
    raw = {t: c * (math.log((1 + n_train) / (1 + voc[t])) + 1) for t, c in counts.items()}
    norm = math.sqrt(sum(v * v for v in raw.values()))
    got = {r.term: r.weight for r in weights.filter(F.col("passage_id") == doc.passage_id).collect()}
    assert got.keys() == raw.keys() and all(abs(got[t] - raw[t] / norm) < 1e-9 for t in got)


def test_word_ngrams_length_law(spark, sf, stop):
    data = ps.author_data(ps.passages(spark, sf), stop)
    for r in ps.passage_word_ngrams_of(data).join(data.rows, "passage_id").collect():
        t = len(re.findall(r"\w{2,}", (r.clean_text or "").lower()))
        assert len(r.ngrams) == (2 * t - 1 if t else 0)


def test_lemmatize_small(spark):
    lemmas = spark.createDataFrame([("cats", "noun", "cat"), ("runs", "verb", "run")], "word string, pos string, lemma string")
    df = spark.createDataFrame([Row(passage_id=1, text="Cats à runs x cats!"), Row(passage_id=2, text=None)])
    got = {r.passage_id: r.lemmas for r in tx.lemmatize(df, "passage_id", "text", lemmas).collect()}
    assert got == {1: "cat runs cat", 2: None}


def test_keyword_counts_whole_words(spark):
    df = spark.createDataFrame([Row(author="a", text="Great! greatly GREAT_ great. IMPOSSIBLE"), Row(author=None, text="great")])
    got = rows_of(tx.keyword_counts(df, "text", "author", ["great", "impossible"]))
    assert got == [("a", 2, 1)]


def test_repair_of_short_long_and_tied_tokens(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(1000)).replace("aa", "ab")
    held = ["abc", "bac", "cat", "cot", "ab", "a", long, long[:500] + "zz" + long[500:], "naïve"]
    stretched = ["caaat", "aaa", "coooooot", "hmmmm", long[:-1] + "qqq", "naïïïve"]
    df = spark.createDataFrame([(w,) for w in held + stretched + ["cot"]], "token string")
    got = {r.token: r.repaired for r in tx.repair_tokens(df).collect()}
    run = re.compile(r"(.)\1{2,}")
    words = Counter(w for w in held + ["cot"] if not run.search(w))
    for s in (w for w in held + stretched if run.search(w)):
        near = sorted((_lev(s, w), -n, w) for w, n in words.items() if abs(len(s) - len(w)) < 3)
        assert got.pop(s) == (near[0][2] if near and near[0][0] <= 2 else run.sub(r"\1\1", s))
    assert not got


def test_mean_vectors_by_hand(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "x"), (3, None), (4, "b"), (5, "")], "id int, text string")
    vectors = spark.createDataFrame([("a", [3.0, 0.0]), ("b", [0.0, 6.0])], "word string, vector array<float>")
    got = {r.id: r.vector for r in tx.document_vectors(docs, "id", "text", vectors, 2).collect()}
    assert got == {1: [2.0, 2.0], 2: [0.0, 0.0], 3: [0.0, 0.0], 4: [0.0, 6.0], 5: [0.0, 0.0]}


def test_regressions_share_their_inputs(spark, tiny, monkeypatch):
    made, build = [], ps._vector_rows
    monkeypatch.setattr(ps, "_vector_rows", lambda *args: made.append(1) or build(*args))
    data = ps.author_data(ps.passages(spark, tiny), spark.createDataFrame([("the",)], "word string"))
    for strength in (5.0, 0.5):
        assert ps.logistic_predictions(data, strength, max_iter=3).test.count() > 0
    assert len(made) == 1
