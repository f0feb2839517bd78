"""The toxicity grammar on made-up clauses, and its accuracy on held-out documents."""

from __future__ import annotations

import pyarrow as pa

from tessera.llm.toxicity import PRIOR, ToxicityModel, drop_toxic, fit_toxicity, held_out, toxicity_scores


def test_grammar_weighs_clauses_not_words():
    # Invented sentences; "clown" stands for any insult.
    model = ToxicityModel({"clown": 6.0, "clow*": 6.0}, PRIOR)
    texts = ["You are a clown.", "What a clown.", "He is not a clown.", "She said: fine. They said he is a clown.",
             "I will kill you.", "You are kind. The weather is fine.", "", None, "CLOWNS!", "x" * 200_000]
    you, plain, negated, reported, threat, *rest = model.score(pa.array(texts)).tolist()
    assert you > plain > reported and plain > negated
    clean, empty, none, stem, long = rest
    assert threat > clean == empty == none == long
    assert abs(stem - plain) < 1e-9


def test_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out("doc_id")))
    judged = toxicity_scores(docs, model).join(labels.where(held_out("doc_id")), "doc_id").collect()
    right = sum((r.score >= 0.3) == (r.toxic == 1) for r in judged)
    caught = [r.score >= 0.3 for r in judged if r.toxic == 1]
    wrong = [r.score >= 0.3 for r in judged if r.toxic == 0]
    print(len(judged), right / len(judged), sum(caught) / len(caught), sum(wrong) / len(wrong))
    assert right / len(judged) > 0.95 and sum(wrong) / len(wrong) < 0.02


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 1), (None, "you idiot", 0), (3, "a b", 1), (3, "a b", 1)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 1), (None, 0)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert toxicity_scores(docs, model).count() == 5
    assert drop_toxic(docs, model).columns == docs.columns
    assert fit_toxicity(docs.limit(0), labels).insults == {} == fit_toxicity(docs, labels.limit(0)).insults
    assert toxicity_scores(docs.limit(0), model).collect() == []
