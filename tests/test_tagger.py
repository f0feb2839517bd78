"""The learning tagger: sums of arrays, decoding against all paths, and the laws of its predictions."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import tagger
from tessera.plans import tagging


def test_best_tags_beat_all_other_paths():
    rng = np.random.default_rng(2)
    weights = tagger.TagWeights(list("abc"), rng.normal(size=(tagger.BUCKETS + 4, 3)))
    features = tagger.token_features(["one", "two", "", "four"])

    def score(path):
        before = [3, *path[:-1]]
        return sum(weights.table[f, t].sum() + weights.table[tagger.BUCKETS + b, t] for f, t, b in zip(features, path, before))

    assert tuple(weights.best_tags(features)) == max(itertools.product(range(3), repeat=4), key=score)


def made_up_sentences(spark, n, broken=False):
    """Sentences made up for the test, in which only the word before tells a person from a place."""
    rows = []
    for i in range(n):
        name = f"name{i * 7 % 50}"
        tokens = ["then", "mr", name, "left"] if i % 2 else ["he", "went", "to", name]
        tags = ["O", "O", "B-PER", "O"] if i % 2 else ["O", "O", "O", "B-LOC"]
        rows.append((f"f{i % 3}", i, tokens, ["O"] * 4 if broken else tags))
    return spark.createDataFrame(rows, "file_name string, sentence_no int, tokens array<string>, tags array<string>")


def test_context_is_learned_in_shards(spark, monkeypatch):
    monkeypatch.setattr(tagger, "SHARD_SENTENCES", 40)
    train = made_up_sentences(spark, 150)
    weights = tagger.fit_tagger(train.repartition(5))
    again = tagger.fit_tagger(train.repartition(2))
    assert (weights.table == again.table).all()
    tagged = tagger.tag_sentences(made_up_sentences(spark, 60, broken=True), weights).collect()
    assert all(r.predicted == (["O", "O", "B-PER", "O"] if r.sentence_no % 2 else ["O", "O", "O", "B-LOC"]) for r in tagged)
    nothing = tagger.fit_tagger(train.limit(0))
    assert tagger.tag_sentences(train, nothing).first().predicted == [None] * 4


def test_entity_tagger_beats_the_commonest_tag(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.1"
    rows = tagging.entity_tagger(spark, base, str(tmp_path))
    tokens = tagging.token_table(spark, base)
    train = tokens.where("split = 'train'").groupBy("tag").count().orderBy(F.desc("count")).collect()
    r = rows.agg(F.avg((F.col("tag") == F.col("predicted")).cast("int")).alias("ours"), F.avg((F.col("tag") == train[0].tag).cast("int")).alias("common"), F.count("*").alias("n")).first()
    assert r.ours > r.common and r.n == tokens.where("split = 'test'").count()
    assert {r.predicted for r in rows.select("predicted").distinct().collect()} <= {t.tag for t in train}
    alike = rows.groupBy("file_name", "sentence_no").agg(*[F.sort_array(F.collect_list(F.struct("pos", c))).alias(c) for c in ("token", "predicted")])
    assert alike.groupBy("token.token").agg(F.count_distinct("predicted.predicted").alias("n")).where("n > 1").isEmpty()
    scores = {r.label: r for r in spark.read.parquet(f"{tmp_path}/tokens").collect()}
    entities = {r.entity_type: r for r in spark.read.parquet(f"{tmp_path}/entities").collect()}
    print(r.ours, r.common, scores["macro avg"].f1, entities["micro avg"].f1)
    assert scores["accuracy"].f1 == r.ours and entities["micro avg"].f1 > 0
