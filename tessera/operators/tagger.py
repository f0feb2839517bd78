"""A sequence tagger that learns from tagged sentences: an averaged structured perceptron.

A sentence's best tags are found by the Viterbi recursion over the scores of its tokens' features and of neighbouring tags.
Where they are wrong, the features of the right tags gain and those of the wrong ones lose. Sentences are dealt to shards of
bounded size. In every epoch each shard starts from the same weights and learns by itself, and the mean of all shards is the
start of the next epoch. Features are hashed into a table of fixed size, so the model doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.sums import PART_SCHEMA, sliced, summed

BUCKETS = 1 << 16
SHARD_SENTENCES = 2_000
EPOCHS = 8


def token_features(tokens: list[str]) -> np.ndarray:
    """Hashed features of each token: itself, its neighbours, its beginning, its end, and what kinds of characters it has."""
    padded = ["<s>", *tokens, "</s>"]
    rows = []
    for i, word in enumerate(tokens):
        before, after = padded[i], padded[i + 2]
        kinds = "".join(sorted({"9" if c.isdigit() else "a" if c.isalpha() else c for c in word}))
        names = ("b", f"w{word}", f"<{before}", f">{after}", f"1{word[:1]}", f"2{word[:2]}", f"3{word[:3]}", f"7{word[-1:]}", f"8{word[-2:]}",
                 f"9{word[-3:]}", f"k{kinds}", f"<w{before} {word}", f">w{word} {after}")
        rows.append([crc32(name.encode()) % BUCKETS for name in names])
    return np.array(rows, np.int64).reshape(len(tokens), -1)


@dataclass
class TagWeights:
    """``tags``, a row of scores for each feature, and below these one for each tag before (the last: none)."""

    tags: list[str]
    table: np.ndarray

    def best_tags(self, features: np.ndarray) -> np.ndarray:
        """The tag sequence with the highest score; of equal ones, the first tags win."""
        scores = self.table[features].sum(axis=1)
        steps = self.table[BUCKETS:-1]
        best, back = scores[0] + self.table[-1], []
        for own in scores[1:]:
            paths = best[:, None] + steps
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        path = [int(best.argmax())]
        for from_ in reversed(back):
            path.append(int(from_[path[-1]]))
        return np.array(path[::-1])


def learn(start: np.ndarray, tags: list[str], sentences: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Change of the weights after one pass over the sentences, and its mean over all steps of the pass."""
    weights = TagWeights(tags, start.copy())
    late = np.zeros_like(start)  # every change, times the steps before it
    for step, (features, gold) in enumerate(sentences):
        found = weights.best_tags(features)
        if (found == gold).all():
            continue
        for path, sign in ((gold, 1.0), (found, -1.0)):
            before = BUCKETS + np.append(len(tags), path[:-1])
            rows = np.column_stack([features, before]).ravel()
            columns = np.repeat(path, features.shape[1] + 1)
            np.add.at(weights.table, (rows, columns), sign)
            np.add.at(late, (rows, columns), sign * step)
    change = weights.table - start
    return change, change - late / max(1, len(sentences))


def fit_tagger(sentences: DataFrame, epochs: int = EPOCHS) -> TagWeights:
    """Learn from ``sentences`` with the keys ``file_name`` and ``sentence_no`` and the aligned lists ``tokens`` and ``tags``.

    The same sentences give the same weights, in whatever order or partitions they come. The driver receives one table of
    weights per epoch. Without sentences the model has no tags.
    """
    spark = sentences.sparkSession
    tags = sorted(r.tag for r in sentences.select(F.explode("tags").alias("tag")).distinct().collect())
    shape = (BUCKETS + len(tags) + 1, len(tags))
    shards = -(-sentences.count() // SHARD_SENTENCES)
    if not shards:
        return TagWeights([], np.zeros(shape))
    order = F.xxhash64("file_name", "sentence_no")
    dealt = sentences.select(F.pmod(order, F.lit(shards)).alias("shard"), order.alias("order"), "file_name", "sentence_no", "tokens", "tags")
    # A given number of partitions isn't merged, so small shards still run side by side.
    dealt = dealt.repartition(shards, "shard").persist()
    number = {tag: i for i, tag in enumerate(tags)}

    def pass_from(start):
        def run(key, shard):
            rows = shard.sort_by([(c, "ascending") for c in ("order", "file_name", "sentence_no")]).select(["tokens", "tags"]).to_pylist()
            examples = [(token_features(r["tokens"]), np.array([number[t] for t in r["tags"]])) for r in rows]
            both = np.stack(learn(start.value, tags, examples)).ravel()
            places = np.flatnonzero(both)
            return pa.Table.from_batches([sliced(key[0].as_py(), places, both[places])])

        return run

    weights, total = np.zeros(shape), np.zeros(shape)
    try:
        for _ in range(epochs):
            start = spark.sparkContext.broadcast(weights)
            changes = summed(dealt.groupBy("shard").applyInArrow(pass_from(start), PART_SCHEMA), 2 * weights.size).reshape(2, *shape) / shards
            total += weights + changes[1]
            weights = weights + changes[0]
            start.destroy()
    finally:
        dealt.unpersist()
    return TagWeights(tags, total / epochs)


def tag_sentences(sentences: DataFrame, weights: TagWeights) -> DataFrame:
    """``file_name``, ``sentence_no``, ``tokens``, ``tags`` and ``predicted``, which depends on the tokens alone."""
    model = sentences.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        for batch in batches:
            found = []
            for tokens in batch.column("tokens").to_pylist():
                best = own.best_tags(token_features(tokens)) if own.tags and tokens else []
                found.append([own.tags[i] for i in best] or [None] * len(tokens))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.string()))], names=[*batch.schema.names, "predicted"])

    rows = sentences.select("file_name", "sentence_no", "tokens", "tags")
    return rows.mapInArrow(run, "file_name string, sentence_no int, tokens array<string>, tags array<string>, predicted array<string>")
