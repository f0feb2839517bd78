"""Toxicity scores from a weighted finite-state grammar over clauses.

Five small transducers read the words of a clause side by side: insults and threats emit weight, a negation weakens
what follows within a few words, a target ("you", "they") and reported speech ("said", "called") mark the whole clause.
Their composition tells "you are a clown" from "she said he is no clown"; a document's score comes from its matched
clauses. Function words of the grammar are listed below for four languages. Which words insult, and how much each
kind of clause counts, is learned from labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import byte_class, distinct_pieces, runs, slices_by_bytes, text_bytes
from tessera.session import materialize

THREATS = "kill hurt destroy strangle stab shoot töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your yours u they them he she him her du dich dein ihr euch tu toi te vous tú ti usted ustedes".split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais nunca".split()
REPORTS = "said says say called calls quoted wrote claimed sagte nannte schrieb dit appelle écrit dijo llamó escribió".split()
NEGATION_REACH = 3
STEMS = (3, 4, 5, 6)

WORD = byte_class([*range(0x61, 0x7B), 0x27, *range(0x80, 0x100)])
CLAUSE_END = byte_class(b".!?;:\n")
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
# Clauses by kind: insult or threat, whether negated, whether at someone, whether reported.
KINDS = 16
PRIOR = np.array([-4.0] + [(1.5 if k & 8 else 1.0) * (0.2 if k & 4 else 1) * (1.3 if k & 2 else 1) * (0.4 if k & 1 else 1) for k in range(KINDS)])


@dataclass
class ToxicityModel:
    """``insults``: words, or stems that end in ``*``, with their weights. ``weights``: constant, then one per kind of clause."""

    insults: dict[str, float]
    weights: np.ndarray

    def word_class(self, word: str) -> tuple[int, float]:
        for kind, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
            if word in words:
                return kind, 1.0
        found = [self.insults[t] for t in terms(word) if t in self.insults]
        return (INSULT, max(found)) if found else (OTHER, 0.0)

    def features(self, column: pa.Array) -> np.ndarray:
        """A row per text: weight of its matched clauses, by kind."""
        data, offsets = text_bytes(pc.utf8_lower(column))
        inside = WORD[data]
        starts, ends = runs(inside, offsets)
        out = np.zeros((len(column), KINDS))
        if not len(starts):
            return out
        distinct, which = distinct_pieces(data[inside], ends - starts)
        classes = [self.word_class(w.decode()) for w in distinct.to_pylist()]
        kinds, weights = np.array([k for k, _ in classes], np.int8)[which], np.array([w for _, w in classes])[which]
        breaks = np.cumsum(CLAUSE_END[data])
        text = np.searchsorted(offsets, starts, side="right") - 1
        new = np.concatenate([[True], (breaks[starts[1:]] != breaks[starts[:-1]]) | (text[1:] != text[:-1])])
        first = np.append(np.flatnonzero(new), len(starts))
        clause = np.cumsum(new) - 1
        for c in np.unique(clause[(kinds == INSULT) | (kinds == THREAT)]).tolist():
            a, b = first[c], first[c + 1]
            for kind, weight in read_clause(kinds[a:b].tolist(), weights[a:b].tolist()):
                out[text[a], kind] += weight
        return np.log1p(out)

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.features(column) @ self.weights[1:], -30, 30)))


def terms(word: str) -> list[str]:
    """What a word can be known by: itself, or one of its stems."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def read_clause(kinds: list[int], weights: list[float]) -> list[tuple[int, float]]:
    """Run the composed transducers over a clause's word classes; what it emits, as (kind of clause, weight)."""
    negated, targeted, reported, emitted = 0, 0, 0, []
    for kind, weight in zip(kinds, weights):
        if kind in (INSULT, THREAT):
            emitted.append((8 * (kind == THREAT) + 4 * (negated > 0), weight))
        targeted |= 2 * (kind == TARGET)
        reported |= kind == REPORT
        negated = NEGATION_REACH if kind == NEGATION else max(0, negated - 1)
    return [(k + targeted + reported, w) for k, w in emitted]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = 20_000, max_insults: int = 5_000, min_ratio: float = 20.0,
) -> ToxicityModel:
    """Learn the grammar's weights from labelled documents.

    At most ``max_rows`` of them are used, picked by a hash of the id; that bound is what lets their ids be
    broadcast and their features be fitted on the driver. Equal texts count once. A word or stem is taken as an
    insult if it is ``min_ratio`` times likelier in toxic documents than in others and occurs in enough of them;
    the ``max_insults`` likeliest are kept. Rows without label, id or text teach nothing. Without any toxic rows the
    model knows no insults and keeps its prior weights.
    """
    spark = docs.sparkSession
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")
    ).orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    sample = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).where(F.col(text_col).isNotNull())
    sample = sample.select(F.col(text_col).alias("text"), F.col("_toxic").alias("toxic")).dropDuplicates(["text"])
    sample = materialize(sample, spark, "labelled")
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(pc.utf8_lower(batch.column(0)), batch.column(1).to_pylist()):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                spaced = np.where(WORD[data], data, 32).astype(np.uint8).tobytes().decode()
                seen[label == 1].update({t for w in set(spaced.split(" ")) if w for t in terms(w)})
            names = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([s[n] for n in names], pa.int64()) for s in seen)],
                names=["term", "clean", "toxic"],
            )

    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    counted = sample.mapInArrow(count, "term string, clean long, toxic long")
    counted = counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    support = max(4, math.ceil(toxic / 100))
    insults = counted.where(F.col("toxic") >= support).select("term", ratio.alias("ratio")).where(F.col("ratio") >= min_ratio)
    found = insults.orderBy(F.desc("ratio"), "term").limit(max_insults).collect() if toxic else []
    model = ToxicityModel({r.term: math.log(r.ratio) for r in found}, PRIOR.copy())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(model.features(batch.column(0)).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], names=["x", "y"])

    rows = sample.mapInArrow(measure, "x array<double>, y int").collect()
    if toxic and clean:
        x = np.array([[1.0, *r.x] for r in rows])
        model.weights = fit_logistic(x, np.array([float(r.y == 1) for r in rows]), PRIOR)
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, with weights drawn towards ``prior``."""
    w = prior.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + strength * (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, 0 to 1, of every whole text. Null and empty texts get the score of a text without matches.

    Repeated rows are scored each, an empty table gives an empty result, and other columns of ``docs`` play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch, "_text"):
                yield pa.RecordBatch.from_arrays([rows.column("_id"), pa.array(shared.value.score(rows.column("_text")))], names=[id_col, "score"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])
    return docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text")).mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` without texts that score ``threshold`` or more, all columns as they were; rows are judged where they lie."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch, text_col):
                yield rows.filter(pa.array(shared.value.score(rows.column(text_col)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str) -> Column:
    """True for the quarter of ids kept out of training: their text's CRC-32 leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))
