"""Authored-passage jobs: cleaning, keyword and term counts, lemmas, a CSV round trip, labels,
an exact stratified split, vocabularies, bag-of-words, n-grams, TF-IDF, word vectors and
author classifiers with their reports and a side-by-side comparison.

Jobs that depend on a word list (stop words, a sentiment lexicon, lemmas, pretrained word
vectors) take it as a DataFrame argument, so a team plugs in its own lists.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokenize, word_tokens
from tessera.operators import evaluation as ev
from tessera.operators import text as tx
from tessera.operators import textmodels as tm
from tessera.operators.features import encode_labels, stratified_split
from tessera.operators.network import classify, fit_network
from tessera.session import materialize, new_path, table
from tessera.sources.files import read_csv, write_csv

PASSAGE_SCHEMA = "passage_id bigint, author string, text string"
# Keywords counted per author in the raw text.
KEYWORDS = ["great", "impossible"]


def passages(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "passages").select("passage_id", "author", "text")


def keyword_counts_by_author(spark: SparkSession, base: str) -> DataFrame:
    """Whole-word, case-insensitive hits of 'great' and 'impossible' per author in the raw text."""
    return tx.keyword_counts(passages(spark, base), "text", "author", KEYWORDS)


KEYWORD_COUNTS_BY_AUTHOR_SQL = r"""
WITH t AS (SELECT author, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS w FROM passages WHERE author IS NOT NULL)
SELECT author, CAST(SUM(COALESCE(len(list_filter(w, lambda x: x = 'great')), 0)) AS BIGINT) AS great_count,
       CAST(SUM(COALESCE(len(list_filter(w, lambda x: x = 'impossible')), 0)) AS BIGINT) AS impossible_count
FROM t GROUP BY author
"""


def passages_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Passages written as CSV with a header and read back with their declared types."""
    path = new_path(spark, "passages-csv")
    write_csv(passages(spark, base), path)
    return read_csv(spark, path, PASSAGE_SCHEMA)


PASSAGES_CSV_ROUNDTRIP_SQL = "SELECT passage_id, author, text FROM passages"


def author_label_index(spark: SparkSession, base: str) -> DataFrame:
    """Each non-null author with its 0-based position in sorted order."""
    return encode_labels(passages(spark, base), "author", "label")


AUTHOR_LABEL_INDEX_SQL = """
SELECT author, CAST(row_number() OVER (ORDER BY author) - 1 AS INTEGER) AS label
FROM (SELECT DISTINCT author FROM passages WHERE author IS NOT NULL)
"""


def split_passages(df: DataFrame, test: float = 0.3, seed: int = 0) -> DataFrame:
    return stratified_split(df.filter(F.col("author").isNotNull()), "passage_id", "author", test, seed)


def author_stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Exact stratified 70/30 split of the passages with an author."""
    return split_passages(passages(spark, base)).select("passage_id", "author", "split")


AUTHOR_STRATIFIED_SPLIT_SQL = """
WITH r AS (SELECT passage_id AS k, author AS c, md5('0:' || CAST(passage_id AS VARCHAR)) AS h FROM passages WHERE author IS NOT NULL),
cls AS (SELECT c, COUNT(*) AS n FROM r GROUP BY c),
q AS (SELECT c, n, (3 * n) // 10 AS fl, (3 * n) % 10 AS rem FROM cls),
t AS (SELECT (3 * SUM(n) + 9) // 10 - SUM(fl) AS extra FROM q),
o AS (SELECT q.*, row_number() OVER (ORDER BY rem DESC, n DESC, c) AS ord FROM q),
quota AS (SELECT o.c, o.fl + CASE WHEN o.ord <= t.extra THEN 1 ELSE 0 END AS quota FROM o, t)
SELECT r.k AS passage_id, r.c AS author,
       CASE WHEN row_number() OVER (PARTITION BY r.c ORDER BY r.h, r.k) <= quota.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN quota ON r.c = quota.c
"""


def clean_passages_of(df: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(passage_id, author, clean_text) with the normalisation, stop-word and stretch rules applied."""
    return tx.clean_corpus(df, "passage_id", "text", stopwords).select("passage_id", "author", "clean_text")


def write_clean_csv(clean: DataFrame, path: str) -> None:
    """Write cleaned passages as CSV with a header."""
    write_csv(clean, path)


def repair_stretched_words_of(df: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Best dictionary repair of each stretched cleaned token (before shortening)."""
    toks = tx.cleaned_tokens(df, "passage_id", "text", stopwords).select(F.explode("tokens").alias("token"))
    return tx.repair_tokens(toks)


def top_terms_by_author_of(clean: DataFrame, k: int = 100) -> DataFrame:
    return tx.top_terms_by_group(clean, "clean_text", "author", k)


def lexicon_top_terms_of(clean: DataFrame, lexicon: DataFrame, k: int = 100) -> DataFrame:
    return tx.lexicon_top_terms(clean, "clean_text", lexicon, k)


def lemmatized_passages_of(df: DataFrame, lemmas: DataFrame) -> DataFrame:
    return tx.lemmatize(df, "passage_id", "text", lemmas).select("passage_id", "author", "lemmas")


@dataclass
class AuthorData:
    """Labelled passages with split, clean_text and label index, plus the label table."""

    rows: DataFrame
    labels: DataFrame
    _counts: dict | None = None
    _vectors: DataFrame | None = None

    def term_counts(self, ngram_max: int = 1) -> DataFrame:
        """(passage_id, split, term, count) for all rows, computed and written once per n-gram range."""
        if self._counts is None:
            self._counts = {}
        if ngram_max not in self._counts:
            counts = tx.doc_term_counts(self.rows, "passage_id", "clean_text", ngram_max, keep=["split"])
            self._counts[ngram_max] = materialize(counts, self.rows.sparkSession, f"author-terms-{ngram_max}")
        return self._counts[ngram_max]

    def term_vectors(self) -> DataFrame:
        """Every row with its 1-2-gram TF-IDF weights as an MLlib vector, written on first use for all models that read them."""
        if self._vectors is None:
            weights, size = _classifier_tfidf(self)
            self._vectors = _vector_rows(self, weights, "weight", size)
        return self._vectors

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")


def author_data(df: DataFrame, stopwords: DataFrame) -> AuthorData:
    """Clean, split and label the passages once.

    The result is written to the shared work folder and read back: every model below reads
    it several times (vocabularies, weights, fits, scoring), and the written table keeps them
    from re-running the cleaning and the split, and from recomputing it after a lost executor.
    """
    spark = df.sparkSession
    split = split_passages(df).select("passage_id", "split")
    labels = materialize(encode_labels(df, "author", "label"), spark, "author-labels")
    rows = clean_passages_of(df, stopwords).join(split, "passage_id").join(labels, "author")
    return AuthorData(materialize(rows, spark, "author-rows"), labels)


def passage_vocabulary_of(data: AuthorData, ngram_max: int = 1, min_df: int = 1, max_features: int | None = None) -> DataFrame:
    train = data.term_counts(ngram_max).filter(F.col("split") == "train")
    return tx.vocabulary_from_counts(train, "passage_id", min_df, max_features)


def passage_bag_of_words_of(data: AuthorData, vocab: DataFrame, binary: bool = False) -> DataFrame:
    return tx.bag_of_words_from_counts(data.term_counts(1), "passage_id", vocab, binary)


def passage_word_ngrams_of(data: AuthorData) -> DataFrame:
    toks = word_tokens(F.coalesce(F.col("clean_text"), F.lit("")), 2)
    return data.rows.select("passage_id", tx.word_ngrams(toks).alias("ngrams"))


def passage_tfidf_of(data: AuthorData, ngram_max: int = 1, sublinear: bool = False, min_df: int = 1,
                     max_features: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(weights, vocabulary) of the TF-IDF fitted on training rows, for every labelled row."""
    vocab = passage_vocabulary_of(data, ngram_max, min_df, max_features)
    n_train = data.train.select(F.count(F.lit(1))).scalar()
    weights = tx.tfidf_from_counts(data.term_counts(ngram_max), "passage_id", vocab, n_train, sublinear)
    return weights, vocab


def passage_mean_vectors_of(data: AuthorData, vectors: DataFrame) -> DataFrame:
    dim = vectors.select(F.max(F.size("vector"))).scalar()
    return tx.document_vectors(data.rows, "passage_id", "clean_text", vectors, dim)


def training_sentences(data: AuthorData) -> DataFrame:
    """Training clean texts split on spaces, one sentence per passage."""
    return data.train.select(tokenize(F.coalesce("clean_text", F.lit(""))).alias("tokens"))


def train_word_vectors_of(data: AuthorData, size: int = 100, window: int = 5, min_count: int = 1, seed: int = 42) -> DataFrame:
    return tx.train_word_vectors(training_sentences(data), "tokens", size, window, min_count, seed)


def _named(pred: DataFrame, data: AuthorData) -> DataFrame:
    names = data.labels.select(F.col("label").alias("pred"), F.col("author").alias("predicted"))
    return pred.join(names, "pred")


def _vector_rows(data: AuthorData, long: DataFrame, value: str, size) -> DataFrame:
    rows = tm.sparse_features(data.rows.select("passage_id", "author", "label", "split"), "passage_id", long, "index", value, size)
    return materialize(rows, data.rows.sparkSession, "author-vectors")


@dataclass
class Predictions:
    """Predicted authors for train and test rows and the seconds spent fitting."""

    rows: DataFrame
    seconds: float

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test").select("passage_id", "author", "predicted")


def _classifier_tfidf(data: AuthorData, min_df: int = 1):
    weights, vocab = passage_tfidf_of(data, ngram_max=2, sublinear=True, min_df=min_df, max_features=50_000)
    spark = data.rows.sparkSession
    return materialize(weights, spark, "author-tfidf"), vocab.count()


def logistic_predictions(data: AuthorData, C: float = 5.0, max_iter: int = 1000) -> Predictions:
    """Multinomial L2 logistic regression on 1-2-gram sublinear TF-IDF, fitted on training rows."""
    rows = data.term_vectors()
    model, seconds = tm.logistic_regression(rows.filter(F.col("split") == "train"), C, max_iter)
    pred = model.transform(rows).select("passage_id", "author", "split", F.col("prediction").cast("int").alias("pred"))
    return Predictions(_named(pred, data), seconds)


def naive_bayes_predictions(data: AuthorData, alpha: float = 0.1) -> Predictions:
    """Multinomial naive Bayes on 1-2-gram sublinear TF-IDF with min_df 5, fitted on training rows."""
    weights, size = _classifier_tfidf(data, min_df=5)
    start = time.perf_counter()
    train_ids = data.train.select("passage_id", "label")
    train_long = weights.join(train_ids.select("passage_id"), "passage_id")
    pred = tm.naive_bayes(train_long, train_ids, weights, data.rows.select("passage_id"), "passage_id", size, alpha)
    # Closed-form fitting and scoring run together, so the written predictions are what is timed.
    pred = materialize(pred, data.rows.sparkSession, "author-nb")
    seconds = time.perf_counter() - start
    pred = pred.withColumnRenamed("label", "pred").join(data.rows.select("passage_id", "author", "split"), "passage_id")
    return Predictions(_named(pred, data), seconds)


def mlp_predictions(data: AuthorData, kind: str, word_vectors: DataFrame | None = None, hidden: int = 100,
                    max_iter: int | None = 200, seed: int = 0) -> Predictions:
    """One-hidden-layer perceptron over 'bow' counts, 'presence' of words, 'tfidf' weights or 'w2v' mean word vectors.

    Fitted on training rows until the loss stops falling, or for ``max_iter`` passes if given. Rows keep only the terms they have.
    """
    spark, n_classes = data.rows.sparkSession, data.labels.count()
    docs = data.rows.select("passage_id", "author", "label", "split")
    if kind == "w2v":
        vectors = word_vectors if word_vectors is not None else train_word_vectors_of(data)
        rows = docs.join(passage_mean_vectors_of(data, vectors).withColumnRenamed("vector", "value"), "passage_id")
        size = vectors.select(F.max(F.size("vector"))).first()[0]
    else:
        vocab = materialize(passage_vocabulary_of(data), spark, "author-vocabulary")
        size = vocab.count()
        if kind in ("bow", "presence"):
            long = passage_bag_of_words_of(data, vocab, binary=kind == "presence").withColumnRenamed("count", "weight")
        else:
            n_train = data.train.select(F.count(F.lit(1))).scalar()
            long = tx.tfidf_from_counts(data.term_counts(1), "passage_id", vocab, n_train)
        rows = docs.join(tm.sparse_rows(long, "passage_id", "index", "weight"), "passage_id", "left")
        rows = rows.withColumns({"index": F.coalesce("index", F.array().cast("array<int>")), "value": F.coalesce("value", F.array().cast("array<double>"))})
    rows = materialize(rows, spark, "author-inputs")
    start = time.perf_counter()
    network = fit_network(rows.where(F.col("split") == "train"), "passage_id", size, n_classes, (hidden,), max_iter, seed)
    seconds = time.perf_counter() - start
    pred = classify(rows, network).select("passage_id", "author", "split", "pred")
    return Predictions(_named(pred, data), seconds)


def author_presence_predictions(data: AuthorData, report: str | None = None) -> DataFrame:
    """Author of every train and test passage, predicted from which words it holds; fitted until the loss stops falling.

    Precision, recall and F1 per author and ``split`` are written to ``report``, by default a new work folder.
    """
    spark = data.rows.sparkSession
    rows = mlp_predictions(data, "presence", hidden=50, max_iter=None).rows.select("passage_id", "split", "author", "predicted")
    rows = materialize(rows, spark, "author-presence")
    train, test = (classification_report_of(rows.where(F.col("split") == part)).withColumn("split", F.lit(part)) for part in ("train", "test"))
    train.union(test).write.parquet(report or new_path(spark, "author-presence-report"))
    return rows


def classification_report_of(pred: DataFrame) -> DataFrame:
    return ev.classification_report(pred, "author", "predicted")


def model_comparison(data: AuthorData) -> DataFrame:
    """Train and test accuracy, macro F1 and fit time of each author model, ranked, with gain over the best baseline."""
    vectors = train_word_vectors_of(data).cache()
    runs = {
        "BASELINE bow mlp": mlp_predictions(data, "bow"),
        "BASELINE tfidf mlp": mlp_predictions(data, "tfidf"),
        "BASELINE w2v mlp": mlp_predictions(data, "w2v", vectors),
        "lr C=5": logistic_predictions(data, 5.0),
        "lr C=0.5": logistic_predictions(data, 0.5),
        "nb alpha=0.1": naive_bayes_predictions(data, 0.1),
    }
    spark = data.rows.sparkSession
    frames = []
    for name, p in runs.items():
        correct = (F.col("author") == F.col("predicted")).cast("double")
        macro = classification_report_of(p.test).filter(F.col("label") == "macro avg").select("f1").scalar()
        frames.append(p.rows.agg(
            F.lit(name).alias("model"),
            F.avg(F.when(F.col("split") == "train", correct)).alias("train_accuracy"),
            F.avg(F.when(F.col("split") == "test", correct)).alias("test_accuracy"),
        ).withColumn("macro_f1", macro).withColumn("seconds", F.lit(float(p.seconds))))
    table_ = frames[0]
    for f in frames[1:]:
        table_ = table_.unionByName(f)
    # Six model-sized rows, gathered once so the ranking below does not refit every model.
    table_ = spark.createDataFrame(table_.collect(), table_.schema)
    baseline = table_.filter(F.col("model").startswith("BASELINE")).select(F.max("test_accuracy")).scalar()
    rank = F.row_number().over(Window.orderBy(F.col("test_accuracy").desc(), F.col("model"))).cast("int")
    gain = F.col("test_accuracy") - baseline
    return table_.select("model", "train_accuracy", "test_accuracy", "macro_f1", "seconds", rank.alias("rank"),
                         gain.alias("gain"), (F.lit(100.0) * gain / baseline).alias("gain_pct"))
