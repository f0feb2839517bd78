"""Jobs over stored image embeddings: parsing, class shares, splits, neighbours, scoring and heads.

``image_embeddings`` holds (image, class, embeddings_str) where the text is a JSON-like list
of 512 numbers, null for images that failed. Parsing is a native ``from_json`` into
``array<double>``, so no Python runs per row.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import parse_vector, squared_distance, vector_to_columns
from tessera.operators import evaluation as ev
from tessera.operators import neural as nn
from tessera.operators.features import encode_labels, holdout_split, stratified_split
from tessera.operators.neighbours import near_neighbours
from tessera.operators.relational import label_distribution
from tessera.session import materialize, table

# Class order of the image data set; a class's label is its position in this list.
IMAGE_CLASSES = ["sedan", "hatchback", "pickup", "van", "convertible"]
EMBEDDING_DIM = 512


def embedding_vector_parse(spark: SparkSession, base: str) -> DataFrame:
    """(image, class, vector, dim): the stored text as numbers; null text or non-array text gives null."""
    return parse_embeddings(table(spark, base, "image_embeddings"))


def parse_embeddings(df: DataFrame, text: str = "embeddings_str") -> DataFrame:
    vector = parse_vector(F.col(text))
    return df.select("image", "class", vector.alias("vector")).withColumn(
        "dim", F.when(F.col("vector").isNotNull(), F.size("vector")).cast("int")
    )


EMBEDDING_VECTOR_PARSE_SQL = """
SELECT image, class, v AS vector, CAST(len(v) AS INTEGER) AS dim
FROM (SELECT image, class, TRY_CAST(embeddings_str AS DOUBLE[]) AS v FROM image_embeddings)
"""


def usable_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Images whose embedding parses to exactly 512 values."""
    return embedding_vector_parse(spark, base).filter(F.col("dim") == EMBEDDING_DIM)


def embedding_columns(spark: SparkSession, base: str) -> DataFrame:
    """Usable embeddings as one column per value, ``e0`` to ``e511``, for tools that take flat tables."""
    return usable_embeddings(spark, base).select("image", "class", *vector_to_columns(F.col("vector"), EMBEDDING_DIM))


EMBEDDING_COLUMNS_SQL = f"""
SELECT image, class, {", ".join(f"v[{i + 1}] AS e{i}" for i in range(EMBEDDING_DIM))}
FROM (SELECT image, class, TRY_CAST(embeddings_str AS DOUBLE[]) AS v FROM image_embeddings) WHERE len(v) = {EMBEDDING_DIM}
"""


def usable_table(spark: SparkSession, base: str) -> DataFrame:
    """Usable embeddings written once to the work folder.

    Model fits read their input many times; reading a written table keeps them from parsing
    the text again on every pass and hands MLlib only rows already known to be complete.
    """
    return materialize(usable_embeddings(spark, base), spark, "usable-embeddings")


def image_class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Images per class and their percentage of all rows, failed embeddings included."""
    return label_distribution(table(spark, base, "image_embeddings"), "class")


IMAGE_CLASS_DISTRIBUTION_SQL = """
SELECT class, COUNT(*) AS count, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent FROM image_embeddings GROUP BY class
"""


def image_stratified_split(spark: SparkSession, base: str, test: float = 0.3, seed: int = 0) -> DataFrame:
    """Exact stratified 70/30 split of the usable images by class."""
    return stratified_split(usable_embeddings(spark, base), "image", "class", test, seed).select("image", "class", "split")


IMAGE_STRATIFIED_SPLIT_SQL = """
WITH v AS (SELECT image, class, TRY_CAST(embeddings_str AS DOUBLE[]) AS vec FROM image_embeddings),
r AS (SELECT image AS k, class AS c, md5('0:' || image) AS h FROM v WHERE len(vec) = 512),
cls AS (SELECT c, COUNT(*) AS n FROM r GROUP BY c),
q AS (SELECT c, n, (3 * n) // 10 AS fl, (3 * n) % 10 AS rem FROM cls),
t AS (SELECT (3 * SUM(n) + 9) // 10 - SUM(fl) AS extra FROM q),
o AS (SELECT q.*, row_number() OVER (ORDER BY rem DESC, n DESC, c) AS ord FROM q),
quota AS (SELECT o.c, o.fl + CASE WHEN o.ord <= t.extra THEN 1 ELSE 0 END AS quota FROM o, t)
SELECT r.k AS image, r.c AS class,
       CASE WHEN row_number() OVER (PARTITION BY r.c ORDER BY r.h, r.k) <= quota.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN quota ON r.c = quota.c
"""


def image_holdout_split(spark: SparkSession, base: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Label-blind seeded split of every image; about ``test`` of them are held out."""
    return holdout_split(table(spark, base, "image_embeddings"), "image", test, seed).select("image", "split")


IMAGE_HOLDOUT_SPLIT_SQL = """
SELECT image, CASE WHEN CAST(('0x' || substr(md5('42:' || image), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.2
                   THEN 'test' ELSE 'train' END AS split
FROM image_embeddings
"""


def nearest_images(spark: SparkSession, base: str, query: str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` images nearest to ``query`` (default: the smallest usable name) by Euclidean distance.

    The query vector is a scalar subquery of the same plan, so every candidate's distance is
    a map-side expression followed by a bounded top-k; nothing is collected.
    """
    rows = usable_embeddings(spark, base)
    name = F.lit(query) if query is not None else rows.select(F.min("image")).scalar()
    target = rows.filter(F.col("image") == name).select("vector").scalar()
    scored = (
        rows.filter(F.col("image") != name)
        .withColumn("__q", target)
        .withColumn("distance", F.sqrt(squared_distance(F.col("vector"), F.col("__q"))))
    )
    top = scored.orderBy("distance", "image").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy("distance", "image")).cast("int")).select(
        "image", "class", "distance", "rank"
    )


NEAREST_IMAGES_SQL = """
WITH v AS (SELECT image, class, TRY_CAST(embeddings_str AS DOUBLE[]) AS vec FROM image_embeddings),
u AS (SELECT * FROM v WHERE len(vec) = 512),
q AS (SELECT image, vec FROM u ORDER BY image LIMIT 1),
d AS (SELECT u.image, u.class, list_distance(u.vec, q.vec) AS distance FROM u, q WHERE u.image <> q.image)
SELECT image, class, distance, CAST(row_number() OVER (ORDER BY distance, image) AS INTEGER) AS rank
FROM d ORDER BY distance, image LIMIT 5
"""


def similar_image_pairs(spark: SparkSession, base: str, k: int = 5, cell_size: int = 100, probes: int = 12,
                        seed: int = 7) -> DataFrame:
    """For every image, up to ``k`` near images found by hashing to cells, with exact distances.

    Each image looks for neighbours only in the ``probes`` cells whose members are expected nearest; no all-pairs
    join is formed. Distances are exact; ranks follow them, ties by name.
    """
    return near_neighbours(usable_table(spark, base).select("image", "vector"), k, cell_size, probes, seed)


def labelled_split(spark: SparkSession, base: str) -> DataFrame:
    """Usable images with their stratified split and the class position as label."""
    classes = spark.createDataFrame([(c, i) for i, c in enumerate(IMAGE_CLASSES)], "class string, label int")
    return usable_embeddings(spark, base).join(image_stratified_split(spark, base).select("image", "split"), "image").join(
        classes, "class"
    )


def dense_train_history(spark: SparkSession, base: str, hidden: int = 16, epochs: int = 50, eta: float = 0.1,
                        l2: float = 0.0, seed: int = 0):
    """Train the tanh/softmax network on the stratified split; returns (history, final weights)."""
    return nn.dense_train(spark, labelled_split(spark, base), "vector", "label", "split", len(IMAGE_CLASSES),
                          hidden=hidden, epochs=epochs, eta=eta, l2=l2, seed=seed)


def dense_train(spark: SparkSession, base: str) -> DataFrame:
    """Per-epoch train and validation loss and accuracy of a 512-16-5 network trained for 50 epochs."""
    history, _ = dense_train_history(spark, base)
    return history


def frozen_head_predictions(spark: SparkSession, base: str, hidden: tuple[int, ...] = (64,), max_iter: int = 200,
                            seed: int = 0) -> tuple[DataFrame, float]:
    """Train an MLP head on frozen embeddings of the training split; predict the test split.

    Returns the predictions and the seconds spent fitting.
    """
    usable = usable_table(spark, base)
    split = stratified_split(usable, "image", "class").select("image", "split")
    data = materialize(usable.join(split, "image"), spark, "image-head-input")
    train = data.filter(F.col("split") == "train")
    # Spark knows the size of a written table before it plans a join, so the few labels go to the rows and no vector is shuffled.
    labels = materialize(encode_labels(train, "class", "label"), spark, "image-labels")
    train = train.join(labels, "class")
    n_classes = labels.count()
    start = time.perf_counter()
    model = nn.mlp_classifier(train, "vector", "label", n_classes, hidden=hidden, max_iter=max_iter, seed=seed)
    seconds = time.perf_counter() - start
    scored = nn.mlp_predict(model, data.filter(F.col("split") == "test"), "vector")
    named = scored.join(labels.select(F.col("class").alias("predicted"), F.col("label").alias("pred_index")), "pred_index")
    return named.select("image", "class", "predicted", "probability"), seconds


def frozen_embedding_head(spark: SparkSession, base: str) -> DataFrame:
    """Test images with true class, predicted class and the predicted class's probability."""
    return frozen_head_predictions(spark, base)[0]


def image_classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the frozen-head predictions, plus averages."""
    return ev.classification_report(frozen_embedding_head(spark, base), "class", "predicted")


# Settings random search draws from, with replacement.
SEARCH_SPACE = {
    "learning_rate": [0.001, 0.01, 0.1],
    "dropout": [0.2, 0.3, 0.4, 0.5],
    "batch_size": [32, 64, 128, 256],
}


def random_search(spark: SparkSession, base: str, trials: int = 5, epochs: int = 20, patience: int = 3,
                  seed: int = 42) -> DataFrame:
    """Random search over learning rate, dropout and batch size for a 128-64 ReLU classifier.

    Settings are drawn with replacement from :data:`SEARCH_SPACE`; each trial trains on the
    'train' rows of the holdout split and keeps its best validation accuracy. The first trial
    reaching the highest accuracy is chosen. All trials read the same rows, which are parsed and written once.
    """
    classes = spark.createDataFrame([(c, i) for i, c in enumerate(IMAGE_CLASSES)], "class string, label int")
    split = image_holdout_split(spark, base).select("image", "split")
    data = usable_embeddings(spark, base).join(split, "image").join(classes, "class")
    data = nn.training_rows(data, "vector", "label", "split")
    rng = np.random.default_rng(seed)
    rows = []
    for trial in range(1, trials + 1):
        lr = float(rng.choice(SEARCH_SPACE["learning_rate"]))
        drop = float(rng.choice(SEARCH_SPACE["dropout"]))
        batch = int(rng.choice(SEARCH_SPACE["batch_size"]))
        history = nn.averaged_sgd_epochs(data, len(IMAGE_CLASSES), (128, 64), lr, drop, batch, epochs, patience, seed + trial)
        best = max((h[2] for h in history), default=0.0)
        rows.append((trial, lr, drop, batch, float(best)))
    data.unpersist()
    top = max(r[4] for r in rows)
    first = next(r[0] for r in rows if r[4] == top)
    out = [(t, lr, d, b, acc, t == first) for t, lr, d, b, acc in rows]
    return spark.createDataFrame(out, "trial int, learning_rate double, dropout double, batch_size int, "
                                      "val_accuracy double, chosen boolean")
