"""Feature operators: category indexing, one-hot vectors, assembly and repeatable splits.

Fitted state (category indexes, label indexes) is a small DataFrame computed from training
rows and joined back, so a fitted encoding is applied to train and test rows alike and
unseen values are handled explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_fraction, seeded_md5

# Hex digits of the md5 key used to bucket rows when ranking inside a class.
_BUCKET_DIGITS = 4


def index_categories(col: str, out: str, invalid: str = "keep") -> StringIndexer:
    """Category to index by falling training frequency (ties by value); unseen values share index L."""
    return StringIndexer(inputCol=col, outputCol=out, handleInvalid=invalid, stringOrderType="frequencyDesc")


def one_hot(col: str, out: str, drop_last: bool = True) -> OneHotEncoder:
    """Indicator vector over the categories of an index column.

    After :func:`index_categories` with 'keep', the last category is the shared unseen index,
    so with ``drop_last`` every seen category has a slot and an unseen value is all zeros.
    """
    return OneHotEncoder(inputCols=[col], outputCols=[out], dropLast=drop_last)


def assemble_features(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    """Concatenate numbers and vectors into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep")


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str], out: str = "features") -> Pipeline:
    """Index and one-hot encode each categorical column, then assemble ``numeric + one-hots``."""
    stages = []
    encoded = []
    for name in categorical:
        stages.append(index_categories(name, f"{name}__idx"))
        stages.append(one_hot(f"{name}__idx", f"{name}__vec"))
        encoded.append(f"{name}__vec")
    stages.append(assemble_features([*numeric, *encoded], out))
    return Pipeline(stages=stages)


def fit_transform(pipeline: Pipeline, train: DataFrame, *frames: DataFrame, out: str = "features") -> tuple[PipelineModel, list[DataFrame]]:
    """Fit on ``train`` only and apply to each frame; the vector becomes ``array<double>``."""
    model = pipeline.fit(train)
    outputs = []
    for frame in frames:
        done = model.transform(frame)
        helper = [c for c in done.columns if c.endswith("__idx") or c.endswith("__vec")]
        outputs.append(done.withColumn(out, vector_to_array(F.col(out))).drop(*helper))
    return model, outputs


def encode_labels(df: DataFrame, col: str, out: str = "label") -> DataFrame:
    """Distinct non-null labels with their 0-based position in ascending order.

    The ranking runs over the distinct labels only (one row per class), never the rows.
    """
    labels = df.select(F.col(col)).filter(F.col(col).isNotNull()).distinct()
    return labels.withColumn(out, (F.row_number().over(Window.orderBy(F.col(col))) - 1).cast("int"))


def holdout_split(df: DataFrame, key: str, test: float = 0.2, seed: int = 42, out: str = "split") -> DataFrame:
    """Label-blind split: 'test' when the md5 hash of ``seed:key`` falls below ``test``."""
    return df.withColumn(out, F.when(hash_fraction(F.lit(seed), F.col(key)) < test, "test").otherwise("train"))


def stratified_split(df: DataFrame, key: str, label: str, test: float = 0.3, seed: int = 0, out: str = "split") -> DataFrame:
    """Exact stratified split with ``ceil(test * n)`` test rows shared by largest remainder.

    Each class first gets ``floor(test * n_c)`` test rows; the remaining slots go to the classes
    with the largest exact fractional parts (ties to the larger class, then the smaller label).
    Inside a class, rows are taken by md5 of ``seed:key``, then key.

    No class is ever sorted in one task: rows are counted per (class, hash bucket), a running
    sum over the buckets finds the bucket where each quota ends, and only the rows of that
    one bucket are ranked. A class holding a third of the data therefore costs one
    aggregation, not one giant sort.
    """
    frac = Fraction(str(test))
    p, q = frac.numerator, frac.denominator
    rows = df.filter(F.col(label).isNotNull()).withColumn("__h", seeded_md5(F.lit(seed), F.col(key)))
    rows = rows.withColumn("__b", F.substring("__h", 1, _BUCKET_DIGITS))

    classes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    whole = Window.partitionBy()
    classes = (
        classes.withColumn("__floor", F.floor(F.col("__n") * p / q).cast("bigint"))
        .withColumn("__rem", (F.col("__n") * p) % q)
        .withColumn("__total", F.ceil(F.sum("__n").over(whole) * p / q).cast("bigint"))
        .withColumn("__extra", F.col("__total") - F.sum("__floor").over(whole))
        .withColumn("__order", F.row_number().over(Window.orderBy(F.col("__rem").desc(), F.col("__n").desc(), F.col(label))))
        .withColumn("__quota", F.col("__floor") + F.when(F.col("__order") <= F.col("__extra"), 1).otherwise(0))
        .select(label, "__quota")
    )

    buckets = rows.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__c"))
    running = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.join(classes, label)
        .withColumn("__upto", F.sum("__c").over(running))
        .withColumn("__before", F.col("__upto") - F.col("__c"))
        .withColumn("__kind", F.when(F.col("__upto") <= F.col("__quota"), "test")
                    .when(F.col("__before") >= F.col("__quota"), "train").otherwise("edge"))
        .select(label, "__b", "__kind", (F.col("__quota") - F.col("__before")).alias("__left"))
    )
    tagged = rows.join(buckets, [label, "__b"])
    edge = tagged.filter(F.col("__kind") == "edge")
    rank = F.row_number().over(Window.partitionBy(label).orderBy("__h", key))
    edge = edge.withColumn("__kind", F.when(rank <= F.col("__left"), "test").otherwise("train"))
    done = tagged.filter(F.col("__kind") != "edge").unionByName(edge)
    return done.withColumn(out, F.col("__kind")).drop("__h", "__b", "__kind", "__left")
