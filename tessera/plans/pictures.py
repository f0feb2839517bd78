"""Classification of stored image files by their pixels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.png import decode_png
from tessera.operators.features import holdout_split
from tessera.operators.imaging import resize_bilinear
from tessera.operators.network import classify, fit_network
from tessera.session import materialize, table

SIDE = 32
PICTURE_SUFFIX = r"(?i)\.(png|jpe?g)$"


def pixel_rows(files: DataFrame, side: int = SIDE) -> DataFrame:
    """``path`` and ``value``, the ``side`` x ``side`` RGB pixels from 0 to 1, for every file with ``path`` and ``content``.

    Null, empty, cut-off and other contents that can't be decoded give a null ``value``.
    """

    def pixels(content: bytes | None) -> np.ndarray | None:
        try:
            return resize_bilinear(decode_png(content or b"").astype(float), side, side).ravel() / 255
        except ValueError:
            return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                values = [pixels(c.as_py()) for c in part.column("content")]
                yield pa.RecordBatch.from_arrays([part.column("path"), pa.array(values, pa.list_(pa.float32()))], names=["path", "value"])

    return files.select("path", "content").mapInArrow(run, "path string, value array<float>")


def pixel_image_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Predicted class of every picture file, from a dense network that learned from the readable training ones.

    The class of a file is its first folder. Files that can't be decoded are reported with ``readable`` false.
    """
    files = table(spark, base, "image_files").where(F.col("path").rlike(PICTURE_SUFFIX))
    rows = holdout_split(pixel_rows(files), "path").withColumn("class", F.split("path", "/")[0])
    rows = materialize(rows, spark, "pixels")
    readable = rows.where(F.col("value").isNotNull())
    train = readable.where(F.col("split") == "train")
    classes = sorted(r["class"] for r in train.select("class").distinct().collect())
    result = rows.select("path", "class", "split", F.col("value").isNotNull().alias("readable"))
    if not classes:
        return result.withColumn("predicted", F.lit(None).cast("string"))
    names = F.array(*[F.lit(c) for c in classes])
    labelled = train.withColumn("label", (F.array_position(names, F.col("class")) - 1).cast("int"))
    network = fit_network(labelled, "path", 3 * SIDE * SIDE, len(classes), (128, 64), rate=0.002)
    found = classify(readable.select("path", "value"), network).select("path", names[F.col("pred")].alias("predicted"))
    return result.join(found, "path", "left")
