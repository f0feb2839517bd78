"""Image-file listings: labelled manifests built from class folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import full_path

# File endings accepted as images, compared case-insensitively.
IMAGE_SUFFIX_PATTERN = "(?i)\\.(png|jpg|jpeg)$"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its path relative to ``root``; file contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "length")
    prefix = full_path(spark, root).rstrip("/") + "/"
    rel = F.get(F.split(F.col("path"), "\\Q" + prefix + "\\E", 2), 1)
    return files.withColumn("rel_path", rel)


def labelled_file_manifest(spark: SparkSession, root: str, classes: Sequence[str]) -> DataFrame:
    """(path, label) for image files of the listed classes.

    A class's files are those in ``root/<class>/images`` when that folder holds files, else
    those directly in ``root/<class>``. ``label`` is the class's position in ``classes``;
    ``path`` is relative to ``root``.
    """
    files = list_files(spark, root)
    parts = F.split(F.col("rel_path"), "/")
    located = files.select(
        F.col("rel_path").alias("path"),
        parts[0].alias("class"),
        (F.size(parts) == 3) & (F.get(parts, 1) == "images"),
        (F.size(parts) == 2),
        F.element_at(parts, -1).alias("file"),
    ).toDF("path", "class", "in_images", "in_class", "file")
    located = located.filter(F.col("in_images") | F.col("in_class"))
    has_images = located.groupBy("class").agg(F.max(F.col("in_images").cast("int")).alias("has_images"))
    class_table = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], "class string, label int")
    located = located.filter(F.col("file").rlike(IMAGE_SUFFIX_PATTERN))
    kept = located.join(has_images, "class").filter(F.col("in_images") == (F.col("has_images") == 1))
    return kept.join(class_table, "class").select("path", "label")
