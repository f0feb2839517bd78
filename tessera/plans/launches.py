"""Jobs over a fetched launch feed: the image URLs it names and which of them are already stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table
from tessera.sources.images import list_files

# Declared layout of one fetched feed page (fields the jobs do not use are ignored).
LAUNCH_PAGE_SCHEMA = (
    "count long, next string, previous string, results array<struct<id string, name string, net string, "
    "status struct<id int, name string>, image string, pad struct<name string, location struct<name string>>>>"
)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed pages from JSON files (one object per file or per line) with the declared schema."""
    return spark.read.schema(LAUNCH_PAGE_SCHEMA).option("multiLine", "true").json(path)


def image_urls_of(pages: DataFrame) -> DataFrame:
    """Distinct non-empty image URLs of all results, with file name (text after the last '/') and reference count."""
    images = pages.select(F.explode("results").alias("r")).select(F.col("r.image").alias("image_url"))
    images = images.filter(F.col("image_url").isNotNull() & (F.col("image_url") != ""))
    return images.groupBy("image_url").agg(F.count(F.lit(1)).alias("refs")).select(
        "image_url", F.substring_index("image_url", "/", -1).alias("file_name"), "refs"
    )


def launch_image_urls(spark: SparkSession, base: str) -> DataFrame:
    return image_urls_of(table(spark, base, "launch_pages"))


LAUNCH_IMAGE_URLS_SQL = """
SELECT image_url, regexp_extract(image_url, '[^/]*$') AS file_name, COUNT(*) AS refs
FROM (SELECT unnest(results).image AS image_url FROM launch_pages) WHERE image_url IS NOT NULL AND image_url <> ''
GROUP BY image_url
"""


def stored_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the files already stored under ``folder``."""
    return list_files(spark, folder).select(F.element_at(F.split("rel_path", "/"), -1).alias("file_name")).distinct()


def asset_inventory(urls: DataFrame, stored: DataFrame) -> DataFrame:
    """Per wanted file name: distinct URLs giving it, and whether a stored file has that name.

    The row count is the number of distinct images wanted.
    """
    wanted = urls.groupBy("file_name").agg(F.countDistinct("image_url").alias("urls"))
    present = stored.select("file_name").distinct().withColumn("stored", F.lit(True))
    return wanted.join(present, "file_name", "left").select("file_name", "urls", F.coalesce("stored", F.lit(False)).alias("stored"))
