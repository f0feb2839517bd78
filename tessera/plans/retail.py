"""Retail segmentation: prepare invoice lines, split by date, encode, cluster and profile.

The chain follows a typical k-means study: numbers are zero-filled, the weekday becomes a
one-hot vector fitted on training lines only, k-means runs on the training vectors and test
lines are assigned to the nearest centre. Nothing is scaled before clustering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import day_name
from tessera.operators import clustering as km
from tessera.operators.features import feature_pipeline, fit_transform
from tessera.operators.relational import fill_missing, split_by_time
from tessera.session import table
from tessera.sources.files import read_csv

# First instant of the test period (UTC).
TIME_CUTOFF = "2010-12-13 00:00:00"
NUMERIC = ["quantity", "unit_price", "customer_id"]
LINE_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]


LINE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_date timestamp, "
    "unit_price double, customer_id double, country string"
)


def retail_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """All daily CSV files ``<root>/<day>/*.csv`` with a header as one table, with one type per column over all files."""
    return read_csv(spark, f"{root}/*/*.csv", LINE_SCHEMA)


def retail_prepared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line, numbers null or NaN set to 0, plus the English weekday name of the invoice date."""
    lines = table(spark, base, "retail_lines").select(*LINE_COLUMNS)
    return fill_missing(lines, 0, cols=NUMERIC).withColumn("day_of_week", day_name(F.col("invoice_date")))


_PREPARED_SQL = """
(SELECT invoice_no, stock_code, description,
        COALESCE(quantity, 0) AS quantity, invoice_date,
        CASE WHEN unit_price IS NULL OR NOT (isfinite(unit_price) OR isinf(unit_price)) THEN 0 ELSE unit_price END AS unit_price,
        CASE WHEN customer_id IS NULL OR NOT (isfinite(customer_id) OR isinf(customer_id)) THEN 0 ELSE customer_id END AS customer_id,
        country, dayname(invoice_date AT TIME ZONE 'UTC') AS day_of_week
 FROM retail_lines)
"""

RETAIL_PREPARED_LINES_SQL = f"SELECT * FROM {_PREPARED_SQL}"


def retail_time_split(spark: SparkSession, base: str, cutoff: str = TIME_CUTOFF) -> DataFrame:
    """Prepared lines labelled 'train' before the cutoff and 'test' from it on."""
    return split_by_time(retail_prepared_lines(spark, base), "invoice_date", cutoff)


_SPLIT_SQL = f"""
(SELECT *, CASE WHEN invoice_date < TIMESTAMPTZ '{TIME_CUTOFF}+00' THEN 'train' ELSE 'test' END AS split
 FROM {_PREPARED_SQL} WHERE invoice_date IS NOT NULL)
"""

RETAIL_TIME_SPLIT_SQL = f"SELECT * FROM {_SPLIT_SQL}"


def retail_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """[unit_price, quantity, one-hot weekday] per line; the weekday encoding is fitted on train lines."""
    split = retail_time_split(spark, base)
    _, (out,) = fit_transform(
        feature_pipeline(["unit_price", "quantity"], ["day_of_week"]), split.filter(F.col("split") == "train"), split
    )
    return out.select("invoice_no", "stock_code", "invoice_date", "day_of_week", "split", "features")


RETAIL_FEATURE_VECTORS_SQL = f"""
WITH s AS {_SPLIT_SQL},
idx AS (SELECT day_of_week, row_number() OVER (ORDER BY COUNT(*) DESC, day_of_week) - 1 AS i
        FROM s WHERE split = 'train' GROUP BY day_of_week),
n AS (SELECT COUNT(*) AS l FROM idx)
SELECT s.invoice_no, s.stock_code, s.invoice_date, s.day_of_week, s.split,
       list_concat([s.unit_price, CAST(s.quantity AS DOUBLE)],
                   list_transform(range(n.l), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END)) AS features
FROM s CROSS JOIN n LEFT JOIN idx ON s.day_of_week = idx.day_of_week
"""


@dataclass
class Segmentation:
    model: KMeansModel
    assigned: DataFrame


def retail_segmentation(spark: SparkSession, base: str, k: int = 20, seed: int = 42) -> Segmentation:
    """Fit k-means on training vectors and assign every test line to its nearest centre."""
    vectors = retail_feature_vectors(spark, base)
    model = km.kmeans_fit(vectors.filter(F.col("split") == "train"), k=k, seed=seed)
    test = vectors.filter(F.col("split") == "test")
    return Segmentation(model, km.kmeans_assign(test, model))


def retail_kmeans_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Test lines with their nearest centre (0-19) and the distance to it."""
    seg = retail_segmentation(spark, base)
    return seg.assigned.select("invoice_no", "stock_code", "invoice_date", "features", "cluster", "distance")


def retail_kmeans_centres(spark: SparkSession, base: str) -> DataFrame:
    """The 20 fitted centres, one row each."""
    return km.centres_table(retail_segmentation(spark, base).model, spark)


def retail_silhouette(spark: SparkSession, base: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the test-line clustering, as a one-row table."""
    value = km.silhouette(retail_segmentation(spark, base).assigned)
    return spark.range(1).select(F.lit(value).cast("double").alias("silhouette"))


def retail_cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster of test lines: size, mean price and quantity, and the overall silhouette."""
    seg = retail_segmentation(spark, base)
    score = km.silhouette(seg.assigned)
    # features[0] and features[1] are the zero-filled unit price and quantity of the line.
    profile = seg.assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("features")[0]).alias("mean_unit_price"),
        F.avg(F.col("features")[1]).alias("mean_quantity"),
    )
    return profile.withColumn("silhouette", F.lit(score).cast("double"))
