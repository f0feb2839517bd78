"""Streaming sources: tables and folders read as file streams, and message topics.

A topic is either a Kafka topic (when bootstrap servers are given and the Kafka connector
is on the classpath) or a folder of Parquet message files with the same columns Kafka
gives: key and value as binary, topic, partition, offset and timestamp. The folder form
lets every job run and be tested without a broker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.files import is_folder

# Columns of a message in a file-backed topic, as the Kafka source presents them.
MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def file_stream(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A folder (or one file) of ``fmt`` files as an unbounded stream with a declared schema.

    New files appearing in the folder are picked up by later micro-batches; the checkpoint
    records which files were read, so a restart neither repeats nor skips one. A micro-batch can be
    limited by its number of files or by their bytes (one file at least), not by both.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_topic(spark: SparkSession, topic: str, servers: str | None = None, offsets: str = "earliest",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of a topic as a stream, key and value decoded to text, with the record timestamp."""
    if servers:
        raw = (
            spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", offsets).load()
        )
    else:
        raw = file_stream(spark, topic, MESSAGE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "timestamp")


def read_topic_batch(spark: SparkSession, topic: str, servers: str | None = None) -> DataFrame:
    """All messages currently in a topic, as a bounded table (key and value as text)."""
    if servers:
        raw = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic).load()
    else:
        raw = spark.read.schema(MESSAGE_SCHEMA).parquet(topic)
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
