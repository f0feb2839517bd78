"""Running streams to completion, keeping their results, and publishing messages.

Results of stateful queries are written by ``foreachBatch``: each micro-batch goes to its own
folder named by batch id with overwrite, so a batch replayed after a failure replaces its
earlier attempt and the output stays exactly-once. The final state of an update-mode query
is then, per key, the row of the latest batch that changed it; for complete mode it is the
latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.json import encode_json
from tessera.sources.files import is_folder


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_batches(stream: DataFrame, out: str, checkpoint: str, mode: str = "update",
                  trigger: str | None = "availableNow") -> StreamingQuery:
    """Start a query writing every micro-batch's rows to ``out/batch_id=<n>``."""

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(save)
    return _trigger(writer, trigger).start()


def final_state(spark: SparkSession, out: str, keys: Sequence[str], mode: str = "update") -> DataFrame:
    """The result table after the last micro-batch written by :func:`write_batches`."""
    rows = spark.read.parquet(out)
    columns = [c for c in rows.columns if c != "batch_id"]
    values = [c for c in columns if c not in set(keys)]
    if mode == "complete":
        last = rows.select(F.max("batch_id")).scalar()
        return rows.filter(F.col("batch_id") == last).select(*columns)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"__v.{c}").alias(c) for c in columns])


def run_to_final_state(spark: SparkSession, stream: DataFrame, keys: Sequence[str], out: str, checkpoint: str,
                       mode: str = "update", trigger: str | None = "availableNow") -> DataFrame:
    """Run a stateful stream until the available input is consumed and return its final state."""
    query = write_batches(stream, out, checkpoint, mode, trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not is_folder(spark, out):
        return spark.createDataFrame([], stream.schema)
    return final_state(spark, out, keys, mode)


def append_to_folder(stream: DataFrame, out: str, checkpoint: str, fmt: str = "parquet",
                     trigger: str | None = "availableNow") -> StreamingQuery:
    """Append a stateless stream's rows to a file sink; the sink's log makes it exactly-once."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint).option("path", out)
    return _trigger(writer, trigger).start()


def _as_messages(df: DataFrame, key: str | None, key_col: str | None) -> DataFrame:
    msgs = encode_json(df, F.col(key_col) if key_col else (key or "key"))
    return msgs.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish_stream(stream: DataFrame, topic: str, checkpoint: str, servers: str | None = None, key: str = "key",
                   key_col: str | None = None, trigger: str | None = "availableNow") -> StreamingQuery:
    """Append each row as a JSON message to a topic; resumes from ``checkpoint`` after a stop.

    Every message gets the text ``key`` as its key unless ``key_col`` names a column, which
    spreads messages over topic partitions instead of sending all to one.
    """
    msgs = _as_messages(stream, key, key_col)
    if servers:
        writer = (msgs.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
                  .option("checkpointLocation", checkpoint))
    else:
        framed = msgs.select("key", "value", F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                             F.lit(None).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"))
        writer = framed.writeStream.format("parquet").option("path", topic).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), trigger).start()


def publish_batch(df: DataFrame, topic: str, servers: str | None = None, key: str = "key", key_col: str | None = None) -> None:
    """Publish a bounded table as JSON messages in one distributed write."""
    msgs = _as_messages(df, key, key_col)
    if servers:
        msgs.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    else:
        msgs.select("key", "value", F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                    F.lit(None).cast("long").alias("offset"), F.current_timestamp().alias("timestamp")
                    ).write.mode("append").parquet(topic)
