"""Change-message jobs: decode title-change messages, keep season-length changes, count them per hour.

Messages carry a JSON value {TITLE_ID, CHANGE_TYPE, CREATED_AT}. Decoding uses a declared
schema: a TITLE_ID given as text, or missing, is null; an unparseable value decodes to all
nulls. Windows use the message's record time, not CREATED_AT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json import decode_json
from tessera.session import new_path
from tessera.streaming import sinks
from tessera.streaming.sources import file_stream
from tessera.streaming.windows import tumbling_count

CHANGE_SCHEMA = "TITLE_ID int, CHANGE_TYPE string, CREATED_AT string"
MESSAGE_TABLE_SCHEMA = "msg_offset long, msg_partition int, msg_key string, value string, msg_ts timestamp"
SEASON_LENGTH = "season_length"


def decode_changes(messages: DataFrame, change_type: str | None = SEASON_LENGTH) -> DataFrame:
    """(msg_offset, title_id, change_type, created_at, msg_ts), keeping one exact change type if given."""
    v = decode_json(F.col("value"), CHANGE_SCHEMA)
    rows = messages.select(
        "msg_offset", v["TITLE_ID"].alias("title_id"), v["CHANGE_TYPE"].alias("change_type"),
        v["CREATED_AT"].alias("created_at"), "msg_ts",
    )
    return rows.filter(F.col("change_type") == change_type) if change_type is not None else rows


def hourly_change_counts(messages: DataFrame, change_type: str = SEASON_LENGTH) -> DataFrame:
    """Kept messages per one-hour record-time window and title id."""
    counted = tumbling_count(decode_changes(messages, change_type), "msg_ts", "1 hour", keys=["title_id"], name="change_count")
    return counted.select("window_start", "window_end", "title_id", "change_count")


def message_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, f"{base.rstrip('/')}/change_messages.parquet", MESSAGE_TABLE_SCHEMA,
                       max_files_per_trigger=max_files_per_trigger)


def title_change_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Final complete-mode table of hourly season-length change counts per title."""
    stream = hourly_change_counts(message_stream(spark, base))
    return sinks.run_to_final_state(spark, stream, ["window_start", "title_id"], new_path(spark, "title-hourly-out"),
                                    new_path(spark, "title-hourly-ckpt"), mode="complete")


def title_change_season_filter(spark: SparkSession, base: str) -> DataFrame:
    """Union of every micro-batch of the stateless season-length filter, appended to a file sink."""
    out = new_path(spark, "title-season-out")
    query = sinks.append_to_folder(decode_changes(message_stream(spark, base)), out, new_path(spark, "title-season-ckpt"))
    query.awaitTermination()
    return spark.read.schema("msg_offset long, title_id int, change_type string, created_at string, msg_ts timestamp").parquet(out)


_DECODED_SQL = """
(SELECT msg_offset, msg_ts,
        CASE WHEN json_valid(value) AND json_type(value, '$.TITLE_ID') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(value, '$.TITLE_ID') AS INTEGER) END AS title_id,
        CASE WHEN json_valid(value) THEN json_extract_string(value, '$.CHANGE_TYPE') END AS change_type,
        CASE WHEN json_valid(value) THEN json_extract_string(value, '$.CREATED_AT') END AS created_at
 FROM change_messages)
"""

TITLE_CHANGE_SEASON_FILTER_SQL = f"""
SELECT msg_offset, title_id, change_type, created_at, msg_ts FROM {_DECODED_SQL} WHERE change_type = 'season_length'
"""

TITLE_CHANGE_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', msg_ts AT TIME ZONE 'UTC') AS window_start,
       date_trunc('hour', msg_ts AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end, title_id, COUNT(*) AS change_count
FROM {_DECODED_SQL} WHERE change_type = 'season_length' GROUP BY 1, 2, 3
"""
