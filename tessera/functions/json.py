"""JSON decoding and encoding of message payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def decode_json(payload: Column, schema: StructType | str) -> Column:
    """Struct parsed from text or bytes; unparseable text gives a struct of nulls, undeclared fields are ignored."""
    return F.from_json(payload.cast("string"), schema, {"mode": "PERMISSIVE"})


def encode_json(df: DataFrame, key: str | Column = "key", cols: Sequence[str] | None = None) -> DataFrame:
    """Each row as a ``(key, value)`` message: value is the JSON object of the row, null fields left out.

    ``key`` is either a literal text used for every message or a Column, so messages can be
    spread over topic partitions by a real key. Timestamps are written as ISO-8601 in UTC.
    """
    names = list(cols) if cols else df.columns
    key_col = key if isinstance(key, Column) else F.lit(key)
    value = F.to_json(
        F.struct(*[F.col(f"`{n}`") for n in names]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"},
    )
    return df.select(key_col.cast("string").alias("key"), value.alias("value"))
