"""Token ids as files: documents in ascending id order, coded in groups with shared frequency tables.

The files are Parquet, so Spark commits them whole on any storage and a lost task is simply written again.
Each row is one group of documents: their ids and lengths, the frequency table, and the coded blocks with their
checkpoints and checksums (see :mod:`tessera.llm.range_coder`). Any row can be decoded by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import ragged_take, slices_by_bytes
from tessera.llm.range_coder import Coded, decode, encode
from tessera.llm.tokenizers import encoder, read_vocabulary

GROUP_IDS = 1 << 20
ARRAYS = {
    "symbols": "<i4", "frequencies": "<i4", "words": "<u4", "places": "<i8", "states": "<u8", "checksums": "<i8",
}


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of every whole text, ``end_id`` after each, to a new folder ``path``.

    No special tokens are added. A null or empty text is just the end id; documents with a null id come first,
    and rows that share an id lie side by side in order of their text. An empty table gives a folder without groups.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, tokenizer_file))
    id_type = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(vocabulary.value), TaskContext.get().partitionId()
        names, parts, lengths, held, number, before = [], [], [], 0, 0, 0

        def group() -> pa.RecordBatch:
            coded = encode(np.concatenate(parts))
            row = {
                "part": part, "number": number, "before": before, "n_ids": coded.n_ids, "steps": coded.steps,
                "docs": pa.concat_arrays(names), "lengths": np.concatenate(lengths),
            } | {k: getattr(coded, k).astype(t).tobytes() for k, t in ARRAYS.items()}
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) if f.name != "docs" else
                                               pa.ListArray.from_arrays([0, len(row["docs"])], row["docs"]) for f in arrow], schema=arrow)

        arrow = None
        for batch in batches:
            for rows in slices_by_bytes(batch, "_text"):
                if arrow is None:
                    arrow = pa.schema([
                        ("part", pa.int32()), ("number", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                        ("steps", pa.int32()), ("docs", pa.list_(pa.field("element", rows.column("_id").type))),
                        ("lengths", pa.list_(pa.int64())), *((k, pa.binary()) for k in ARRAYS),
                    ])
                known, which, first = coder.segments(rows.column("_text"))
                sizes = np.array([len(i) // 4 for i in known], np.int64)
                pool = np.frombuffer(b"".join(known), np.uint32)
                starts = (np.cumsum(sizes) - sizes)[which] if len(which) else np.empty(0, np.int64)
                sizes = sizes[which] if len(which) else np.empty(0, np.int64)
                ids = pool[ragged_take(starts, sizes)] if len(which) else np.empty(0, np.uint32)
                ends = np.concatenate([[0], np.cumsum(sizes)])[first[1:]]
                parts.append(np.insert(ids, ends, end_id))
                names.append(rows.column("_id"))
                lengths.append(np.diff(ends, prepend=0) + 1)
                held += len(parts[-1])
                if held >= GROUP_IDS:
                    yield group()
                    number, before = number + 1, before + held
                    names, parts, lengths, held = [], [], [], 0
        if held:
            yield group()

    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("number", T.IntegerType()),
        T.StructField("before", T.LongType()), T.StructField("n_ids", T.LongType()), T.StructField("steps", T.IntegerType()),
        T.StructField("docs", T.ArrayType(id_type)), T.StructField("lengths", T.ArrayType(T.LongType())),
        *(T.StructField(k, T.BinaryType()) for k in ARRAYS),
    ])
    rows = docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"))
    # Range partitions are numbered in order of the id, and so are the groups within them.
    ordered = rows.repartitionByRange("_id").sortWithinPartitions("_id", "_text")
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``id_col``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    return _decoded(spark, path, id_col, "ids", "array<int>")


def token_digests(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Like :func:`read_token_files`, with ``ids_crc32``, the checksum of the ids as 32-bit little-endian, instead of them."""
    return _decoded(spark, path, id_col, "ids_crc32", "bigint")


def _decoded(spark: SparkSession, path: str, id_col: str, last: str, kind: str) -> DataFrame:
    files = spark.read.parquet(path)
    # One row per file written, so small enough to broadcast; the running total places each file among the others.
    per_part = files.groupBy("part").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                raw = {k: np.frombuffer(row[k].as_py(), t) for k, t in ARRAYS.items()}
                blocks = len(raw["checksums"])
                raw |= {"places": raw["places"].reshape(blocks, -1), "states": raw["states"].reshape(blocks, -1, 128)}
                ids = decode(Coded(n_ids=row["n_ids"].as_py(), steps=row["steps"].as_py(), **raw))
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                if last == "ids":
                    values = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32))
                else:
                    data = memoryview(ids.astype("<u4").tobytes())
                    values = pa.array([zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends, lengths)], pa.int64())
                start = row["before"].as_py() + row["offset"].as_py() + ends - lengths
                yield pa.RecordBatch.from_arrays([row["docs"].values, pa.array(start), pa.array(lengths), values], names=names)

    names = [id_col, "start", "n_tokens", last]
    id_type = files.schema["docs"].dataType.elementType.simpleString()
    return files.join(F.broadcast(offsets), "part").mapInArrow(run, f"`{id_col}` {id_type}, start long, n_tokens long, {last} {kind}")
