"""Benchmark decontamination by winnowing.

Both sides are cut into word k-grams, and of every ``window - k + 1`` consecutive ones, that is of every
``window`` words, the k-gram with the smallest hash is kept. A window of words that occurs on both sides has the same
minimum there, so the two sets of fingerprints meet in every shared span of ``window`` words or more. Hits are then
extended to whole windows of words and compared as text. Items shorter than a window are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import byte_class, distinct_pieces, runs, slices_by_bytes, text_bytes
from tessera.session import materialize

WINDOW = 10
GRAM = 5
# ASCII digits and letters, and every byte of the characters beyond ASCII.
WORD_BYTES = byte_class([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# The filter that documents are tested against has a fixed size, whatever the benchmark's.
FILTER_BITS = 1 << 26
BITS_PER_ROW = 1 << 15


class Words:
    """Lower-cased words of a batch of texts, with a hash for each and where each text's words begin."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        self.data = LOWER[data]
        inside = WORD_BYTES[self.data]
        self.starts, self.ends = runs(inside, offsets)
        self.first = np.searchsorted(self.starts, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        distinct, which = distinct_pieces(self.data[inside], self.ends - self.starts)
        known = np.array([xxhash.xxh64_intdigest(w) for w in distinct.to_pylist()], np.uint64)
        self.hashes = known[which] if len(which) else known

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.full(n, size, np.uint64)
        for i in range(size):
            total = (total ^ self.hashes[i : n + i]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return total

    def winnowed(self, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the k-grams that are the smallest of some ``window`` words of one text."""
        hashes, span = self.grams(gram), window - gram + 1
        n = len(self.hashes) - window + 1
        if n <= 0:
            return np.empty(0, np.int64), hashes[:0]
        low = np.min(np.lib.stride_tricks.sliding_window_view(hashes, span), axis=1)
        whole = self.text[:n] == self.text[window - 1 :]
        kept = np.zeros(len(hashes), bool)
        for i in range(span):
            kept[i : n + i] |= whole & (hashes[i : n + i] == low)
        at = np.flatnonzero(kept)
        return at, hashes[at]

    def joined(self, first: int, last: int) -> str:
        """The words ``first`` to ``last``, the latter not included, joined by spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[first:last], self.ends[first:last])).decode()


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, window: int, gram: int) -> DataFrame:
    """``item``, ``words`` (each window of words as text), ``size`` and ``prints`` (its fingerprints) of all items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch, "_text"):
                words, out = Words(rows.column("_text")), []
                at, hashes = words.winnowed(window, gram)
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    size = min(window, b - a)
                    if size and size < window:
                        out.append((i, words.joined(a, b), size, [int(words.grams(size)[a].view(np.int64))]))
                    elif size:
                        for s in range(a, b - window + 1):
                            held = hashes[np.searchsorted(at, s) : np.searchsorted(at, s + window - gram + 1)]
                            out.append((i, words.joined(s, s + window), size, held.view(np.int64).tolist()))
                columns = list(zip(*out)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [rows.column("_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                     pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.list_(pa.int64()))],
                    names=["item", "words", "size", "prints"],
                )

    schema = T.StructType([
        T.StructField("item", items.schema[id_col].dataType), T.StructField("words", T.StringType()),
        T.StructField("size", T.IntegerType()), T.StructField("prints", T.ArrayType(T.LongType())),
    ])
    return items.select(items[id_col].alias("_id"), items[text_col].alias("_text")).mapInArrow(run, schema)


def fingerprint_filter(prints: DataFrame) -> np.ndarray:
    """A bit for each fingerprint (column ``print``), 8 MB however many there are."""
    slot = F.pmod("print", F.lit(FILTER_BITS))
    rows = prints.select(F.floor(slot / BITS_PER_ROW).alias("row"), F.pmod(slot, F.lit(BITS_PER_ROW)).alias("bit"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    width = BITS_PER_ROW // 8
    for r in rows.groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[r.row * width : (r.row + 1) * width] = np.frombuffer(r.bits, np.uint8)
    return bits


def candidate_hits(docs: DataFrame, id_col: str, text_col: str, filter_bits, short: list[int], window: int, gram: int) -> DataFrame:
    """``id``, ``n_words`` and ``hits`` of every document: fingerprints in the filter, with the words around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_bits.value
        for batch in batches:
            for rows in slices_by_bytes(batch, "_text"):
                words = Words(rows.column("_text"))
                found = []
                for size in [window, *short]:
                    if size == window:
                        at, hashes = words.winnowed(window, gram)
                    else:
                        hashes = words.grams(size)
                        at = np.flatnonzero(words.text[: len(hashes)] == words.text[size - 1 :])
                        hashes = hashes[at]
                    slot = hashes.view(np.int64) % FILTER_BITS
                    hit = np.flatnonzero(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                    around = window - gram if size == window else 0
                    for p, h in zip(at[hit].tolist(), hashes[hit].view(np.int64).tolist()):
                        i = words.text[p]
                        a = max(words.first[i], p - around)
                        b = min(words.first[i + 1], p + (window if around else size))
                        found.append((i, {"print": h, "at": int(a - words.first[i]), "size": size, "words": words.joined(a, b)}))
                found.sort(key=lambda x: x[0])
                ends = np.searchsorted([i for i, _ in found], np.arange(rows.num_rows + 1)).astype(np.int32)
                hits = pa.ListArray.from_arrays(ends, pa.array([h for _, h in found], hit_type))
                yield pa.RecordBatch.from_arrays([rows.column("_id"), pa.array(np.diff(words.first)), hits], names=["id", "n_words", "hits"])

    hit_type = pa.struct([("print", pa.int64()), ("at", pa.int64()), ("size", pa.int32()), ("words", pa.string())])
    hit = T.StructType([
        T.StructField("print", T.LongType()), T.StructField("at", T.LongType()),
        T.StructField("size", T.IntegerType()), T.StructField("words", T.StringType()),
    ])
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(hit)),
    ])
    return docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text")).mapInArrow(run, schema)


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, gram: int = GRAM,
) -> DataFrame:
    """What every document shares with benchmark items: ``id_col``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the document's words that lie inside a run of ``window`` words that some item has too; an item
    with fewer words counts if it occurs whole. ``items`` are the sorted ids, as strings, of all items with such a run.
    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. Null and empty texts have no
    words and match nothing. Repeated documents are reported each, items without an id still mark words, and an empty
    table on either side gives no hits. Other columns of the tables play no part.
    """
    spark = docs.sparkSession
    windows = materialize(benchmark_windows(items, item_id_col, item_text_col, window, gram), spark, "benchmark")
    prints = windows.select(F.explode("prints").alias("print")).distinct()
    short = [r.size for r in windows.where(F.col("size") < window).select("size").distinct().collect()]
    bits = spark.sparkContext.broadcast(fingerprint_filter(prints))
    found = candidate_hits(docs, id_col, text_col, bits, sorted(short), window, gram)
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), spark, "hits")

    hits = found.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    hits = hits.join(prints, "print", "left_semi")
    parts = F.split("words", " ")
    offsets = F.sequence(F.lit(0), F.size(parts) - F.col("size"))
    spans = hits.where(F.size(parts) >= F.col("size")).select(
        "row", "size",
        F.explode(F.transform(offsets, lambda i: F.struct(
            (F.col("at") + i).alias("at"), F.array_join(F.slice(parts, i + 1, F.col("size")), " ").alias("words")
        ))).alias("span"),
    ).select("row", "size", "span.*").distinct()
    shared = materialize(spans.join(windows.groupBy("words").agg(F.min("size").alias("size")), ["words", "size"]), spark, "shared")

    # Of each word covered, once: windows are short, so their words are listed and counted.
    covered = shared.select("row", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("word"))
    n_hit = covered.distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    named = windows.where("item is not null").select("words", F.col("item").cast("string").alias("item")).distinct()
    of_items = shared.select("row", "words").distinct().join(named, "words").select("row", "item").distinct()
    of_items = of_items.groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return found.select("row", "id", "n_words").join(n_hit, "row", "left").join(of_items, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **named) -> DataFrame:
    """``docs`` without those that share a run of words with a benchmark item, all columns as they were."""
    hit = contamination(docs, items, id_col, text_col, **named).where("n_hit > 0").select(F.col(id_col).alias("_hit_id")).distinct()
    return docs.join(hit, F.col(id_col).eqNullSafe(F.col("_hit_id")), "left_anti")
