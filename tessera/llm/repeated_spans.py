"""Removal of byte strings that occur more than once, by longest previous factors over all documents.

In a suffix array, suffixes that begin alike lie side by side, and the smallest position among them tells whether a string
occurs earlier. One array over a whole corpus can't be built in pieces, but only suffixes that agree in ``span`` bytes
matter here, and for these any order that puts equal strings together will do: Spark sorts by hashes of the strings.

Not every position needs a row. Each window of ``span`` bytes has an anchor: the place, among its first ``REACH``, where
eight bytes hash lowest. It depends on the window's content only, so equal windows have it at the same offset. Neighbouring
windows mostly share their anchor and form one row, with two hashes: of the bytes that all windows with this anchor
hold (``core``), and of all bytes they cover (``whole``). A core that occurs once settles the row, and so does a whole
that occurs twice. What is left lies at the edges of repeated passages. There the bytes around the core are kept, and the
row is cut into blocks of ``BLOCK`` windows that are settled in the same way, then into single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import ragged_take, slices_by_bytes, text_bytes
from tessera.session import materialize

REACH = 256
BLOCK = 16
BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 2 << 20
PLACE_BITS = np.uint64(28)
SALTS = 64


class RollingHash:
    """Hashes of any substrings of ``data`` from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.back = self._powers(pow(BASE, -1, 1 << 64), n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._powers(BASE, n)[:-1], out=self.sums[1:])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.ones(n, np.uint64)
        done = 1
        while done < n:
            step = np.uint64(pow(base, done, 1 << 64))
            out[done : 2 * done] = out[: min(done, n - done)] * step
            done *= 2
        return out

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        return x ^ (x >> np.uint64(32))


def anchors(data: np.ndarray, longest: int = 1 << int(PLACE_BITS)) -> np.ndarray:
    """For each window start, where the lowest hash of eight bytes lies among the first ``REACH`` places.

    Data beyond ``longest``, for which places have no room beside the hashes, are done in overlapping parts.
    """
    if len(data) > longest:
        step = longest - REACH - 8
        return np.concatenate([anchors(data[i : i + longest])[:step] + i for i in range(0, len(data), step)])
    key = np.zeros(len(data), np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : len(data) + i]
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    key = (key >> PLACE_BITS << PLACE_BITS) | np.arange(len(data), dtype=np.uint64)
    rows = np.full(-(-(len(data) + REACH) // REACH) * REACH, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(data)] = key
    rows = rows.reshape(-1, REACH)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    low = np.minimum(behind[: len(data)], ahead[REACH - 1 : len(data) + REACH - 1])
    return (low & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)


def _stretches(docs: DataFrame, span: int) -> DataFrame:
    """Each run of ``n`` windows from ``at`` on that share an anchor, ``lead`` bytes further on, with ``core`` and ``whole``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch, "text", SLICE_BYTES):
                data, offsets = text_bytes(rows.column("text"))
                counts = np.maximum(0, np.diff(offsets) - span + 1)
                starts = ragged_take(offsets[:-1], counts)
                if not len(starts):
                    continue
                place, text = anchors(data)[starts], np.repeat(np.arange(len(counts)), counts)
                new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
                n = np.diff(np.append(new, len(starts)))
                first, place, text = starts[new], place[new], text[new]
                hashes = RollingHash(data)
                core = hashes.of(place, place + span - REACH + 1)
                whole = hashes.of(first, first + n - 1 + span) ^ ((place - first).astype(np.uint64) * np.uint64(BASE))
                text_rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(text_rows), rows.column("mark").take(text_rows), pa.array((first - offsets[text]).astype(np.int32)),
                     pa.array(n.astype(np.int16)), pa.array((place - first).astype(np.int16)), pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["id", "mark", "at", "n", "lead", "core", "whole"],
                )

    schema = T.StructType([
        T.StructField("id", docs.schema["id"].dataType), T.StructField("mark", T.IntegerType()), T.StructField("at", T.IntegerType()),
        T.StructField("n", T.ShortType()), T.StructField("lead", T.ShortType()),
        T.StructField("core", T.LongType()), T.StructField("whole", T.LongType()),
    ])
    return docs.mapInArrow(run, schema)


def _edges(docs: DataFrame, stretches: DataFrame, span: int) -> DataFrame:
    """``stretches`` with ``around``: the bytes of their windows before the core, then those after it."""
    middle = span - REACH + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, parts = batch.column(2)[i].as_py().encode(), batch.column(3)[i].values
                at, n, lead = (parts.field(k).to_numpy().astype(np.int64) for k in (0, 1, 2))
                around = [data[a : a + l] + data[a + l + middle : a + m - 1 + span] for a, m, l in zip(at.tolist(), n.tolist(), lead.tolist())]
                same = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), batch.column(1).take(same), *(parts.field(k) for k in range(4)), pa.array(around, pa.binary())],
                    names=["id", "mark", "at", "n", "lead", "core", "around"],
                )

    by_text = stretches.groupBy("id", "mark").agg(F.collect_list(F.struct("at", "n", "lead", "core")).alias("stretches"))
    found = docs.join(by_text.withColumnsRenamed({"id": "_id", "mark": "_mark"}), _same_text())
    fields = [stretches.schema[k] for k in ("id", "mark", "at", "n", "lead", "core")]
    return found.select("id", "mark", "text", "stretches").mapInArrow(run, T.StructType([*fields, T.StructField("around", T.BinaryType())]))


def _parts(edges: DataFrame, block: int) -> DataFrame:
    """Cut ``edges`` into parts of ``block`` windows, counted from the anchor, with ``core`` and ``whole`` of each part.

    If there is a column ``ranges``, only parts that begin in one of them are made.
    """
    ranges = "ranges" in edges.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("around"))
            at, n, lead, core = (batch.column(k).to_numpy().astype(np.int64) for k in ("at", "n", "lead", "core"))
            row = np.repeat(np.arange(len(at)), n)
            window = ragged_take(np.zeros(len(at), np.int64), n)
            back = lead[row] - window  # from a window's start to the anchor
            first = np.flatnonzero((window == 0) | (back % block == block - 1))
            if ranges:
                lists = batch.column("ranges")
                begin = np.repeat(np.cumsum(n) - n - at, lists.value_lengths().to_numpy())
                change = np.zeros(len(back) + 1, np.int64)
                np.add.at(change, lists.values.field(0).to_numpy() + begin, 1)
                np.add.at(change, lists.values.field(1).to_numpy() + begin, -1)
                first = first[np.cumsum(change)[first] > 0]
            size = np.minimum(n[row[first]] - window[first], back[first] % block + 1)
            row, window, back = row[first], window[first], back[first]
            hashes, start = RollingHash(data), offsets[row] + window
            salt = core[row].view(np.uint64) + (back // block).astype(np.uint64) * np.uint64(BASE)
            # What all windows of a full block hold, be this one full or not.
            inner = hashes.of(start + back % block, start + back % block + REACH - block) * np.uint64(BASE) ^ salt
            whole = hashes.of(start, start + size - 1 + REACH - 1) ^ (back * 512 + size).astype(np.uint64) * np.uint64(BASE)
            kept = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(kept) for k in ("id", "mark")), pa.array((at[row] + window).astype(np.int32)), pa.array(size.astype(np.int16)),
                 pa.array(at[row].astype(np.int32)), pa.array(inner.view(np.int64)), pa.array(whole.view(np.int64))],
                names=["id", "mark", "at", "n", "parent", "core", "whole"],
            )

    schema = T.StructType([
        edges.schema["id"], T.StructField("mark", T.IntegerType()), T.StructField("at", T.IntegerType()), T.StructField("n", T.ShortType()),
        T.StructField("parent", T.IntegerType()), T.StructField("core", T.LongType()), T.StructField("whole", T.LongType()),
    ])
    return edges.mapInArrow(run, schema)


def _join_counted(rows: DataFrame, counted: DataFrame, *keys: str) -> DataFrame:
    """``rows`` joined with ``counted``, a written table that tells how many ``times`` each of its ``keys`` is among them.

    A key with over a thousandth of the rows, of which there are fewer than a thousand, has its rows dealt over ``SALTS`` tasks.
    """
    key = F.xxhash64(*keys)
    total = counted.agg(F.sum("times")).first()[0] or 0
    busy = key.isin([r[0] for r in counted.where(F.col("times") * 1000 > total).select(key).collect()])
    dealt = rows.withColumn("salt", F.when(busy, F.pmod(F.xxhash64("id", "mark", "at"), F.lit(SALTS)).cast("int")).otherwise(0))
    salts = F.when(busy, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(counted.withColumn("salt", F.explode(salts)), [*keys, "salt"]).drop("salt", "times")


def _settle(stretches: DataFrame, extra: str, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Runs of windows known to be repeated, as ``id``, ``mark``, ``at``, ``to``; and the stretches to look into, one of each kind.

    ``stretches`` has only cores that occur more than once.
    """
    spark = stretches.sparkSession
    place = F.struct("id", "mark", "at", "n", extra)
    firsts = stretches.groupBy("core", "whole").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    firsts = materialize(firsts, spark, "stretches")
    repeated = _join_counted(stretches, firsts.where("times > 1"), "core", "whole")
    repeated = repeated.where(~place.eqNullSafe(F.col("first"))) if keep_first else repeated
    mixed = firsts.groupBy("core").agg(F.count("*").alias("wholes")).where("wholes > 1").select("core")
    return (
        repeated.select("id", "mark", "at", (F.col("at") + F.col("n")).alias("to")),
        firsts.join(mixed, "core").select("core", "first.*"),
    )


def _shared(stretches: DataFrame) -> DataFrame:
    """Those whose core occurs more than once, as a written table."""
    spark = stretches.sparkSession
    cores = materialize(stretches.groupBy("core").agg(F.count("*").alias("times")).where("times > 1"), spark, "cores")
    return materialize(_join_counted(stretches, cores, "core"), spark, "stretches")


def _same_text() -> Column:
    return F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))


def cut_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 400, keep_first: bool = True
) -> DataFrame:
    """Every document without the bytes of strings of ``span`` bytes that occur elsewhere too.

    Returns ``id_col``, ``n_bytes``, ``removed`` (the maximal runs cut out, as ``start`` and ``end`` in bytes) and
    ``kept`` (the other bytes, which may end inside a character). With ``keep_first`` the first occurrence stays, by order of
    id, then position; otherwise all occurrences go. Strings never reach from one document into the next, occurrences may
    overlap and lie in the same document, and all are judged on the text as it came in. Null and empty texts have no bytes.
    Rows that repeat both id and text are copies of each other but can't be told apart, so they are cut alike. Other columns of ``docs`` play no part.
    """
    if span < REACH + 8:
        raise ValueError(f"span must be at least {REACH + 8}")
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text"))
    runs, open_ = _settle(_shared(_stretches(rows, span)), "lead", keep_first)
    edges = materialize(_edges(rows, open_, span), spark, "edges")
    blocks, open_ = _settle(_shared(_parts(edges, BLOCK)), "parent", keep_first)
    # The windows of open blocks, found again through the stretch that each block was cut from.
    wanted = open_.select("id", "mark", F.col("parent").alias("at"), F.col("at").alias("from"), (F.col("at") + F.col("n")).alias("to"))
    wanted = wanted.groupBy("id", "mark", "at").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    wanted = wanted.withColumnsRenamed({"id": "_id", "mark": "_mark", "at": "_at"})
    windows = _parts(edges.join(wanted, _same_text() & (F.col("at") == F.col("_at"))).drop("_id", "_mark", "_at"), 1)
    windows, _ = _settle(_shared(windows), "parent", keep_first)
    runs = runs.union(blocks).union(windows)

    by_text = runs.groupBy("id", "mark").agg(F.collect_list(F.struct("at", "to")).alias("runs"))
    found = rows.join(by_text.withColumnsRenamed({"id": "_id", "mark": "_mark"}), _same_text(), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                sizes.append(len(data))
                inside = np.zeros(len(data) + 1, np.int64)
                if runs.is_valid:
                    at, to = (runs.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(inside, at, 1)
                    np.add.at(inside, to - 1 + span, -1)
                gone = np.cumsum(inside)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
                removed.append([{"start": int(a), "end": int(b)} for a, b in edges])
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "removed", "kept"],
            )

    run = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("removed", T.ArrayType(run)), T.StructField("kept", T.BinaryType()),
    ])
    return found.select("id", "text", "runs").mapInArrow(cut, schema)
