"""SimHash near-duplicates: 64-bit fingerprints that differ in few bits are linked.

Two fingerprints at most ``d`` bits apart differ in at most ``d`` of their eight bytes, so they share at
least ``8 - d`` bytes at the same positions. That is the number of matches a pair must reach. An index on
single bytes would put 1/256 of all documents under one entry; the index used here has one entry for each
choice of ``8 - d`` positions and their bytes, so that a pair meets in an entry exactly if its tally of
shared bytes reaches the minimum. Within an entry only the ``d`` free bytes vary, which bounds its size
whatever the data; links there are found by flipping bits and looking the result up, not by comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import connected_components
from tessera.session import materialize


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text as an unsigned 64-bit number: the majority bits of its shingles' hashes."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        some = hashes[first : first + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id_col`` and ``bits``, the document's fingerprint as a signed long.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; shingles are ``shingle``
    of them joined by a space, repeats included. A shorter text is one shingle; a text without words, or a
    null one, has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], names=[id_col, "bits"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("bits", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index each of ``n`` items can reach over the links ``a[i] - b[i]``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _links_by_flips(bits: np.ndarray, flips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among ``bits`` that differ by one of ``flips``, thinned to a spanning forest."""
    bits = np.sort(bits)
    left, right = [], []
    for flip in flips:
        other = bits ^ flip
        at = np.minimum(np.searchsorted(bits, other), len(bits) - 1)
        hit = np.flatnonzero((bits[at] == other) & (other > bits))
        left.append(hit)
        right.append(at[hit])
    root = _spanning(len(bits), np.concatenate(left), np.concatenate(right))
    hung = np.flatnonzero(root != np.arange(len(bits)))
    return bits[hung], bits[root[hung]]


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``bits``) that join all pairs at most ``max_bits`` apart.

    Pairs linked through others of the same index entry may be left out; what can be reached stays the same.
    """
    masks, flips = [], []
    for free in combinations(range(8), max_bits):
        masks.append(sum(0xFF << 8 * i for i in range(8) if i not in free))
        some = [8 * i + j for i in free for j in range(8)]
        flips.append(np.array([sum(1 << i for i in c) for n in range(1, max_bits + 1) for c in combinations(some, n)], np.uint64))

    def links(positions: np.ndarray, shared: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        """Rows are whole index entries, sorted by entry. A flip of free bytes can only lead to the same entry."""
        first = np.flatnonzero(np.concatenate([[True], (positions[1:] != positions[:-1]) | (shared[1:] != shared[:-1])]))
        size = np.diff(np.append(first, len(bits)))
        several = np.repeat(size > 1, size)
        positions, bits = positions[several], bits[several]
        found = [_links_by_flips(bits[positions == p].view(np.uint64), flips[p]) for p in np.unique(positions)]
        a, b = (np.concatenate([f[i] for f in found] or [np.empty(0, np.uint64)]).view(np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            if not batch.num_rows:
                continue
            rest = [np.concatenate([r, batch.column(i).to_numpy()]) for i, r in enumerate(rest)]
            # The last entry may go on in the next batch.
            going_on = (rest[0] == rest[0][-1]) & (rest[1] == rest[1][-1])
            cut = len(going_on) - int(going_on.sum())
            if cut:
                yield links(*(r[:cut] for r in rest))
                rest = [r[cut:] for r in rest]
        if len(rest[0]):
            yield links(*rest)

    entries = prints.select("bits").distinct().select(
        "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks])).alias("positions", "shared")
    )
    entries = entries.select(F.col("positions").cast("long").alias("positions"), "shared", "bits")
    entries = entries.repartition("positions", "shared").sortWithinPartitions("positions", "shared", "bits")
    return entries.mapInArrow(run, "a long, b long")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id the document is linked to.

    Links reach over any number of steps, and a document without links is its own component. Texts without
    words share fingerprint zero and are linked like any other; a null id never names a component unless all
    its members lack one. An empty table gives an empty result, and other columns of ``docs`` play no part.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), spark, "fingerprints")
    nodes = prints.groupBy("bits").agg(F.min(id_col).alias("low"))
    stars = connected_components(near_links(nodes, max_bits))
    rooted = nodes.join(stars.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "low", F.coalesce("root", "bits").alias("root")
    )
    component = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    by_print = rooted.join(component, "root").select("bits", "component_id")
    return prints.join(by_print, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with the document of smallest id of each component, all columns as they were."""
    groups = simhash_groups(docs, id_col, text_col, shingle, max_bits)
    kept = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_keep_id")).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("_keep_id")), "left_semi")
