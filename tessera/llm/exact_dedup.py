"""Exact deduplication: a tree merge of digest runs.

Each input partition is first reduced to a run: one row per digest, with the best row seen so far and
how many rows shared it. Runs are then merged in rounds, ``fan_in`` runs into one, until one row per
digest is left. Spark sorts and merges the runs by digest; since every round only passes on one row per
run and digest, a text that fills a third of the table reaches the last round as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

FAN_IN = 16
ROUNDS = 2


def normalised(text: Column) -> Column:
    """Text without ASCII white space (space, tab, line feed, vertical tab, form feed, return); null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]", "")


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``sha256``, ``check`` (length and a second hash of the same text) and ``n_chars``."""
    bare = normalised(F.col(text_col))
    return docs.select(
        F.col(id_col).alias("id"),
        F.sha2(bare, 256).alias("sha256"),
        F.struct(F.octet_length(bare).alias("bytes"), F.xxhash64(bare).alias("hash")).alias("check"),
        F.coalesce(F.char_length(text_col), F.lit(0)).alias("n_chars"),
    )


def merge_runs(rows: DataFrame, fan_in: int = FAN_IN, rounds: int = ROUNDS) -> DataFrame:
    """One row per distinct text: ``sha256``, ``check``, ``keep_id`` and ``group_size``.

    The row with most characters wins, then the smallest id; a null id loses to any other. Two rows meet
    only if digest, length and second hash all agree, so each level passes on verified groups.
    """
    best = F.struct((-F.col("n_chars")).alias("rank"), F.col("id").isNull().alias("no_id"), F.col("id"))
    level = rows.select(
        F.pmod(F.spark_partition_id(), F.lit(fan_in**rounds)).alias("run"),
        "sha256", "check", best.alias("best"), F.lit(1).cast("long").alias("size"),
    )
    for _ in range(rounds):
        level = (
            level.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", "sha256", "check")
            .agg(F.min("best").alias("best"), F.sum("size").alias("size"))
        )
    return level.select("sha256", "check", F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every document, dropped ones included.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Texts that differ only in
    ASCII white space are equal; null, empty and blank texts form one group. Rows that repeat the kept
    row's id are all marked kept, as an id names one document; :func:`drop_exact_copies` leaves one of them.
    An empty table gives an empty result, and other columns of ``docs`` play no part.
    """
    rows = materialize(digests(docs, id_col, text_col), docs.sparkSession, "digests")
    groups = merge_runs(rows)
    return rows.join(groups, ["sha256", "check"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    kept = merge_runs(digests(docs, id_col, text_col)).select(
        F.col("keep_id").alias("_keep_id"), F.col("sha256").alias("_keep_sha256")
    )
    marked = docs.withColumn("_sha256", F.sha2(normalised(F.col(text_col)), 256))
    same = F.col(id_col).eqNullSafe(F.col("_keep_id")) & (F.col("_sha256") == F.col("_keep_sha256"))
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, "_sha256"]).drop("_sha256")
