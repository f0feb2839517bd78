"""Paths given as URIs, odd values, and jobs that are run again in the same folder."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tessera.functions.vectors import parse_vector, vector_to_columns
from tessera.operators.relational import number_rows
from tessera.operators.text import top_k_per_group, train_word_vectors
from tessera.session import new_path
from tessera.sources.images import labelled_file_manifest
from tessera.streaming.sinks import run_to_final_state
from tessera.streaming.sources import file_stream


def test_folder_tables_stream_by_uri(spark, tiny, tmp_path):
    table = spark.read.parquet(f"{tiny}/trips.parquet")
    folder = f"file:{tmp_path}/trips.parquet"
    table.repartition(3).write.parquet(folder)
    for path in (folder, f"file:{tiny}/trips.parquet", f"{tiny}/trips.parquet"):
        counted = file_stream(spark, path, table.schema).groupBy("start_station").count()
        state = run_to_final_state(spark, counted, ["start_station"], new_path(spark, "out"), new_path(spark, "ckpt"), "complete")
        assert sum(r["count"] for r in state.collect()) == table.count()


def test_stream_without_input_gives_empty_table(spark, tmp_path):
    os.mkdir(tmp_path / "none")
    counted = file_stream(spark, str(tmp_path / "none"), "k string").groupBy("k").count()
    assert run_to_final_state(spark, counted, ["k"], new_path(spark, "out"), new_path(spark, "ckpt")).collect() == []


def test_manifest_by_uri_goes_by_the_images_folder(spark, tmp_path):
    for name in ("sedan/b.png", "sedan/images/notes.txt", "van/c.JPG", "bus/images/d.png", "bus/e.png"):
        os.makedirs(tmp_path / os.path.dirname(name), exist_ok=True)
        (tmp_path / name).write_bytes(b"x")
    for root in (str(tmp_path), f"file:{tmp_path}"):
        found = {tuple(r) for r in labelled_file_manifest(spark, root, ["bus", "sedan", "van"]).collect()}
        assert found == {("bus/images/d.png", 0), ("van/c.JPG", 2)}


def test_vectors_with_gaps(spark):
    df = spark.createDataFrame([("[0.1, null]",), ("[1, 2]",), ("x",), ("[3]",)], "t string").select(parse_vector(F.col("t")).alias("v"))
    assert [r.v for r in df.collect()] == [None, [1.0, 2.0], None, [3.0]]
    assert [tuple(r) for r in df.select(*vector_to_columns(F.col("v"), 2)).collect()][1:] == [(1.0, 2.0), (None, None), (3.0, None)]


def test_smallest_hash_gets_a_bucket(spark):
    counts = spark.range(2000).selectExpr("1 g", "id", "id score").where("true")
    assert [r.id for r in top_k_per_group(counts, "g", "id", "score", 3, buckets=7).orderBy("rank").collect()] == [1999, 1998, 1997]


def test_rows_are_numbered_in_order(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(6)
    assert all(r.n == 4999 - r.v for r in number_rows(df, "n", F.col("v").desc()).collect())
    assert number_rows(df.limit(0), "n", F.col("v")).collect() == []


def test_word_vectors_repeat_over_long_sentences(spark):
    df = spark.createDataFrame([(["a", "b", "c"] * 700,), (["b", "d"] * 30,)], "tokens array<string>").coalesce(1)
    runs = [sorted(map(tuple, train_word_vectors(df, "tokens", size=4).selectExpr("word", "cast(vector as string)").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 4
