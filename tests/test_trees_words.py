"""Tree-census records and word jobs against DuckDB, plus small hand-made cases."""

import subprocess
import sys

import pytest
from pyspark.sql import Row

from tessera.plans import trees, wordcount
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (trees.tree_records, trees.TREE_RECORDS_SQL),
    (trees.tree_line_count, trees.TREE_LINE_COUNT_SQL),
    (trees.tree_mean_height, trees.TREE_MEAN_HEIGHT_SQL),
    (trees.trees_per_genus, trees.TREES_PER_GENUS_SQL),
    (trees.tallest_tree, trees.TALLEST_TREE_SQL),
    (wordcount.word_count, wordcount.WORD_COUNT_SQL),
    (wordcount.anagram_groups, wordcount.ANAGRAM_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


def test_tree_edge_cases(spark, tmp_path):
    h = trees.TREE_HEADER
    lines = [
        ("f", 1, h), ("f", 2, "x;1;Platanus;a;b;;12.5;1"), ("f", 3, "   "), ("f", 4, h),
        ("f", 5, "x;1;Platanus ;a;b;;12,5;1"), ("f", 6, "x;1;acer;a;b"), ("f", 7, "x;1;Acer;a;b;;45.0;2"),
        ("g", 1, "x;1;Abies;a;b;;45.0;2"),
    ]
    spark.createDataFrame([Row(file_name=a, line_no=b, line=c) for a, b, c in lines]).write.parquet(
        str(tmp_path / "tree_lines.parquet"))
    base = str(tmp_path)
    assert rows_of(trees.tree_line_count(spark, base)) == [(8,)]
    assert rows_of(trees.tree_mean_height(spark, base)) == [(round((12.5 + 45 + 45) / 3, 6), 3)]
    assert rows_of(trees.tallest_tree(spark, base)) == [("Abies", 45.0)]
    assert len(rows_of(trees.trees_per_genus(spark, base))) == 5


def test_word_count_job_writes_tab_lines(spark, tmp_path):
    src = tmp_path / "texts.parquet"
    spark.createDataFrame([Row(text="Great great. great\tGreat"), Row(text=None), Row(text="")]).write.parquet(str(src))
    out = tmp_path / "out"
    subprocess.run([sys.executable, "-m", "tessera.jobs.word_count", str(src), str(out)], check=True)
    lines = sorted(spark.read.text(str(out)).collect())
    assert [r.value for r in lines] == ["Great\t2", "great\t1", "great.\t1"]


def test_anagrams_never_pair_a_word_with_itself(spark):
    df = spark.createDataFrame([Row(text="listen Silent silent enlist tinsel x1 abc cab! tops pots stop")])
    got = {r.letters: (r.words, r.word_count) for r in wordcount.anagram_groups_of(df).collect()}
    assert got == {"eilnst": (["enlist", "listen", "silent", "tinsel"], 4), "opst": (["pots", "stop", "tops"], 3)}
