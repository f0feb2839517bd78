"""Bigram jobs: DataFrame form, Spark SQL form and DuckDB agree; quirks of the data are kept."""

import pytest
from pyspark.sql import Row

from tessera.plans import bigrams as bg
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (bg.bigrams_above_threshold, bg.BIGRAMS_ABOVE_THRESHOLD_SQL),
    (bg.bigram_total_per_year, bg.BIGRAM_TOTAL_PER_YEAR_SQL),
    (bg.bigram_max_per_year, bg.BIGRAM_MAX_PER_YEAR_SQL),
    (bg.bigram_top_per_year, bg.BIGRAM_TOP_PER_YEAR_SQL),
    (bg.bigrams_in_n_years, bg.BIGRAMS_IN_N_YEARS_SQL),
    (bg.bigrams_like_pattern, bg.BIGRAMS_LIKE_PATTERN_SQL),
    (bg.bigrams_in_all_years, bg.BIGRAMS_IN_ALL_YEARS_SQL),
    (bg.bigram_pages_books, bg.BIGRAM_PAGES_BOOKS_SQL),
    (bg.bigram_distinct_per_year, bg.BIGRAM_DISTINCT_PER_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


def test_sql_form_equals_dataframe_form(spark, sf):
    for name, df in bg.bigram_queries_as_sql(spark, sf).items():
        assert rows_of(df) == rows_of(getattr(bg, name)(spark, sf)), name


def test_small_cases(spark, tmp_path):
    rows = [
        Row(ngram="! a9", year=2000, count=7, pages=1, books=1),
        Row(ngram="! a9", year=2000, count=7, pages=1, books=1),  # exact repeat
        Row(ngram="! a9", year=2001, count=None, pages=2, books=2),
        Row(ngram="x !9", year=2000, count=7, pages=1, books=1),  # '!' not first: no LIKE match
        Row(ngram="a  b", year=2000, count=3, pages=1, books=1),
        Row(ngram="A b", year=2001, count=None, pages=1, books=1),
    ]
    spark.createDataFrame(rows).write.parquet(str(tmp_path / "bigrams.parquet"))
    base = str(tmp_path)
    assert rows_of(bg.bigrams_above_threshold(spark, base).select("ngram")) == [("! a9",), ("! a9",), ("x !9",)]
    assert rows_of(bg.bigram_total_per_year(spark, base)) == [(2000, 24), (2001, None)]
    assert rows_of(bg.bigram_top_per_year(spark, base)) == [(2000, "! a9", 7), (2000, "x !9", 7)]
    assert rows_of(bg.bigrams_like_pattern(spark, base)) == [("! a9",)]
    assert rows_of(bg.bigrams_in_all_years(spark, base)) == [("! a9", 2)]
    assert rows_of(bg.bigram_pages_books(spark, base).filter("ngram = '! a9'")) == [("! a9", 2000, 2, 2), ("! a9", 2001, 2, 2)]


def test_tsv_ingest_round_trip(spark, tmp_path):
    # CRLF line ends, no final line end, an empty field for null and a non-integer field.
    text = "a b\t1999\t3\t1\t1\r\n!  x\t2000\t\t2\t2\r\nq\"r\t2001\tzz\t1\t1"
    (tmp_path / "part.tsv").write_bytes(text.encode())
    got = rows_of(bg.bigram_tsv_ingest(spark, str(tmp_path / "part.tsv")))
    assert got == sorted([("a b", 1999, 3, 1, 1), ("!  x", 2000, None, 2, 2), ('q"r', 2001, None, 1, 1)], key=repr)
