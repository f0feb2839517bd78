"""Jobs over yearly bigram counts: thresholds, totals, maxima, division and distinct counts.

Each job reads the ``bigrams`` table (ngram, year, count, pages, books) from a folder and
returns a lazy DataFrame. ngram text is compared exactly: case and inner spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import relational as rel
from tessera.session import table
from tessera.sources.files import read_delimited

# Declared layout of headerless tab-separated bigram files.
BIGRAM_SCHEMA = "ngram string, year int, count int, pages int, books int"


def bigrams(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "bigrams")


def bigram_tsv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Typed bigram rows from headerless tab-separated files (CRLF or LF line ends)."""
    return read_delimited(spark, path, BIGRAM_SCHEMA, sep="\t")


def bigrams_above_threshold(spark: SparkSession, base: str, threshold: int = 5) -> DataFrame:
    """Every row with count strictly above ``threshold``; repeated rows stay."""
    return rel.filter_above(bigrams(spark, base), "count", threshold)


BIGRAMS_ABOVE_THRESHOLD_SQL = "SELECT * FROM bigrams WHERE count > 5"


def bigram_total_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Sum of count per year; all-null years give a null total."""
    return rel.sum_by(bigrams(spark, base), "year", "count", "total_count")


BIGRAM_TOTAL_PER_YEAR_SQL = "SELECT year, CAST(SUM(count) AS BIGINT) AS total_count FROM bigrams GROUP BY year"


def bigram_max_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Largest non-null count per year."""
    return rel.max_by_group(bigrams(spark, base), "year", "count", "highest_count")


BIGRAM_MAX_PER_YEAR_SQL = "SELECT year, MAX(count) AS highest_count FROM bigrams GROUP BY year"


def bigram_top_per_year(spark: SparkSession, base: str) -> DataFrame:
    """The distinct bigrams whose count equals their year's maximum, ties kept."""
    return rel.top_rows_per_group(bigrams(spark, base), "year", "count", ["year", "ngram", "count"])


BIGRAM_TOP_PER_YEAR_SQL = """
SELECT DISTINCT b.year, b.ngram, b.count
FROM bigrams b JOIN (SELECT year, MAX(count) AS m FROM bigrams GROUP BY year) t
  ON b.year = t.year AND b.count = t.m
"""


def bigrams_in_n_years(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Bigrams seen in exactly ``n`` distinct years."""
    return rel.keys_in_n_periods(bigrams(spark, base), "ngram", "year", n, "year_count")


BIGRAMS_IN_N_YEARS_SQL = """
SELECT ngram, COUNT(DISTINCT year) AS year_count FROM bigrams GROUP BY ngram HAVING COUNT(DISTINCT year) = 20
"""


def bigrams_like_pattern(spark: SparkSession, base: str, pattern: str = "!% %9%") -> DataFrame:
    """Distinct bigrams matching a case-sensitive LIKE pattern."""
    return rel.distinct_like(bigrams(spark, base), "ngram", pattern)


BIGRAMS_LIKE_PATTERN_SQL = "SELECT DISTINCT ngram FROM bigrams WHERE ngram LIKE '!% %9%'"


def bigrams_in_all_years(spark: SparkSession, base: str) -> DataFrame:
    """Bigrams seen in every year present in the table."""
    return rel.keys_in_all_periods(bigrams(spark, base), "ngram", "year", "year_count")


BIGRAMS_IN_ALL_YEARS_SQL = """
SELECT ngram, COUNT(DISTINCT year) AS year_count FROM bigrams GROUP BY ngram
HAVING COUNT(DISTINCT year) = (SELECT COUNT(DISTINCT year) FROM bigrams)
"""


def bigram_pages_books(spark: SparkSession, base: str) -> DataFrame:
    """Total pages and books per (ngram, year), ngram ascending."""
    return rel.totals_by(
        bigrams(spark, base), ["ngram", "year"], {"pages": "total_pages", "books": "total_books"}, order=["ngram", "year"]
    )


BIGRAM_PAGES_BOOKS_SQL = """
SELECT ngram, year, CAST(SUM(pages) AS BIGINT) AS total_pages, CAST(SUM(books) AS BIGINT) AS total_books
FROM bigrams GROUP BY ngram, year ORDER BY ngram, year
"""


def bigram_distinct_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct ngram texts per year, latest year first."""
    return rel.distinct_count_by(bigrams(spark, base), "year", "ngram", "distinct_bigram_count", descending=True)


BIGRAM_DISTINCT_PER_YEAR_SQL = """
SELECT year, COUNT(DISTINCT ngram) AS distinct_bigram_count FROM bigrams GROUP BY year ORDER BY year DESC
"""


def bigram_queries_as_sql(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The same bigram jobs written in Spark SQL over a temporary view, for side-by-side checks."""
    view = bigrams(spark, base)
    return {
        "bigrams_above_threshold": rel.run_sql(spark, BIGRAMS_ABOVE_THRESHOLD_SQL, bigrams=view),
        "bigram_total_per_year": rel.run_sql(spark, BIGRAM_TOTAL_PER_YEAR_SQL, bigrams=view),
        "bigram_max_per_year": rel.run_sql(spark, BIGRAM_MAX_PER_YEAR_SQL, bigrams=view),
        "bigrams_in_n_years": rel.run_sql(spark, BIGRAMS_IN_N_YEARS_SQL, bigrams=view),
        "bigrams_like_pattern": rel.run_sql(spark, BIGRAMS_LIKE_PATTERN_SQL, bigrams=view),
        "bigrams_in_all_years": rel.run_sql(spark, BIGRAMS_IN_ALL_YEARS_SQL, bigrams=view),
        "bigram_pages_books": rel.run_sql(spark, BIGRAM_PAGES_BOOKS_SQL, bigrams=view),
        "bigram_distinct_per_year": rel.run_sql(spark, BIGRAM_DISTINCT_PER_YEAR_SQL, bigrams=view),
    }

