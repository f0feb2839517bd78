"""Jobs over raw tree-census lines: typed records by field position, counts, mean and maximum.

The input is one row per raw semicolon-separated line (file_name, line_no, line). The header
line may repeat inside files and blank lines occur, so records are cut out by position with
null-safe field access and a conversion that yields null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational as rel
from tessera.session import table
from tessera.sources.files import split_records

# The census header line, dropped wherever it stands.
TREE_HEADER = (
    "GEOPOINT;ARRONDISSEMENT;GENRE;ESPECE;FAMILLE;ANNEE PLANTATION;HAUTEUR;CIRCONFERENCE;"
    "ADRESSE;NOM COMMUN;VARIETE;OBJECTID;NOM_EV"
)
# Positions (from 0) of the fields the jobs use.
GENUS_FIELD = 2
HEIGHT_FIELD = 6


def tree_records_of(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, genus, height) for every line that is neither a header nor blank."""
    blank = F.col("line").rlike("^\\s*$")
    return split_records(
        lines.filter(~blank),
        {"genus": (GENUS_FIELD, None), "height": (HEIGHT_FIELD, "double")},
        sep=";",
        header=TREE_HEADER,
        keep=["file_name", "line_no"],
    )


def tree_records(spark: SparkSession, base: str) -> DataFrame:
    return tree_records_of(table(spark, base, "tree_lines"))


_RECORDS_SQL = f"""
(SELECT file_name, line_no, string_split(line, ';')[{GENUS_FIELD + 1}] AS genus,
        TRY_CAST(string_split(line, ';')[{HEIGHT_FIELD + 1}] AS DOUBLE) AS height
 FROM tree_lines
 WHERE line <> '{TREE_HEADER}' AND NOT regexp_matches(line, '^\\s*$'))
"""

TREE_RECORDS_SQL = f"SELECT * FROM {_RECORDS_SQL}"


def tree_line_count(spark: SparkSession, base: str) -> DataFrame:
    """Every line of every file, header and blank lines included."""
    return rel.row_count(table(spark, base, "tree_lines"), "line_count")


TREE_LINE_COUNT_SQL = "SELECT COUNT(*) AS line_count FROM tree_lines"


def tree_mean_height(spark: SparkSession, base: str) -> DataFrame:
    """Mean of the parseable heights and how many were averaged; no outlier is removed."""
    return rel.column_mean(tree_records(spark, base), "height", "mean_height", "trees")


TREE_MEAN_HEIGHT_SQL = f"SELECT AVG(height) AS mean_height, COUNT(height) AS trees FROM {_RECORDS_SQL}"


def trees_per_genus(spark: SparkSession, base: str) -> DataFrame:
    """Records per exact genus text; a null genus is its own group."""
    return rel.count_by(tree_records(spark, base), "genus", "tree_count")


TREES_PER_GENUS_SQL = f"SELECT genus, COUNT(*) AS tree_count FROM {_RECORDS_SQL} GROUP BY genus"


def tallest_tree(spark: SparkSession, base: str) -> DataFrame:
    """Genus and height of the tallest record; ties to the smallest genus, then position."""
    records = tree_records(spark, base).filter(F.col("height").isNotNull())
    order = [F.col("height").desc(), F.col("genus").asc_nulls_last(), F.col("file_name"), F.col("line_no")]
    return rel.top_k(records, order, 1).select("genus", "height")


TALLEST_TREE_SQL = f"""
SELECT genus, height FROM {_RECORDS_SQL} WHERE height IS NOT NULL
ORDER BY height DESC, genus ASC NULLS LAST, file_name, line_no LIMIT 1
"""
