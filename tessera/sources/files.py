"""Readers and writers for text, delimited, JSON and Parquet files.

Schemas are declared by default; inference is opt-in because it costs an extra pass over
the data and can change with the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.text import split_field


def _storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on any storage that Spark reads."""
    storage, location = _storage(spark, path)
    return storage.exists(location) and storage.getFileStatus(location).isDirectory()


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` as Spark names files below it, with the storage's scheme."""
    storage, location = _storage(spark, path)
    return storage.makeQualified(location).toString()


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per text line, column ``value``; line ends (LF, CRLF) are removed."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str | Sequence[str], schema: StructType | str, sep: str = "\t") -> DataFrame:
    """Headerless delimited files read with a declared schema.

    Quoting is off, so a quote character is ordinary text; an empty field, or one that does
    not convert to its declared type, is null.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV files with a header row as one table, column types inferred from the data."""
    return spark.read.option("header", "true").option("inferSchema", "true").option("escape", '"').csv(path)


def split_records(lines: DataFrame, fields: dict[str, tuple[int, str | None]], sep: str = ";",
                  header: str | None = None, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Typed records from raw lines by field position.

    Lines equal to ``header`` and blank lines are dropped. ``fields`` maps an output name to
    ``(position, type)``; a missing field or a value that does not convert is null.
    """
    line = F.col(line_col)
    kept = lines.filter(line.isNotNull() & (F.trim(line) != ""))
    if header is not None:
        kept = kept.filter(line != F.lit(header))
    cols = [F.col(k) for k in keep]
    cols += [split_field(line, sep, pos, typ).alias(name) for name, (pos, typ) in fields.items()]
    return kept.select(*cols)


def read_json(spark: SparkSession, path: str | Sequence[str], schema: StructType | str, multiline: bool = True) -> DataFrame:
    """JSON files read with a declared schema; fields not declared are ignored."""
    return spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)


def read_parquet(spark: SparkSession, *paths: str, schema: StructType | str | None = None) -> DataFrame:
    """Several Parquet locations as one table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def write_partitioned(df: DataFrame, dst: str, partition_col: str) -> None:
    """Write Parquet partitioned by ``partition_col``, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(dst)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; text with commas, quotes, tabs or line breaks is quoted and escaped.

    Nulls are written as nothing and empty text as ``""``, so the two stay apart on reading.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# Stands for "no value" while parsing: an unquoted empty field parses to it and then to null,
# while a quoted empty field stays empty text.
_NULL_MARK = "\u0000null\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back CSV written by :func:`write_csv` with its declared types; quoted fields may span lines.

    Nulls and empty text stay apart: an unquoted empty field is null and ``""`` is empty text.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_key_values(df: DataFrame, path: str, key: str, value: str) -> None:
    """Text lines ``key<TAB>value``, the classic MapReduce output layout."""
    line = F.concat_ws("\t", F.col(f"`{key}`").cast("string"), F.col(f"`{value}`").cast("string"))
    df.select(line.alias("value")).write.mode("overwrite").text(path)
