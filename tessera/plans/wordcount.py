"""Word count and anagram groups over passage texts.

Tokens are maximal runs of characters other than space, tab, LF, CR and form feed, so case
and punctuation stay attached. Counting is an explode followed by a grouped count, which
Spark runs as a map-side partial count, a shuffle on the word and a final sum: the same
plan as a MapReduce job with a combiner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import whitespace_tokens
from tessera.session import table
from tessera.sources.files import write_key_values


def word_count_of(texts: DataFrame, col: str = "text") -> DataFrame:
    """(word, count) over every token of ``col``; null and empty texts give no tokens."""
    words = texts.select(F.explode(whitespace_tokens(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return word_count_of(table(spark, base, "passages"))


WORD_COUNT_SQL = r"""
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM passages)
GROUP BY word
"""


def write_word_count(counts: DataFrame, path: str) -> None:
    """Write counts as ``word<TAB>count`` text lines."""
    write_key_values(counts, path, "word", "count")


def anagram_groups_of(texts: DataFrame, col: str = "text") -> DataFrame:
    """Words made of the same letters, grouped by their sorted letters.

    Words are the lower-cased tokens made only of letters. Distinct words are found first
    (a shuffle on the word with map-side de-duplication), so each letters group holds only
    distinct words, never every occurrence.
    """
    words = (
        texts.select(F.explode(whitespace_tokens(F.col(col))).alias("token"))
        .select(F.lower("token").alias("word"))
        .filter(F.col("word").rlike("^\\p{L}+$"))
        .distinct()
    )
    keyed = words.withColumn("letters", F.array_join(F.array_sort(F.split("word", "")), ""))
    groups = keyed.groupBy("letters").agg(F.array_sort(F.collect_list("word")).alias("words"))
    return groups.withColumn("word_count", F.size("words").cast("int")).filter(F.col("word_count") >= 2)


def anagram_groups(spark: SparkSession, base: str) -> DataFrame:
    return anagram_groups_of(table(spark, base, "passages"))


ANAGRAM_GROUPS_SQL = r"""
WITH words AS (
  SELECT DISTINCT lower(token) AS word
  FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM passages)
  WHERE regexp_full_match(lower(token), '\p{L}+')
)
SELECT letters, list_sort(list(word)) AS words, CAST(COUNT(*) AS INTEGER) AS word_count
FROM (SELECT word, array_to_string(list_sort(string_split(word, '')), '') AS letters FROM words)
GROUP BY letters HAVING COUNT(*) >= 2
"""
