"""Relational operators: filters, aggregates, ranking, top-k, set operations and sampling.

Every operator is a declarative DataFrame plan, so Catalyst pushes filters and column
pruning into the scan and aggregates are split into a map-side partial step and a final
step after the shuffle. Column names are arguments and are always quoted, so names with
spaces, ``#`` or accents work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_fraction
from tessera.session import materialize


def c(name: str) -> Column:
    """A quoted column reference, safe for names with spaces, dots or ``#``."""
    return F.col(f"`{name}`")


def filter_above(df: DataFrame, col: str, threshold=5) -> DataFrame:
    """Rows whose ``col`` is strictly above ``threshold``; nulls never pass."""
    return df.filter(c(col) > F.lit(threshold))


def distinct_like(df: DataFrame, col: str, pattern: str = "!% %9%") -> DataFrame:
    """Distinct values of ``col`` matching a case-sensitive SQL LIKE pattern."""
    return df.select(c(col)).filter(c(col).like(pattern)).distinct()


def fill_missing(df: DataFrame, numeric=0, text: str | None = None, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace null and NaN by ``numeric`` in numeric columns; optionally null text by ``text``."""
    numeric_types = ("int", "bigint", "smallint", "tinyint", "double", "float", "decimal")
    targets = [n for n, t in df.dtypes if t.startswith(numeric_types) and (cols is None or n in cols)]
    out = df.fillna(numeric, subset=targets) if targets else df
    if text is not None:
        strings = [n for n, t in df.dtypes if t == "string" and (cols is None or n in cols)]
        out = out.fillna(text, subset=strings) if strings else out
    return out


def split_by_time(df: DataFrame, col: str, cutoff: str, label: str = "split") -> DataFrame:
    """Label rows 'train' before ``cutoff`` and 'test' at or after it; null times are dropped."""
    ts = c(col)
    cut = F.to_timestamp(F.lit(cutoff))
    return df.filter(ts.isNotNull()).withColumn(label, F.when(ts < cut, "train").otherwise("test"))


def sample_rows(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample: a row is kept when the md5 hash of ``seed:key`` falls below ``fraction``.

    The decision depends only on the key, so it ignores partitioning and row order, and a
    larger fraction only adds rows.
    """
    return df.filter(hash_fraction(F.lit(seed), c(key)) < F.lit(fraction))


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def column_mean(df: DataFrame, col: str, name: str = "mean", count_name: str | None = None) -> DataFrame:
    """Mean of the non-null values of ``col``, and optionally how many were averaged."""
    aggs = [F.avg(c(col)).alias(name)]
    if count_name:
        aggs.append(F.count(c(col)).alias(count_name))
    return df.agg(*aggs)


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "count") -> DataFrame:
    """Rows per distinct key; null keys form their own group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*[c(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Sum of ``col`` per key as bigint; nulls ignored, all-null groups give null."""
    return df.groupBy(c(key)).agg(F.sum(c(col)).cast("bigint").alias(name))


def max_by_group(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Largest non-null ``col`` per key."""
    return df.groupBy(c(key)).agg(F.max(c(col)).alias(name))


def top_rows_per_group(df: DataFrame, key: str, col: str, keep: Sequence[str]) -> DataFrame:
    """Distinct ``keep`` rows whose ``col`` equals the maximum of their group, ties kept.

    The maximum is a per-group aggregate joined back on the group key, not a window: a
    window would sort an entire group in one task, which fails when one group holds a large
    share of the rows. The aggregate side has one row per group, so Spark broadcasts it when
    its measured size allows and otherwise shuffles both sides on the key.
    """
    best = df.groupBy(c(key)).agg(F.max(c(col)).alias("__best"))
    return (
        df.join(best, key)
        .filter(c(col) == F.col("__best"))
        .select(*[c(k) for k in keep])
        .distinct()
    )


def keys_in_n_periods(df: DataFrame, key: str, period: str, n: int = 20, name: str = "period_count") -> DataFrame:
    """Keys seen in exactly ``n`` distinct periods."""
    counted = df.groupBy(c(key)).agg(F.countDistinct(c(period)).alias(name))
    return counted.filter(F.col(name) == n)


def keys_in_all_periods(df: DataFrame, key: str, period: str, name: str = "period_count") -> DataFrame:
    """Relational division: keys seen in every distinct period of the table.

    The number of periods is an uncorrelated scalar subquery in the same plan, so the
    comparison needs no join and nothing is collected to the driver.
    """
    periods = df.select(F.countDistinct(c(period))).scalar()
    counted = df.groupBy(c(key)).agg(F.countDistinct(c(period)).alias(name))
    return counted.filter(F.col(name) == periods)


def totals_by(df: DataFrame, keys: Sequence[str], cols: dict[str, str], order: Sequence[str] | None = None) -> DataFrame:
    """Bigint sums of several columns per key; ``cols`` maps input column to output name."""
    out = df.groupBy(*[c(k) for k in keys]).agg(*[F.sum(c(s)).cast("bigint").alias(t) for s, t in cols.items()])
    return out.orderBy(*[c(k) for k in order]) if order else out


def distinct_count_by(df: DataFrame, key: str, col: str, name: str, descending: bool = True) -> DataFrame:
    """Number of distinct non-null ``col`` values per key, ordered by key."""
    out = df.groupBy(c(key)).agg(F.countDistinct(c(col)).alias(name))
    return out.orderBy(c(key).desc() if descending else c(key).asc())


def label_distribution(df: DataFrame, label: str, by: Sequence[str] = (), count_name: str = "count") -> DataFrame:
    """Count and percentage of each label, within each ``by`` group.

    The group totals come from the same aggregate through a window over the small,
    already-aggregated table, so the input is scanned once.
    """
    from pyspark.sql import Window

    keys = [c(b) for b in by]
    counts = df.groupBy(*keys, c(label)).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(*keys)) if keys else F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn("percent", F.col(count_name) * 100.0 / total)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """First ``k`` rows in a total order, planned as a bounded per-partition top-k then a merge."""
    return df.orderBy(*order).limit(k)


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view and run ``text`` over them."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text)


def number_rows(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Adds ``name``, the 0-based int position of every row in the given order.

    Rows are sorted in range partitions and numbered there; each partition's rows then start
    where those before it end. No task sorts the whole table.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    placed = materialize(placed, df.sparkSession, "numbered")
    part = F.shiftright("__at", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    placed = placed.withColumn("__part", part).join(F.broadcast(starts), "__part")
    position = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("__start")
    return placed.withColumn(name, position.cast("int")).drop("__at", "__part", "__start")
