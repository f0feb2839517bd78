"""Text statistics and rejection of documents that are unusual for their language and source.

Statistics are counted inside each row. The minimum-covariance-determinant estimate of a group is the centre and the
covariance of those ``SHARE`` of its documents that lie closest together, so up to a quarter of odd documents can't pull
it towards themselves. It is found by concentration steps: measure every document's distance, take the closest ones,
estimate again, until no determinant falls any more. All groups take their steps at once, each step is one aggregation
over all documents, and a group is never gathered: its distances are counted in narrow bins, with their moments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["length", "word_size", "symbols", "dup_lines", "repeats"]

SHARE = 0.75  # of a group's documents that its estimate rests on
MIN_GROUP = 50  # documents, ten for each feature; smaller sources are estimated with the other small ones of their language
# Standard deviation added to each feature, so that one which hardly varies in a group can't reject trifles.
SLACK = {"length": 1.5, "word_size": 0.1, "symbols": 0.5, "dup_lines": 1.0, "repeats": 1.0}
# Features are whole multiples of 1/GRID: their sums are exact, so results don't depend on the order of the rows.
GRID = 64
CHI2_REJECT = 25.745  # the 0.9999 quantile of the chi-squared distribution with five degrees of freedom
CONSISTENCY = 1.4121  # makes the covariance of the closest three quarters that of all, for five normal features
BINS_PER_DOUBLING = 64
MIN_WORDS, MAX_REPEATED = 20, 0.3


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of ``window`` words which the array ``words`` holds at least twice."""
    last = F.size(words) - window + 1
    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(*[F.element_at(words, i + j) for j in range(window)]))

    def covered(keys: Column) -> Column:
        order = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        pairs = F.zip_with(F.slice(order, 1, F.size(order) - 1), F.slice(order, 2, F.size(order) - 1), lambda a, b: F.when(a.h == b.h, F.array(a.at, b.at)))
        places = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda done, at: F.struct((done.n + window - F.greatest(done.end - at, F.lit(0))).alias("n"), (at + window).alias("end"))
        return F.aggregate(places, start, step, lambda done: done.n)

    # The one-element array gives the hashes a name inside the row, so that they are computed once.
    counted = F.transform(F.array(hashes), lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0))
    return F.when(last >= 2, counted[0]).otherwise(0).cast("long")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    r"""``id_col``, the columns in ``keep`` and the counts named in ``COUNTS``, for every row of ``docs``.

    Words are runs of other characters than ASCII white space; ``word_chars`` are the code points in them. ``n_symbols``
    counts ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line. Null and empty texts give zeros.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col), *keep, text.alias("_whole"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    chars = F.char_length("_whole")
    return split.select(
        id_col, *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.translate("_whole", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (chars - F.char_length(F.translate("_whole", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
    )


def failed_base(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED`` of them in repeated runs."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > round(100 * MAX_REPEATED) * n_words)


def features(counts: DataFrame) -> DataFrame:
    """``counts`` of documents with words, with a column for each of ``FEATURES``: logarithms, in whole grid steps."""
    share = lambda part, whole, unit: F.log1p(unit * F.col(part) / F.col(whole))
    values = {
        "length": F.log("n_words"),
        "word_size": F.log(F.col("word_chars") / F.col("n_words")),
        "symbols": share("n_symbols", "word_chars", 1000),
        "dup_lines": share("n_dup_lines", "n_words", 1000),
        "repeats": share("n_repeat_words", "n_words", 100),
    }
    return counts.withColumns({name: F.round(GRID * value).cast("long") for name, value in values.items()})


def estimate_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``group``: their own ``keys``, or all but the last of them where that group is too small."""
    sizes = rows.groupBy(*keys).agg((F.count("*") >= MIN_GROUP).alias("large"))
    shown = rows.join(sizes.select(*[F.col(k).alias(f"_{k}") for k in keys], "large"), same(keys))
    last = F.when(F.col("large"), F.struct(F.col(keys[-1]).alias("value")))
    return shown.withColumn("group", F.struct(*keys[:-1], last.alias("last"))).drop("large", *[f"_{k}" for k in keys])


def same(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])


def with_factor(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l_i_j`` of each covariance ``c_i_j``, and ``log_det``, the logarithm of its determinant."""
    for j in range(len(FEATURES)):
        left = lambda i: F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        estimates = estimates.withColumn(f"l_{j}_{j}", F.sqrt(left(j)))
        estimates = estimates.withColumns({f"l_{i}_{j}": left(i) / F.col(f"l_{j}_{j}") for i in range(j + 1, len(FEATURES))})
    return estimates.withColumn("log_det", 2 * sum(F.log(f"l_{j}_{j}") for j in range(len(FEATURES))))


def with_distance(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """``points`` with ``distance``, the squared Mahalanobis distance from their group's centre."""
    own = estimates.select(F.col("group").alias("_group"), *[c for c in estimates.columns if c.startswith(("m_", "l_"))])
    joined = points.join(own, F.col("group") == F.col("_group"))
    for i, name in enumerate(FEATURES):
        rest = F.col(name) / GRID - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return joined.select(*points.columns, sum(F.col(f"z_{i}") ** 2 for i in range(len(FEATURES))).alias("distance"))


def first_estimates(points: DataFrame) -> DataFrame:
    """Medians and quartile ranges of each group, without covariances: a start that a quarter of outliers can't move far."""
    quartiles = points.groupBy("group").agg(*[F.percentile(f, [0.25, 0.5, 0.75]).alias(f) for f in FEATURES])
    spread = lambda f: (F.col(f)[2] - F.col(f)[0]) / GRID / 1.349
    columns = {f"m_{i}": F.col(f)[1] / GRID for i, f in enumerate(FEATURES)}
    columns |= {f"c_{i}_{i}": spread(f) ** 2 + SLACK[f] ** 2 for i, f in enumerate(FEATURES)}
    columns |= {f"c_{i}_{j}": F.lit(0.0) for i in range(len(FEATURES)) for j in range(i)}
    return with_factor(quartiles.select("group", *[v.alias(k) for k, v in columns.items()]))


def concentrated(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates from the ``SHARE`` of each group's points that are closest under the given ones.

    Points are counted by distance in bins; of the bin that crosses the share, every point counts in part.
    """
    sizes = range(len(FEATURES))
    sums = {"n": F.count("*")} | {f"s_{i}": F.sum(f) for i, f in enumerate(FEATURES)}
    sums |= {f"s_{i}_{j}": F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i in sizes for j in range(i + 1)}
    near = F.floor(BINS_PER_DOUBLING * F.log2(1 + F.col("distance")))
    bins = with_distance(points, estimates).groupBy("group", near.alias("bin")).agg(*[v.alias(k) for k, v in sums.items()])
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("bin")) - F.col("n")
    part = (SHARE * F.sum("n").over(group) - before) / F.col("n")
    taken = bins.withColumn("part", F.least(part, F.lit(1.0))).where("part > 0")
    totals = taken.groupBy("group").agg(*[F.sum(F.col("part") * F.col(name)).alias(name) for name in sums])
    mean = lambda name: F.col(name) / F.col("n")
    columns = {f"m_{i}": mean(f"s_{i}") / GRID for i in sizes}
    for i in sizes:
        for j in range(i + 1):
            covariance = CONSISTENCY * (mean(f"s_{i}_{j}") - mean(f"s_{i}") * mean(f"s_{j}")) / GRID**2
            columns[f"c_{i}_{j}"] = covariance + (SLACK[FEATURES[i]] ** 2 if i == j else 0)
    return with_factor(totals.select("group", *[v.alias(k) for k, v in columns.items()]))


def robust_estimates(points: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of every ``group`` of ``points``, by concentration steps.

    A step is kept where it lowers the group's determinant; the loop ends when it lowers none. The driver receives one
    number for each step.
    """
    spark = points.sparkSession
    best = materialize(concentrated(points, first_estimates(points)), spark, "estimates")
    while True:
        after = materialize(concentrated(points, best), spark, "estimates")
        now = after.join(best.select(F.col("group").alias("_group"), F.col("log_det").alias("_before")), F.col("group") == F.col("_group"))
        better = now.where("log_det < _before - 1e-6").select(*best.columns)
        if better.isEmpty():
            return best
        best = materialize(better.union(best.join(better.select("group"), "group", "left_anti").select(*best.columns)), spark, "estimates")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keys: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``id_col``, the counts of :func:`text_statistics`, ``base_failed`` and ``kept``, for every row of ``docs``.

    Documents that fail the base rules take no part in the estimates and are not kept. The others are kept unless their
    distance from the centre of their group exceeds what one in 10,000 normal documents has. Null is a value of its own in
    ``keys``. Sources with few documents are judged together within their language; where even these are few, all are
    kept. Null and empty texts have no words and fail. Repeated rows are reported each, and an empty table gives an empty
    result; other columns play no part.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)])
    names = [f"key_{i}" for i in range(len(keys))]
    counts = text_statistics(own, "id", "text", tuple(names))
    counts = materialize(counts.withColumn("base_failed", failed_base(F.col("n_words"), F.col("n_repeat_words"))), spark, "text-statistics")
    points = materialize(estimate_groups(features(counts.where("not base_failed")), names), spark, "text-features")
    fair = points.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_GROUP).select("group")
    judged = with_distance(points, robust_estimates(points.join(fair, "group", "left_semi")))
    passed = judged.select("id", *COUNTS, F.lit(False).alias("base_failed"), (F.col("distance") <= CHI2_REJECT).alias("kept"))
    few = points.join(fair, "group", "left_anti").select("id", *COUNTS, F.lit(False).alias("base_failed"), F.lit(True).alias("kept"))
    failed = counts.where("base_failed").select("id", *COUNTS, "base_failed", F.lit(False).alias("kept"))
    return passed.union(few).union(failed).withColumnRenamed("id", id_col)
