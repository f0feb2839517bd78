"""Ordered-sequence operators: running counts along a numeric order, and tagged-sentence tables.

A running count within a group is a prefix sum. Done with one window per group, a group
holding a large share of the rows would be sorted in a single task; here the order is cut
into fixed-size blocks, each block is counted on its own, a small per-group window adds up
the block totals, and only a block's rows are ever sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import number_rows

# Rows of one group ordered together in one window partition at most.
DEFAULT_BLOCK = 1 << 16


def running_count(df: DataFrame, groups: Sequence[str], order: str, flag: Column, out: str,
                  block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: rows with ``flag`` true at or before each row, per group, by numeric ``order``."""
    rows = df.withColumn("__f", flag.cast("int")).withColumn("__blk", F.floor(F.col(order) / block))
    totals = rows.groupBy(*groups, "__blk").agg(F.sum("__f").alias("__t"))
    before = Window.partitionBy(*groups).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__off", F.coalesce(F.sum("__t").over(before), F.lit(0)))
    local = Window.partitionBy(*groups, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(totals.select(*groups, "__blk", "__off"), [*groups, "__blk"])
    return joined.withColumn(out, (F.sum("__f").over(local) + F.col("__off")).cast("long")).drop("__f", "__blk", "__off")


def token_lines(lines: DataFrame, file_col: str = "file_name", line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Token rows of tagged-sentence files: (file_name, split, sentence_no, position, line_no, token, tag, predicted).

    A sentence ends at a blank line, at a line starting with '-DOCSTART-' and at the end of
    the file. Other lines are split on runs of white space; lines with fewer than 4 fields
    are skipped without ending the sentence. ``token`` is field 1 lower-cased, ``tag`` field 4
    and ``predicted`` field 5 (null when absent). Sentences are numbered from 0 per file,
    counting only sentences that hold a token.
    """
    text = F.col(line)
    is_break = text.isNull() | text.rlike("^\\s*$") | text.startswith("-DOCSTART-")
    marked = running_count(lines.select(file_col, line_no, line), [file_col], line_no, is_break, "__sid")
    fields = F.split(F.regexp_replace(text, "^\\s+|\\s+$", ""), "\\s+")
    tokens = (
        marked.filter(~is_break)
        .withColumn("__fields", fields)
        .filter(F.size("__fields") >= 4)
        .select(
            F.col(file_col).alias("file_name"), F.col(line_no).alias("line_no"), "__sid",
            F.lower(F.col("__fields")[0]).alias("token"), F.col("__fields")[3].alias("tag"),
            F.get(F.col("__fields"), 4).alias("predicted"),
        )
    )
    sentences = tokens.select("file_name", "__sid").distinct()
    numbered = running_count(sentences, ["file_name"], "__sid", F.lit(True), "__n").withColumn(
        "sentence_no", (F.col("__n") - 1).cast("int")
    ).drop("__n")
    out = tokens.join(numbered, ["file_name", "__sid"]).drop("__sid")
    pos = F.row_number().over(Window.partitionBy("file_name", "sentence_no").orderBy("line_no")) - 1
    split = F.when(F.col("file_name").startswith("train"), "train").when(F.col("file_name").startswith("test"), "test")
    return out.withColumn("position", pos.cast("int")).withColumn("split", split)


def sentences_of(tokens: DataFrame) -> DataFrame:
    """One row per sentence with aligned token, tag and predicted lists in line order.

    ``predicted`` is null when any token lacks a predicted tag. Grouping is per sentence,
    a bounded unit, so no group grows with the corpus.
    """
    item = F.struct("position", "token", "tag", "predicted")
    grouped = tokens.groupBy("file_name", "split", "sentence_no").agg(
        F.array_sort(F.collect_list(item)).alias("__items"),
        (F.count("predicted") == F.count(F.lit(1))).alias("__full"),
    )
    return grouped.select(
        "file_name", "split", "sentence_no",
        F.transform("__items", lambda x: x["token"]).alias("tokens"),
        F.transform("__items", lambda x: x["tag"]).alias("tags"),
        F.when(F.col("__full"), F.transform("__items", lambda x: x["predicted"])).alias("predicted"),
    )


def fit_index(items: DataFrame, value: str, first_id: int, order_cols: Sequence[str]) -> DataFrame:
    """Ids by falling count, ties by first appearance in ``order_cols`` order, starting at ``first_id``.

    The ranking runs over the aggregated vocabulary (one row per distinct value), never over
    the occurrences.
    """
    first = F.min(F.struct(*[F.col(c) for c in order_cols]))
    counted = items.groupBy(value).agg(F.count(F.lit(1)).alias("count"), first.alias("__first"))
    ranked = number_rows(counted, "id", F.col("count").desc(), F.col("__first"))
    return ranked.select(value, (F.col("id") + first_id).cast("int").alias("id"), "count")


def pad_or_cut(ids: Column, length: Column) -> Column:
    """Right-pad with 0 up to ``length``; a longer list keeps its last ``length`` ids."""
    n = F.size(ids)
    padded = F.concat(ids, F.array_repeat(F.lit(0), F.greatest(length - n, F.lit(0))))
    cut = F.slice(ids, F.greatest(n - length + 1, F.lit(1)), length)
    return F.when(n <= length, padded).otherwise(cut)


def bio_spans(rows: DataFrame, keys: Sequence[str], position: str, tag: str) -> DataFrame:
    """Entity spans (keys..., type, start, end) from BIO tags in position order.

    A span of type X starts at B-X, or at I-X when the previous tag is neither B-X nor I-X,
    and runs over the following I-X tags. Windows are per sentence.
    """
    w = Window.partitionBy(*keys).orderBy(position)
    prefix = F.substring(F.col(tag), 1, 2)
    etype = F.when(prefix.isin("B-", "I-"), F.expr(f"substring(`{tag}`, 3)"))
    prev = F.lag(F.col(tag)).over(w)
    t = rows.withColumn("__type", etype).withColumn("__prev", prev)
    same = F.col("__prev").isin(F.concat(F.lit("B-"), F.col("__type")), F.concat(F.lit("I-"), F.col("__type")))
    start = (prefix == "B-") | ((prefix == "I-") & ~F.coalesce(same, F.lit(False)))
    cont = (prefix == "I-") & F.coalesce(same, F.lit(False))
    t = t.withColumn("__start", start).withColumn("__in", start | cont)
    t = t.withColumn("__span", F.sum(F.col("__start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = t.filter("__in").groupBy(*keys, "__span").agg(
        F.first("__type").alias("type"), F.min(position).alias("start"), F.max(position).alias("end")
    )
    return spans.drop("__span")


def span_report(truth: DataFrame, predicted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-type and micro-averaged precision, recall and F1 of exact span matches (0/0 as 0)."""
    join_keys = [*keys, "type", "start", "end"]
    hits = truth.join(predicted, join_keys).groupBy("type").agg(F.count(F.lit(1)).alias("hits"))
    t = truth.groupBy("type").agg(F.count(F.lit(1)).alias("support"))
    p = predicted.groupBy("type").agg(F.count(F.lit(1)).alias("pred"))
    per = t.join(p, "type", "full").join(hits, "type", "left").fillna(0, ["support", "pred", "hits"])
    micro = per.agg(F.lit("micro avg").alias("type"), F.sum("support").alias("support"), F.sum("pred").alias("pred"),
                    F.sum("hits").alias("hits"))
    both = per.select("type", "support", "pred", "hits").unionByName(micro)
    prec = F.when(F.col("pred") > 0, F.col("hits") / F.col("pred")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("hits") / F.col("support")).otherwise(0.0)
    both = both.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return both.select(F.col("type").alias("entity_type"), "precision", "recall", f1.alias("f1"),
                       F.col("support").cast("bigint").alias("support"))


def next_in_sequence(df: DataFrame, entity: str, time: str, tiebreak: str, carry: Sequence[str],
                     block_seconds: int = 86_400) -> DataFrame:
    """Add ``next_<c>`` for each ``carry`` column: the values of the entity's next row by (time, tiebreak).

    Rows are cut into time blocks per entity. Inside a block the next row comes from a window
    over that block only; the last row of a block takes the first row of the entity's next
    non-empty block, found with a window over the per-block first rows. An entity holding a
    large share of the rows is therefore never sorted in one task.
    """
    blk = F.floor(F.col(time) / block_seconds)
    rows = df.withColumn("__blk", blk)
    item = F.struct(F.col(time).alias("__t"), F.col(tiebreak).alias("__k"), *[F.col(c).alias(c) for c in carry])
    inside = Window.partitionBy(entity, "__blk").orderBy(time, tiebreak)
    rows = rows.withColumn("__next", F.lead(item).over(inside))
    firsts = rows.groupBy(entity, "__blk").agg(F.min(item).alias("__first"))
    firsts = firsts.withColumn("__after", F.lead("__first").over(Window.partitionBy(entity).orderBy("__blk")))
    joined = rows.join(firsts.select(entity, "__blk", "__after"), [entity, "__blk"])
    nxt = F.coalesce(F.col("__next"), F.col("__after"))
    out = joined.withColumn("__n", nxt)
    for c in [time, tiebreak, *carry]:
        src = "__t" if c == time else ("__k" if c == tiebreak else c)
        out = out.withColumn(f"next_{c}", F.col(f"__n.{src}"))
    return out.drop("__blk", "__next", "__after", "__n")
