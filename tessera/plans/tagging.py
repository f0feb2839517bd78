"""Tagged-sentence jobs: read token/tag files into sentences, index tokens and tags, encode and pad
sentences, build an embedding matrix, and score predicted tags per token and per entity span.

The input is one row per line of CoNLL-style files (line_id, file_name, line_no, line) with
fields ``token pos chunk tag`` and, in test files, a fifth predicted tag. Files named
``train*`` are the training split and ``test*`` the test split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import sequences as sq
from tessera.operators.evaluation import classification_report
from tessera.operators.tagger import fit_tagger, tag_sentences
from tessera.session import materialize, new_path, table
from tessera.sources.files import read_lines


def token_rows(spark: SparkSession, base: str) -> DataFrame:
    return sq.token_lines(table(spark, base, "conll_lines"))


def token_table(spark: SparkSession, base: str) -> DataFrame:
    """Token rows written once to the work folder, for chains that read them several times."""
    return materialize(token_rows(spark, base), spark, "token-rows")


def tagged_sentences(spark: SparkSession, base: str) -> DataFrame:
    """One row per non-empty sentence with lower-cased tokens, gold tags and predicted tags."""
    return sq.sentences_of(token_rows(spark, base))


_TOKENS_SQL = r"""
l AS (SELECT file_name, line_no, line,
             (line IS NULL OR regexp_full_match(line, '\s*') OR starts_with(line, '-DOCSTART-')) AS brk FROM conll_lines),
s AS (SELECT *, SUM(CASE WHEN brk THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS sid FROM l),
f AS (SELECT file_name, line_no, sid, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS fl
      FROM s WHERE NOT brk),
t AS (SELECT file_name, line_no, sid, lower(fl[1]) AS token, fl[4] AS tag, fl[5] AS pred,
             CASE WHEN starts_with(file_name, 'train') THEN 'train' ELSE 'test' END AS split
      FROM f WHERE len(fl) >= 4),
n AS (SELECT file_name, sid, CAST(dense_rank() OVER (PARTITION BY file_name ORDER BY sid) - 1 AS INTEGER) AS sentence_no
      FROM (SELECT DISTINCT file_name, sid FROM t)),
tok AS (SELECT t.*, n.sentence_no FROM t JOIN n USING (file_name, sid)),
sent AS (SELECT file_name, split, sentence_no, list(token ORDER BY line_no) AS tokens, list(tag ORDER BY line_no) AS tags,
                CASE WHEN COUNT(pred) = COUNT(*) THEN list(pred ORDER BY line_no) END AS predicted
         FROM tok GROUP BY file_name, split, sentence_no)
"""

TAGGED_SENTENCES_SQL = f"WITH {_TOKENS_SQL} SELECT * FROM sent"


def tag_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Tokens per gold tag and split, with the tag's percentage of the split's tokens."""
    from tessera.operators.relational import label_distribution

    return label_distribution(token_rows(spark, base), "tag", by=["split"]).select("split", "tag", "count", "percent")


TAG_DISTRIBUTION_SQL = f"""
WITH {_TOKENS_SQL}
SELECT split, tag, COUNT(*) AS count, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY split) AS percent
FROM tok GROUP BY split, tag
"""


def length_percentile(lengths: DataFrame, col: str, q: float) -> DataFrame:
    """Exact ``q`` quantile with linear interpolation (position q * (n - 1) in sorted order).

    Lengths are small integers, so the quantile is read off their histogram: one row per
    distinct length, never a sort of all values.
    """
    hist = lengths.groupBy(col).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.orderBy(col)
    hist = hist.withColumn("__upto", F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    n = F.sum("__c").over(Window.partitionBy())
    hist = hist.withColumn("__pos", F.lit(q) * (n - 1))
    lo_idx, hi_idx = F.floor("__pos"), F.ceil("__pos")
    # The value at 0-based sorted index i is the first length whose running count exceeds i.
    lo = F.min(F.when(F.col("__upto") > lo_idx, F.col(col)))
    hi = F.min(F.when(F.col("__upto") > hi_idx, F.col(col)))
    return hist.agg(lo.alias("lo"), hi.alias("hi"), F.first("__pos").alias("pos")).select(
        (F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("pos") - F.floor("pos"))).alias("value")
    )


def corpus_stats_of(sentences: DataFrame) -> DataFrame:
    lengths = sentences.select(F.size("tokens").alias("n"))
    base = sentences.select(F.size("tokens").alias("n")).agg(
        F.count(F.lit(1)).alias("sentences"), F.max("n").cast("int").alias("max_len"), F.avg("n").alias("mean_len")
    )
    vocab = sentences.select(F.explode("tokens").alias("t")).agg(F.countDistinct("t").alias("vocab_size"))
    p95 = length_percentile(lengths, "n", 0.95).select(F.floor("value").cast("int").alias("max_len_95"))
    return base.select(
        "sentences", F.lit(vocab.select("vocab_size").scalar()).alias("vocab_size"), "max_len", "mean_len",
        F.lit(p95.select("max_len_95").scalar()).alias("max_len_95"),
    ).select("sentences", F.col("vocab_size").cast("bigint"), "max_len", "mean_len", F.col("max_len_95").cast("int"))


def tagged_corpus_stats(spark: SparkSession, base: str) -> DataFrame:
    """Sentence count, vocabulary size, longest and mean length, and the 95th-percentile padding length (train)."""
    return corpus_stats_of(tagged_sentences(spark, base).filter(F.col("split") == "train"))


TAGGED_CORPUS_STATS_SQL = f"""
WITH {_TOKENS_SQL}
SELECT COUNT(*) AS sentences, (SELECT COUNT(DISTINCT token) FROM tok WHERE split = 'train') AS vocab_size,
       CAST(MAX(len(tokens)) AS INTEGER) AS max_len, AVG(len(tokens)) AS mean_len,
       CAST(floor(quantile_cont(len(tokens), 0.95)) AS INTEGER) AS max_len_95
FROM sent WHERE split = 'train'
"""


def token_index_of(tokens: DataFrame) -> DataFrame:
    """Training tokens by falling count, ties by first appearance; ids from 2 (0 pads, 1 is unknown)."""
    return sq.fit_index(tokens.filter(F.col("split") == "train"), "token", 2, ["file_name", "line_no"])


def tag_index_of(tokens: DataFrame) -> DataFrame:
    """Training tags by falling count, ties by first appearance; ids from 1 (0 pads)."""
    return sq.fit_index(tokens.filter(F.col("split") == "train"), "tag", 1, ["file_name", "line_no"])


def token_index(spark: SparkSession, base: str) -> DataFrame:
    return token_index_of(token_rows(spark, base))


def tag_index(spark: SparkSession, base: str) -> DataFrame:
    return tag_index_of(token_rows(spark, base))


def _index_sql(col: str, first_id: int) -> str:
    return f"""
WITH {_TOKENS_SQL}
SELECT {col}, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, MIN((file_name, line_no))) + {first_id - 1} AS INTEGER) AS id,
       COUNT(*) AS count
FROM tok WHERE split = 'train' GROUP BY {col}
"""


TOKEN_INDEX_SQL = _index_sql("token", 2)
TAG_INDEX_SQL = _index_sql("tag", 1)


def encode_tokens(tokens: DataFrame, tok_index: DataFrame, tg_index: DataFrame, length) -> DataFrame:
    """(file_name, sentence_no, split, token_ids, tag_ids, tokens, predicted_ids) padded or cut to ``length``.

    Unknown tokens become 1; gold tags missing from the tag index are dropped; predicted tags
    missing from it become 0. Lookups are joins against the indexes, and the regrouping is
    per sentence.
    """
    joined = (
        tokens.join(tok_index.select("token", F.col("id").alias("tok_id")), "token", "left")
        .join(tg_index.select("tag", F.col("id").alias("tag_id")), "tag", "left")
        .join(tg_index.select(F.col("tag").alias("predicted"), F.col("id").alias("pred_id")), "predicted", "left")
    )
    item = F.struct("position", F.coalesce("tok_id", F.lit(1)).alias("t"), F.col("tag_id").alias("g"),
                    F.coalesce("pred_id", F.lit(0)).alias("p"), F.col("token").alias("w"))
    grouped = joined.groupBy("file_name", "sentence_no", "split").agg(F.array_sort(F.collect_list(item)).alias("__i"))
    tok_ids = F.transform("__i", lambda x: x["t"])
    tag_ids = F.filter(F.transform("__i", lambda x: x["g"]), lambda g: g.isNotNull())
    return grouped.select(
        "file_name", "sentence_no", "split",
        sq.pad_or_cut(tok_ids, length).alias("token_ids"),
        sq.pad_or_cut(tag_ids, length).alias("tag_ids"),
        F.transform("__i", lambda x: x["w"]).alias("tokens"),
        sq.pad_or_cut(F.transform("__i", lambda x: x["p"]), length).alias("predicted_ids"),
    )


def padding_length(tokens: DataFrame) -> int:
    """The training padding length: the floor of the 95th-percentile training sentence length."""
    return int(corpus_stats_of(sq.sentences_of(tokens).filter(F.col("split") == "train")).first()["max_len_95"])


def encode_pad_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Token and tag ids of every sentence, padded with 0 or cut to the training padding length."""
    tokens = token_table(spark, base)
    enc = encode_tokens(tokens, token_index_of(tokens), tag_index_of(tokens), F.lit(padding_length(tokens)))
    return enc.select("file_name", "sentence_no", "token_ids", "tag_ids")


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Word vectors from a text file: the word, then its values separated by single spaces.

    Lines whose field count differs from the first line's are dropped (this skips a header
    or a broken line).
    """
    lines = read_lines(spark, path).withColumn("__f", F.split("value", " ")).withColumn("__id", F.monotonically_increasing_id())
    width = lines.select(F.min_by(F.size("__f"), F.col("__id"))).scalar()
    kept = lines.filter(F.size("__f") == width)
    return kept.select(
        F.col("__f")[0].alias("word"),
        F.transform(F.slice("__f", 2, F.size("__f") - 1), lambda x: x.try_cast("float")).alias("vector"),
    )


def embedding_matrix_of(tok_index: DataFrame, vectors: DataFrame) -> DataFrame:
    """One vector per token id from 0 to the largest id: the word's vector, or zeros for 0, 1 and unknown words."""
    dim = vectors.select(F.max(F.size("vector"))).scalar()
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    reserved = tok_index.sparkSession.createDataFrame([(0,), (1,)], "id int").select("id", F.lit(None).cast("string").alias("token"))
    ids = tok_index.select("id", "token").unionByName(reserved)
    vec = vectors.select(F.col("word").alias("token"), "vector")
    return ids.join(vec, "token", "left").select("id", F.coalesce("vector", zeros).alias("vector"))


def decode_tags_of(encoded: DataFrame, tg_index: DataFrame) -> DataFrame:
    """(file_name, sentence_no, position, token, true_tag, predicted_tag) for non-padding gold positions.

    ``encoded`` holds padded ``tag_ids`` (gold), ``predicted_ids`` and the sentence ``tokens``;
    tokens are cut the same way as the ids. A predicted id of 0 or without a tag becomes 'O'.
    """
    n = F.size("tag_ids")
    tokens_cut = sq.pad_or_cut(F.transform("tokens", lambda _, i: i), n)
    rows = encoded.select(
        "file_name", "sentence_no", "tokens",
        F.posexplode(F.arrays_zip(F.col("tag_ids").alias("g"), F.col("predicted_ids").alias("p"), tokens_cut.alias("k"))),
    ).select("file_name", "sentence_no", "tokens", F.col("pos").cast("int").alias("position"), "col.g", "col.p", "col.k")
    # ``k`` is the index of the token at each padded position, cut like the ids.
    rows = rows.filter(F.col("g") != 0)
    names = tg_index.select(F.col("id").alias("g"), F.col("tag").alias("true_tag"))
    pred_names = tg_index.select(F.col("id").alias("p"), F.col("tag").alias("pred_tag"))
    out = rows.join(names, "g", "left").join(pred_names, "p", "left")
    token = F.get(F.col("tokens"), F.col("k"))
    return out.select(
        "file_name", "sentence_no", "position", token.alias("token"), "true_tag",
        F.coalesce("pred_tag", F.lit("O")).alias("predicted_tag"),
    )


def entity_spans_report(decoded: DataFrame) -> DataFrame:
    """Entity-level precision, recall and F1 per type and micro-averaged, from decoded tags."""
    keys = ["file_name", "sentence_no"]
    decoded = materialize(decoded, decoded.sparkSession, "decoded-tags")
    truth = sq.bio_spans(decoded, keys, "position", "true_tag")
    pred = sq.bio_spans(decoded, keys, "position", "predicted_tag")
    return sq.span_report(truth, pred, keys)


def token_report(decoded: DataFrame, tg_index: DataFrame) -> DataFrame:
    """Token-level report over the tags of the tag index; other predicted tags only count as misses."""
    return classification_report(decoded, "true_tag", "predicted_tag", classes=tg_index.select("tag"))


def entity_tagger(spark: SparkSession, base: str, reports: str | None = None) -> DataFrame:
    """Learn entity tags from the training sentences and tag every token of the test sentences.

    Token scores (precision, recall and F1 of each tag, accuracy and averages) and entity scores are written as ``tokens``
    and ``entities`` under ``reports``, by default a new work folder.
    """
    sentences = materialize(tagged_sentences(spark, base), spark, "tagged-sentences")
    weights = fit_tagger(sentences.where(F.col("split") == "train"))
    tagged = tag_sentences(sentences.where(F.col("split") == "test"), weights)
    rows = tagged.select("file_name", "sentence_no", F.posexplode(F.arrays_zip("tokens", "tags", "predicted")).alias("pos", "at"))
    rows = rows.select("file_name", "sentence_no", "pos", F.col("at.tokens").alias("token"), F.col("at.tags").alias("tag"), F.col("at.predicted").alias("predicted"))
    rows = materialize(rows, spark, "entity-tags")
    folder = reports or new_path(spark, "entity-tagger-reports")
    classification_report(rows, "tag", "predicted").write.parquet(f"{folder}/tokens")
    keys = ["file_name", "sentence_no"]
    spans = [sq.bio_spans(rows, keys, "pos", column) for column in ("tag", "predicted")]
    sq.span_report(*spans, keys).write.parquet(f"{folder}/entities")
    return rows


def read_tagged_files(spark: SparkSession, path: str) -> DataFrame:
    """Tagged-sentence text files as (file_name, line_no, line) rows, line numbers from 1.

    Each file is read whole so its line order is known exactly; a file must fit in one task's
    memory, which holds for sentence files (shard large corpora into many files).
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"), "value"
    )
    lines = files.select("file_name", F.posexplode(F.split(F.col("value"), "\\r?\\n")).alias("pos", "line"))
    # A final line end leaves an empty last piece; as a blank line it only ends the last sentence.
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def tagged_sentences_from_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per sentence read directly from tagged-sentence files."""
    return sq.sentences_of(sq.token_lines(read_tagged_files(spark, path)))


ENCODE_PAD_SENTENCES_SQL = f"""
WITH {_TOKENS_SQL.strip()},
ti AS (SELECT token, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, MIN((file_name, line_no))) + 1 AS INTEGER) AS id
       FROM tok WHERE split = 'train' GROUP BY token),
gi AS (SELECT tag, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, MIN((file_name, line_no))) AS INTEGER) AS id
       FROM tok WHERE split = 'train' GROUP BY tag),
pad AS (SELECT CAST(floor(quantile_cont(len(tokens), 0.95)) AS INTEGER) AS pl FROM sent WHERE split = 'train'),
ids AS (SELECT tok.file_name, tok.sentence_no,
               list(COALESCE(ti.id, 1) ORDER BY tok.line_no) AS t,
               list(gi.id ORDER BY tok.line_no) FILTER (WHERE gi.id IS NOT NULL) AS g
        FROM tok LEFT JOIN ti ON tok.token = ti.token LEFT JOIN gi ON tok.tag = gi.tag
        GROUP BY tok.file_name, tok.sentence_no)
SELECT file_name, sentence_no,
       CASE WHEN len(t) <= pl THEN list_concat(t, [0 FOR j IN range(pl - len(t))]) ELSE t[len(t) - pl + 1:] END AS token_ids,
       CASE WHEN len(COALESCE(g, [])) <= pl THEN list_concat(COALESCE(g, []), [0 FOR j IN range(pl - len(COALESCE(g, [])))])
            ELSE g[len(g) - pl + 1:] END AS tag_ids
FROM ids, pad
"""
