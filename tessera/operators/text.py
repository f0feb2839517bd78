"""Text operators: corpus cleaning, stretched-word repair, keyword and term counts, lemmas,
vocabularies, bag-of-words, n-grams, TF-IDF and mean word vectors.

Documents stay rows with array columns; token-level work uses higher-order array functions
inside the JVM. Where tokens must meet a table (stop words, lexicons, lemmas, vocabularies)
the small side is shipped as a literal only behind a size check, otherwise tokens are
exploded and joined, and document order is restored from token positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_unit_vector
from tessera.functions.text import has_stretch, letters_only, normalize_text, squeeze_repeats, tokenize, word_tokens
from tessera.functions.vectors import to_ml_vector
from tessera.operators.relational import number_rows

# Largest member table shipped to executors inside the plan; larger ones are joined.
LITERAL_LIMIT = 10_000
# Tokens that one task trains word vectors on.
TOKENS_PER_TASK = 1_000_000


def _small_members(members: DataFrame, col: str) -> list[str] | None:
    """The distinct values of ``col`` when there are at most LITERAL_LIMIT of them, else None."""
    values = members.select(col).filter(F.col(col).isNotNull()).distinct().limit(LITERAL_LIMIT + 1).collect()
    return None if len(values) > LITERAL_LIMIT else [r[0] for r in values]


def filter_tokens(df: DataFrame, key: str, tokens: str, members: DataFrame, member_col: str, keep: bool) -> DataFrame:
    """Keep (``keep``) or drop tokens found in ``members``, preserving order and null arrays."""
    small = _small_members(members, member_col)
    if small is not None:
        lit = F.array(*[F.lit(w) for w in small]) if small else F.array().cast("array<string>")
        test = (lambda t: F.array_contains(lit, t)) if keep else (lambda t: ~F.array_contains(lit, t))
        return df.withColumn(tokens, F.filter(F.col(tokens), test))
    exploded = df.select(key, F.posexplode(tokens).alias("__p", "__t"))
    m = members.select(F.col(member_col).alias("__t")).distinct()
    kept = exploded.join(m, "__t", "left_semi" if keep else "left_anti")
    regrouped = kept.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("__p", "__t"))).alias("__l"))
    rebuilt = regrouped.select(key, F.transform("__l", lambda x: x["__t"]).alias("__new"))
    out = df.join(rebuilt, key, "left").withColumn(
        tokens, F.when(F.col(tokens).isNull(), F.lit(None)).otherwise(F.coalesce("__new", F.array().cast("array<string>")))
    )
    return out.drop("__new")


def cleaned_tokens(df: DataFrame, key: str, text: str, stopwords: DataFrame, word_col: str = "word",
                   min_len: int = 3, strict: bool = False) -> DataFrame:
    """Adds ``tokens``: normalised text split on spaces, stop words and short tokens removed, not yet squeezed."""
    tokens = tokenize(normalize_text(F.col(text), strict), min_len=min_len)
    out = df.withColumn("tokens", tokens)
    return filter_tokens(out, key, "tokens", stopwords, word_col, keep=False)


def clean_corpus(df: DataFrame, key: str, text: str, stopwords: DataFrame, word_col: str = "word",
                 strict: bool = False, out: str = "clean_text") -> DataFrame:
    """Adds ``clean_text``: cleaned tokens with every run of 3+ equal characters cut to 2, joined by spaces.

    Null text stays null; empty text becomes ''.
    """
    toks = cleaned_tokens(df, key, text, stopwords, word_col, strict=strict)
    squeezed = F.transform("tokens", lambda t: squeeze_repeats(t))
    return toks.withColumn(out, F.array_join(squeezed, " ")).drop("tokens")


def _pieces(word: Column) -> Column:
    """``n`` (length), ``k`` and ``piece``: the word cut into three parts, as equal as can be, the longer ones last."""
    n = F.length(word)
    start = lambda k: F.floor(n * k / 3).cast("int")
    return F.array(*[F.struct(n.alias("n"), F.lit(k).alias("k"), F.substring(word, start(k) + 1, start(k + 1) - start(k)).alias("piece")) for k in range(3)])


def _near_pieces(word: Column) -> Column:
    """What :func:`_pieces` of a word within two edits of this one can hold: its piece may have moved by up to two places."""
    n = F.length(word)

    def of_length(m: Column) -> Column:
        def of_part(k: int) -> Column:
            start, end = F.floor(m * k / 3).cast("int"), F.floor(m * (k + 1) / 3).cast("int")
            places = F.filter(F.transform(F.array(*[F.lit(d) for d in range(-2, 3)]), lambda d: start + d), lambda at: (at >= 0) & (at + end - start <= n))
            return F.transform(places, lambda at: F.struct(m.alias("n"), F.lit(k).alias("k"), F.substring(word, at + 1, end - start).alias("piece")))
        return F.concat(*[of_part(k) for k in range(3)])

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.greatest(n - 2, F.lit(1)), n + 2), of_length)))


def repair_tokens(tokens: DataFrame, token: str = "token") -> DataFrame:
    """For each distinct token with a run of 3+ equal characters, the best dictionary repair.

    The dictionary is the other distinct tokens with their corpus frequency. Candidates are
    dictionary words at Levenshtein distance 1, or 2 when none is at 1; the most frequent wins,
    ties to the smaller word; without candidates the token is squeezed (runs cut to 2).

    Two edits can touch two of three pieces of a dictionary word, so one piece is left whole and lies at most two places
    off. Words are joined on such pieces: three for each dictionary word and up to 75 for a suspect, however long they are.
    """
    freq = tokens.groupBy(F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("freq"))
    suspects = freq.filter(has_stretch(F.col("word"))).select(F.col("word").alias("token"))
    dictionary = freq.filter(~has_stretch(F.col("word")))
    sought = suspects.select("token", F.explode(_near_pieces(F.col("token"))).alias("p")).select("token", "p.*")
    held = dictionary.select("word", "freq", F.explode(_pieces(F.col("word"))).alias("p")).select("word", "freq", "p.*")
    near = sought.join(held, ["n", "k", "piece"]).withColumn("dist", F.levenshtein("token", "word", 2)).filter("dist >= 0")
    best = near.groupBy("token").agg(F.min(F.struct("dist", (-F.col("freq")).alias("nf"), "word")).alias("b"))
    out = suspects.join(best, "token", "left")
    return out.select("token", F.coalesce(F.col("b.word"), squeeze_repeats(F.col("token"))).alias("repaired"))


def keyword_counts(df: DataFrame, text: str, group: str, words: Sequence[str]) -> DataFrame:
    """Per non-null group, case-insensitive whole-word hits of each keyword in the raw text.

    A hit is a maximal run of Unicode word characters equal to the keyword after lower-casing,
    which is the same as the keyword with no word character on either side.
    """
    runs = F.regexp_extract_all(F.lower(F.col(text)), F.lit("(?U)\\w+"), 0)

    def equals(word: str):
        return lambda t: t == word.lower()

    counts = [F.size(F.filter(runs, equals(w))).alias(f"__{i}") for i, w in enumerate(words)]
    rows = df.filter(F.col(group).isNotNull()).select(group, *[F.coalesce(c, F.lit(0)) for c in counts])
    rows = rows.toDF(group, *[f"__{i}" for i in range(len(words))])
    return rows.groupBy(group).agg(*[F.sum(f"__{i}").cast("bigint").alias(f"{w.lower()}_count") for i, w in enumerate(words)])


def top_k_per_group(counts: DataFrame, group: str, item: str, score: str, k: int, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``score`` descending then ``item`` ascending.

    Ranking first happens inside (group, hash bucket of item), which bounds every window
    partition, and only the bucket winners of a group (at most k per bucket) are ranked again.
    """
    order = [F.col(score).desc(), F.col(item)]
    local = counts.withColumn("__b", F.pmod(F.hash(item), F.lit(buckets)))
    local = local.withColumn("__r", F.row_number().over(Window.partitionBy(group, "__b").orderBy(*order)))
    winners = local.filter(F.col("__r") <= k).drop("__b", "__r")
    ranked = winners.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def term_counts_by_group(df: DataFrame, text: str, group: str) -> DataFrame:
    """(group, word, count) over the space-separated tokens of ``text``."""
    words = df.filter(F.col(group).isNotNull()).select(group, F.explode(tokenize(F.col(text))).alias("word"))
    return words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("count"))


def top_terms_by_group(df: DataFrame, text: str, group: str, k: int = 100) -> DataFrame:
    """The k most frequent tokens of each group with count and rank."""
    return top_k_per_group(term_counts_by_group(df, text, group), group, "word", "count", k).select(group, "word", "count", "rank")


def lexicon_top_terms(df: DataFrame, text: str, lexicon: DataFrame, k: int = 100) -> DataFrame:
    """Per polarity, lexicon words occurring in ``text`` with count and rank (count desc, word asc)."""
    words = df.select(F.explode(tokenize(F.col(text))).alias("word"))
    counted = words.join(lexicon.select("word", "polarity"), "word").groupBy("polarity", "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_k_per_group(counted, "polarity", "word", "count", k).select("polarity", "word", "count", "rank")


def lemmatize(df: DataFrame, key: str, text: str, lemmas: DataFrame, out: str = "lemmas") -> DataFrame:
    """Letters-only tokens (2+ letters, stop words kept) mapped through a (word, pos, lemma) table as nouns.

    A token without an entry is its own lemma; lemmas are joined in order with single spaces.
    Null text gives null.
    """
    toks = df.select(key, F.posexplode(tokenize(letters_only(F.col(text)), min_len=2)).alias("p", "word"))
    nouns = lemmas.filter(F.col("pos") == "noun").select("word", "lemma").distinct()
    mapped = toks.join(nouns, "word", "left").select(key, "p", F.coalesce("lemma", "word").alias("l"))
    regrouped = mapped.groupBy(key).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("p", "l"))), lambda x: x["l"]), " ").alias("__l"))
    joined = df.join(regrouped, key, "left")
    return joined.withColumn(out, F.when(F.col(text).isNull(), F.lit(None)).otherwise(F.coalesce("__l", F.lit("")))).drop("__l")


def doc_terms(df: DataFrame, key: str, text: str, ngram_max: int = 1) -> DataFrame:
    """Adds ``terms``: lower-case word tokens of 2+ characters, then (for ngram_max 2) their adjacent pairs."""
    toks = word_tokens(F.coalesce(F.col(text), F.lit("")), 2)
    out = df.withColumn("__tok", toks)
    if ngram_max >= 2:
        out = out.withColumn("terms", word_ngrams(F.col("__tok")))
    else:
        out = out.withColumn("terms", F.col("__tok"))
    return out.drop("__tok")


def word_ngrams(tokens: Column) -> Column:
    """Unigrams in order followed by space-joined adjacent pairs in order.

    Pairs come from zipping the list without its last token with the list without its first,
    so the token list is read a fixed number of times per document rather than once per
    position inside a lambda.
    """
    n = F.size(tokens)
    pairs = F.when(
        n >= 2, F.zip_with(F.slice(tokens, 1, n - 1), F.slice(tokens, 2, n - 1), lambda a, b: F.concat_ws(" ", a, b))
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(tokens, pairs)


def doc_term_counts(df: DataFrame, key: str, text: str, ngram_max: int = 1, keep: Sequence[str] = ()) -> DataFrame:
    """(key, keep..., term, count): occurrences of each term per document, counted once.

    Vocabulary fitting, bag-of-words and TF-IDF all start from this table, so the corpus is
    tokenised and shuffled once however many of them a job needs.
    """
    terms = doc_terms(df, key, text, ngram_max).select(key, *keep, F.explode("terms").alias("term"))
    return terms.groupBy(key, *keep, "term").agg(F.count(F.lit(1)).alias("count"))


def vocabulary_from_counts(counts: DataFrame, key: str, min_df: int = 1, max_features: int | None = None) -> DataFrame:
    """(term, index, doc_freq, term_count) from per-document counts of the training documents.

    Terms in fewer than ``min_df`` documents are pruned; with ``max_features`` only the terms
    of highest corpus count stay (ties to the smaller term). Indexes follow code-point order.
    Ranking runs on the aggregated vocabulary, never on the corpus.
    """
    vocab = counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("count").alias("term_count"))
    vocab = vocab.filter(F.col("doc_freq") >= min_df)
    if max_features is not None:
        vocab = vocab.orderBy(F.col("term_count").desc(), F.col("term")).limit(max_features)
    return number_rows(vocab, "index", F.col("term")).select("term", "index", "doc_freq", "term_count")


def bag_of_words_from_counts(counts: DataFrame, key: str, vocab: DataFrame, binary: bool = False) -> DataFrame:
    """Long form (key, term, index, count) of the known terms; unknown terms are ignored."""
    known = counts.join(vocab.select("term", "index"), "term")
    if binary:
        known = known.withColumn("count", F.lit(1).cast("bigint"))
    return known.select(key, "term", "index", "count")


def tfidf_from_counts(counts: DataFrame, key: str, vocab: DataFrame, n_docs, sublinear: bool = False) -> DataFrame:
    """Long form (key, term, index, weight): tf * (ln((1 + n) / (1 + df)) + 1), L2-normalised per document.

    With ``sublinear`` tf is replaced by 1 + ln(tf). ``n_docs`` is the number of training
    documents (a number or a scalar column).
    """
    tf = (F.lit(1.0) + F.log(F.col("count"))) if sublinear else F.col("count").cast("double")
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    raw = counts.join(vocab.select("term", "index", "doc_freq"), "term").withColumn("__w", tf * idf)
    norm = F.sqrt(F.sum(F.col("__w") * F.col("__w")).over(Window.partitionBy(key)))
    return raw.withColumn("weight", F.col("__w") / norm).filter(F.col("weight") != 0).select(key, "term", "index", "weight")


def tfidf(df: DataFrame, key: str, text: str, vocab: DataFrame, n_docs, ngram_max: int = 1,
          sublinear: bool = False) -> DataFrame:
    """TF-IDF weights of ``df``'s documents over ``vocab`` (see :func:`tfidf_from_counts`)."""
    return tfidf_from_counts(doc_term_counts(df, key, text, ngram_max), key, vocab, n_docs, sublinear)


def document_vectors(df: DataFrame, key: str, text: str, vectors: DataFrame, dim) -> DataFrame:
    """Mean vector of each document's known space-separated tokens (repeats counted); zeros when none is known.

    A word is joined once per document, weighted by how often it occurs there, and vectors are summed whole.
    """
    words = df.select(key, F.explode(tokenize(F.col(text))).alias("word")).groupBy(key, "word").agg(F.count("*").cast("double").alias("n"))
    known = words.join(vectors.select("word", to_ml_vector(F.col("vector").cast("array<double>")).alias("v")), "word")
    means = known.groupBy(key).agg(vector_to_array(Summarizer.mean(F.col("v"), F.col("n"))).alias("__v"))
    zeros = F.array_repeat(F.lit(0.0), dim if isinstance(dim, Column) else F.lit(dim))
    return df.select(key).join(means, key, "left").select(key, F.coalesce("__v", zeros).alias("vector"))


def hashed_word_vectors(words: DataFrame, dim: int = 8) -> DataFrame:
    """A deterministic vector per word from its md5 bytes, for pipelines that need a fixed embedding."""
    return words.select("word", md5_unit_vector(F.col("word"), dim).alias("vector"))


def train_word_vectors(sentences: DataFrame, tokens: str, size: int = 100, window: int = 5, min_count: int = 1,
                       seed: int = 42) -> DataFrame:
    """Skip-gram word vectors (MLlib Word2Vec) as (word, vector array<float>).

    Every array of tokens is one sentence, however long. Training is spread over one task per
    ``TOKENS_PER_TASK`` tokens; their vectors are averaged after each pass.
    """
    longest, total = sentences.agg(F.max(F.size(tokens)), F.sum(F.size(tokens))).first()
    model = Word2Vec(maxSentenceLength=max(1, longest or 1), numPartitions=1 + (total or 0) // TOKENS_PER_TASK,
                     vectorSize=size, windowSize=window, minCount=min_count, seed=seed, inputCol=tokens,
                     outputCol="__v").fit(sentences)
    return model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))
