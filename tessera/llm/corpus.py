"""The corpus jobs: each applies one operator to its whole table, as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.collocations import collocations
from tessera.llm.decontamination import contamination
from tessera.llm.exact_dedup import exact_groups
from tessera.llm.near_passages import near_passages
from tessera.llm.page_text import page_texts
from tessera.llm.pieces import decode_pieces, encode_pieces
from tessera.llm.quality import quality_verdicts
from tessera.llm.repeated_spans import cut_repeats
from tessera.llm.simhash import simhash_groups
from tessera.llm.token_counts import token_counts
from tessera.llm.token_files import token_digests, write_token_files
from tessera.llm.toxicity import fit_toxicity, held_out, toxicity_scores
from tessera.session import new_path, table

CONTEXT_TOKENS = 2048
TOXIC_FROM = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    counts = token_counts(table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as coded token ids in document order, then read the files back: place, length and checksum."""
    path = new_path(spark, "token-files")
    write_token_files(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), 2, path)
    return token_digests(spark, path)


def document_exact_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, with the one that stays."""
    return exact_groups(table(spark, base, "documents"))


def document_simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_groups(table(spark, base, "documents"), shingle=3, max_bits=2)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that aren't held out."""
    docs, labels = table(spark, base, "documents"), table(spark, base, "labels")
    scores = toxicity_scores(docs, fit_toxicity(docs, labels.where(~held_out("doc_id"))))
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in passages shared with the benchmark, and a digest of the items they come from."""
    found = contamination(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def encoded_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``piece_ids`` and ``text``, which is decoded from the ids."""
    back = decode_pieces(encode_pieces(docs, model_file), model_file)
    return back.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "text")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    return encoded_documents(table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of every web page as plain text, with its length in characters."""
    texts = page_texts(table(spark, base, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Whether and how much every document is covered by strings of 400 bytes that occur elsewhere, and a digest of the rest."""
    cut = cut_repeats(table(spark, base, "documents"), span=400, keep_first=False)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("removed") > 0).alias("repeated"),
    )


def document_near_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words or more that nearly repeat in another document, with where they do."""
    return near_passages(table(spark, base, "documents"), min_words=50, similarity=0.8)


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words of each language."""
    return collocations(table(spark, base, "documents"), longest=5, least=100, top=2000)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept as ordinary for its language and source."""
    return quality_verdicts(table(spark, base, "documents"))
