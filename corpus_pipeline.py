"""From raw documents to token ids: toxicity, exact copies, near copies, benchmark passages, piece ids.

Each stage works on the whole table that the one before it kept. Stages hand over written tables, so a lost
executor costs the current stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.corpus import encoded_documents, tokenizer_file
from tessera.llm.decontamination import drop_contaminated
from tessera.llm.exact_dedup import drop_exact_copies
from tessera.llm.simhash import drop_near_copies
from tessera.llm.toxicity import drop_toxic, fit_toxicity, held_out
from tessera.session import materialize, table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity grammar rejects; it is fitted on the labelled ones that aren't held out."""
    labels = table(spark, sf_dir, "labels").where(~held_out("doc_id"))
    return drop_toxic(docs, fit_toxicity(docs, labels))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints over three-word shingles are linked by two bits or fewer."""
    return drop_near_copies(docs, shingle=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document left, with the text that they decode to."""
    return encoded_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("piece ids", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
