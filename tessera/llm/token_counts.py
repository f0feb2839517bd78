"""Token counts per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.arrow_text import slices_by_bytes
from tessera.llm.tokenizers import encoder, read_vocabulary


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every whole text, without added special tokens.

    Only lengths leave the Arrow function. Texts are taken in slices of about equal size in bytes and cut at
    boundaries that no token crosses, so one very long text costs no more memory than many short ones. A null
    or empty text has no bytes and no tokens. An empty table gives an empty result; repeated rows are counted
    each, and other columns of ``docs`` play no part.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary.value)
        for batch in batches:
            for part in slices_by_bytes(batch, "_text"):
                ids, which, first = coder.segments(part.column("_text"))
                lengths = np.array([len(i) // 4 for i in ids], np.int64)
                total = np.concatenate([[0], np.cumsum(lengths[which])]) if len(which) else np.zeros(1, np.int64)
                n_bytes = pc.fill_null(pc.binary_length(part.column("_text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), n_bytes, pa.array(np.diff(total[first]))], names=[id_col, "n_bytes", "n_tokens"]
                )

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ])
    return docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text")).mapInArrow(run, schema)
