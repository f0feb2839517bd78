"""The corpus pipeline on the sample tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_only_shrink(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf)
        assert left.schema.names == docs.schema.names, name
        kept = left.count()
        assert 0 < kept < count, name
    final = corpus_pipeline.run(spark, sf)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = final.collect()
    assert all(texts[r.doc_id] == r.text for r in rows)
    assert 0.5 * count < len(rows)
