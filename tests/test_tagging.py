"""Tagged-sentence jobs against DuckDB, and span, padding and indexing cases built by hand."""

import pytest
from pyspark.sql import Row

from tessera.operators import sequences as sq
from tessera.plans import tagging as tg
from tests.conftest import assert_matches_sql

CASES = [
    (tg.tagged_sentences, tg.TAGGED_SENTENCES_SQL),
    (tg.tag_distribution, tg.TAG_DISTRIBUTION_SQL),
    (tg.tagged_corpus_stats, tg.TAGGED_CORPUS_STATS_SQL),
    (tg.token_index, tg.TOKEN_INDEX_SQL),
    (tg.tag_index, tg.TAG_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


def _lines(spark, rows):
    return spark.createDataFrame([Row(file_name=f, line_no=i, line=t) for f, i, t in rows])


def test_sentence_reading(spark):
    rows = [
        ("train_a", 1, "-DOCSTART- -X- -X- O"), ("train_a", 2, ""), ("train_a", 3, "Paris NNP B-NP B-LOC"),
        ("train_a", 4, "is VBZ I-VP"), ("train_a", 5, "nice JJ B-ADJP O "), ("train_a", 6, "  "),
        ("train_a", 7, ""), ("train_a", 8, "Éric NNP B-NP B-PER"),
        ("test_b", 1, "x NN B-NP O O"), ("test_b", 2, "y NN B-NP O"),
    ]
    got = {(r.file_name, r.sentence_no): r for r in sq.sentences_of(sq.token_lines(_lines(spark, rows))).collect()}
    assert got[("train_a", 0)].tokens == ["paris", "nice"] and got[("train_a", 0)].tags == ["B-LOC", "O"]
    assert got[("train_a", 1)].tokens == ["éric"]
    assert got[("test_b", 0)].predicted is None and got[("test_b", 0)].split == "test"


def test_running_count_blocks_agree(spark):
    df = spark.createDataFrame([Row(g="a", o=i, f=(i % 3 == 0)) for i in range(50)])
    small = {r.o: r.n for r in sq.running_count(df, ["g"], "o", df.f, "n", block=4).collect()}
    big = {r.o: r.n for r in sq.running_count(df, ["g"], "o", df.f, "n").collect()}
    assert small == big and big[49] == 17


def test_pad_or_cut(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([Row(a=[1, 2, 3, 4, 5]), Row(a=[7]), Row(a=[])])
    got = [r.x for r in df.select(sq.pad_or_cut(F.col("a"), F.lit(3)).alias("x")).collect()]
    assert got == [[3, 4, 5], [7, 0, 0], [0, 0, 0]]


def test_spans_and_report(spark):
    tags = [("B-PER", "B-PER"), ("I-PER", "I-PER"), ("I-LOC", "B-LOC"), ("B-PER", "O"), ("B-PER", "B-PER"), ("O", "I-ORG")]
    rows = [Row(file_name="f", sentence_no=0, position=i, true_tag=t, predicted_tag=p) for i, (t, p) in enumerate(tags)]
    rep = {r.entity_type: r for r in tg.entity_spans_report(spark.createDataFrame(rows)).collect()}
    # truth: PER[0,1], LOC[2,2] (stray I-), PER[3,3], PER[4,4]; predicted: PER[0,1], LOC[2,2], PER[4,4], ORG[5,5]
    assert rep["PER"].support == 3 and rep["PER"].precision == 1.0 and rep["PER"].recall == pytest.approx(2 / 3)
    assert rep["LOC"].f1 == 1.0 and rep["ORG"].support == 0 and rep["ORG"].precision == 0.0
    assert rep["micro avg"].precision == pytest.approx(3 / 4) and rep["micro avg"].recall == pytest.approx(3 / 4)


def test_encode_pad_lengths(spark, sf):
    enc = tg.encode_pad_sentences(spark, sf)
    stats = tg.tagged_corpus_stats(spark, sf).first()
    lengths = {(len(r.token_ids), len(r.tag_ids)) for r in enc.collect()}
    assert lengths == {(stats.max_len_95, stats.max_len_95)}


def test_next_in_sequence_matches_plain_lead(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [Row(e=e, t=(i * 37) % 500, k=i, v=f"v{i}") for e in ("a", "b") for i in range(60)]
    df = spark.createDataFrame(rows)
    got = {r.k: (r.next_k, r.next_v) for r in sq.next_in_sequence(df, "e", "t", "k", ["v"], block_seconds=50).collect()}
    w = Window.partitionBy("e").orderBy("t", "k")
    want = {r.k: (r.nk, r.nv) for r in df.select("k", F.lead("k").over(w).alias("nk"), F.lead("v").over(w).alias("nv")).collect()}
    assert got == want


def test_reading_files_matches_line_table(spark, tmp_path):
    # Made-up sentence files for the test; the second has no final line end.
    (tmp_path / "train_x.txt").write_text("-DOCSTART- -X- -X- O\n\nAnna NNP B-NP B-PER\nruns VBZ B-VP O\n\nok JJ B-ADJP O\n")
    (tmp_path / "test_y.txt").write_text("Bob NNP B-NP B-PER B-PER\nsat VBD B-VP O O")
    got = {(r.file_name, r.sentence_no): (r.tokens, r.tags, r.predicted)
           for r in tg.tagged_sentences_from_files(spark, str(tmp_path)).collect()}
    assert got == {
        ("train_x.txt", 0): (["anna", "runs"], ["B-PER", "O"], None),
        ("train_x.txt", 1): (["ok"], ["O"], None),
        ("test_y.txt", 0): (["bob", "sat"], ["B-PER", "O"], ["B-PER", "O"]),
    }


def test_encode_pad_matches_duckdb(spark, sf):
    assert_matches_sql(tg.encode_pad_sentences(spark, sf), tg.ENCODE_PAD_SENTENCES_SQL, sf)
