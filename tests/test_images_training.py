"""Image-embedding, training-log and launch-feed jobs: DuckDB checks, laws and small cases."""

import math
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import neural as nn
from tessera.operators.features import stratified_split
from tessera.operators.imaging import embed_table, prepare_image_table
from tessera.plans import images as im
from tessera.plans import launches as la
from tessera.plans import training as tr
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (im.embedding_vector_parse, im.EMBEDDING_VECTOR_PARSE_SQL),
    (im.embedding_columns, im.EMBEDDING_COLUMNS_SQL),
    (im.image_class_distribution, im.IMAGE_CLASS_DISTRIBUTION_SQL),
    (im.image_holdout_split, im.IMAGE_HOLDOUT_SPLIT_SQL),
    (im.nearest_images, im.NEAREST_IMAGES_SQL),
    (tr.training_history_summary, tr.TRAINING_HISTORY_SUMMARY_SQL),
    (tr.model_leaderboard, tr.MODEL_LEADERBOARD_SQL),
    (la.launch_image_urls, la.LAUNCH_IMAGE_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


def test_stratified_quotas_follow_largest_remainder(spark):
    # Class sizes from a published 70/30 split; the expected test sizes are its recorded ones.
    sizes = {"a": 3616, "b": 10192, "c": 6012, "d": 1345}
    rows = [(f"{c}{i}", c) for c, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id string, label string")
    got = {r.label: r.n for r in stratified_split(df, "id", "label").filter("split = 'test'").groupBy("label")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"a": 1085, "b": 3058, "c": 1804, "d": 403}


def test_stratified_split_ignores_partitioning(spark, sf):
    a = rows_of(im.image_stratified_split(spark, sf))
    base = im.usable_embeddings(spark, sf).repartition(7)
    b = rows_of(stratified_split(base, "image", "class").select("image", "class", "split"))
    assert a == b


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_similar_pairs_recall(spark, data_root, scale):
    sf = os.path.join(data_root, scale)
    got = {}
    for r in im.similar_image_pairs(spark, sf).collect():
        got.setdefault(r.image, set()).add(r.neighbour)
    vecs = {r.image: np.array(r.vector) for r in im.usable_embeddings(spark, sf).collect()}
    names = sorted(vecs)
    recall = []
    for n in names:
        d = sorted((float(np.linalg.norm(vecs[n] - vecs[m])), m) for m in names if m != n)
        truth = {m for _, m in d[:5]}
        recall.append(len(truth & got.get(n, set())) / 5)
    assert sum(recall) / len(recall) >= 0.8


def test_dense_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6, 4))
    y = np.array([0, 1, 2, 1, 0, 2])
    w = nn.init_weights(4, 3, 3, seed=2)

    def loss(weights):
        _, p = weights.forward(x)
        return -np.log(p[np.arange(6), y]).sum()

    _, p = w.forward(x)
    h, _ = w.forward(x)
    h = np.tanh(x @ w.w1 + w.b1)
    d2 = p.copy()
    d2[np.arange(6), y] -= 1
    g_w1 = x.T @ ((d2 @ w.w2.T) * (1 - h ** 2))
    eps = 1e-6
    plus = nn.DenseWeights(w.w1.copy(), w.b1, w.w2, w.b2)
    plus.w1[1, 2] += eps
    minus = nn.DenseWeights(w.w1.copy(), w.b1, w.w2, w.b2)
    minus.w1[1, 2] -= eps
    assert math.isclose((loss(plus) - loss(minus)) / (2 * eps), g_w1[1, 2], rel_tol=1e-5)


def test_dense_train_laws(spark, sf):
    history, weights = im.dense_train_history(spark, sf, epochs=5)
    rows = history.orderBy("epoch").collect()
    assert [r.epoch for r in rows] == [1, 2, 3, 4, 5]
    assert all(0 <= r.accuracy <= 1 and 0 <= r.val_accuracy <= 1 for r in rows)
    assert weights.w1.shape == (512, 16)
    # The last epoch's train loss is the loss of the returned weights.
    data = im.labelled_split(spark, sf).filter("split = 'train'").select("vector", "label").collect()
    x = np.array([r.vector for r in data])
    y = np.array([r.label for r in data])
    _, p = weights.forward(x)
    assert math.isclose(float(np.mean(-np.log(p[np.arange(len(y)), y] + 1e-8))), rows[-1].loss, rel_tol=1e-9)


def test_frozen_head_beats_majority(spark, sf):
    preds = im.frozen_embedding_head(spark, sf)
    rows = preds.collect()
    acc = sum(r["class"] == r.predicted for r in rows) / len(rows)
    train = im.image_stratified_split(spark, sf).filter("split = 'train'")
    top = train.groupBy("class").count().orderBy(F.col("count").desc()).first()["class"]
    majority = sum(r["class"] == top for r in rows) / len(rows)
    assert acc > majority
    assert all(0 < r.probability <= 1 for r in rows)


def test_training_vectors_are_not_shuffled_for_their_labels(spark, tiny, monkeypatch, capsys):
    class Planned(Exception):
        pass

    def planned(train, *args, **more):
        train.explain()
        raise Planned

    monkeypatch.setattr(nn, "mlp_classifier", planned)
    with pytest.raises(Planned):
        im.frozen_embedding_head(spark, tiny)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_launch_job_reads_json_feed(spark, tmp_path):
    # A made-up feed page for the test.
    page = ('{"count": 2, "next": "n", "previous": null, "results": ['
            '{"id": "1", "image": "https://x.example/a/rocket.png"}, {"id": "2", "image": ""},'
            '{"id": "3", "image": null}, {"id": "4", "image": "https://y.example/b/rocket.png"}]}')
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "page1.json").write_text(page)
    out = tmp_path / "out"
    subprocess.run([sys.executable, "-m", "tessera.jobs.launch_images", str(tmp_path / "feed"), str(out)], check=True,
                   env={**os.environ})
    got = rows_of(spark.read.parquet(str(out)))
    assert got == [("https://x.example/a/rocket.png", "rocket.png", 1), ("https://y.example/b/rocket.png", "rocket.png", 1)]


def test_stratified_split_matches_duckdb(spark, sf):
    assert_matches_sql(im.image_stratified_split(spark, sf), im.IMAGE_STRATIFIED_SPLIT_SQL, sf)


def test_dense_steps_match_one_array(spark, monkeypatch):
    # Parts of 7 rows: their summed gradients must give the steps that the whole matrix gives.
    monkeypatch.setattr(nn, "ROWS_PER_TASK", 7)
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(60, 4)), rng.integers(0, 3, 60)
    rows = [(x[i].tolist(), int(y[i]), "train" if i < 45 else "test") for i in range(60)]
    history, got = nn.dense_train(spark, spark.createDataFrame(rows, "v array<double>, y int, split string"), "v", "y", "split", 3, hidden=5,
                                  epochs=4, eta=0.3, l2=0.01, seed=8)
    w, tx, ty = nn.init_weights(4, 5, 3, 8), x[:45], y[:45]
    for _ in range(4):
        h, p = w.forward(tx)
        p[np.arange(45), ty] -= 1
        back = (p @ w.w2.T) * (1 - h**2)
        w = nn.DenseWeights(w.w1 - 0.3 * (tx.T @ back / 45 + 0.02 * w.w1), w.b1 - 0.3 * back.mean(axis=0),
                            w.w2 - 0.3 * (h.T @ p / 45 + 0.02 * w.w2), w.b2 - 0.3 * p.mean(axis=0))
    assert np.allclose(got.flat(), w.flat())
    _, p = w.forward(x[45:])
    last = history.orderBy(F.desc("epoch")).first()
    assert last.epoch == 4 and math.isclose(last.val_loss, -np.log(p[np.arange(15), y[45:]] + 1e-8).mean())


def test_averaged_training_learns_and_stops(spark, monkeypatch):
    monkeypatch.setattr(nn, "ROWS_PER_TASK", 100)
    rng = np.random.default_rng(5)
    y = rng.integers(0, 3, 600)
    x = rng.normal(size=(600, 6)) * 0.3 + np.eye(6)[y]
    rows = [(x[i].tolist(), int(y[i]), "test" if i % 5 == 0 else "train") for i in range(600)]
    df = spark.createDataFrame(rows, "v array<double>, y int, split string").coalesce(1)
    fit = lambda df, **more: nn.averaged_sgd_train(df, "v", "y", "split", 3, (16, 8), 0.1, 0.2, 32, seed=1, **more)
    history = fit(df)
    assert [h[0] for h in history] == list(range(1, len(history) + 1)) and history[-1][2] > 0.9
    assert history == fit(df)
    losses = [h[1] for h in fit(df, patience=1, epochs=40)]
    assert len(losses) == 40 or losses[-1] >= min(losses[:-1])
    assert fit(df.limit(0)) == []


def test_random_search_laws(spark, tiny):
    rows = im.random_search(spark, tiny, trials=3, epochs=3).orderBy("trial").collect()
    assert [r.trial for r in rows] == [1, 2, 3] and all(0 <= r.val_accuracy <= 1 for r in rows)
    assert all(getattr(r, name) in values for r in rows for name, values in im.SEARCH_SPACE.items())
    best = max(r.val_accuracy for r in rows)
    assert [r.trial for r in rows if r.chosen] == [next(r.trial for r in rows if r.val_accuracy == best)]


def test_model_runs_where_files_are_read(spark, tmp_path):
    # Made-up files: the model counts bytes, and refuses one content.
    for name, content in {"a.png": b"12", "b.png": b"bad", "c.png": b"12345", "d.png": b""}.items():
        (tmp_path / name).write_bytes(content)
    root = f"file:{tmp_path}"
    listed = spark.createDataFrame([(f"{root}/{n}.png", c) for n, c in ("ax", "bx", "cy", "ez", "ay")], "path string, class string")

    def model():
        def sizes(contents):
            if b"bad" in contents:
                raise ValueError("unreadable")
            return [[len(c)] for c in contents]
        return sizes

    found = embed_table(listed, spark.read.format("binaryFile").load(root), model, batch_size=3)
    assert rows_of(found) == sorted([
        ("x", "a.png", (2.0,), None), ("y", "a.png", (2.0,), None), ("x", "b.png", None, "ValueError: unreadable"),
        ("y", "c.png", (5.0,), None), ("z", "e.png", None, "missing"),
    ], key=repr)


def test_prepared_pixels_by_hand(spark):
    # A made-up 2 x 4 image of one channel: 0..7. The middle 2 x 2 stays.
    rows = spark.createDataFrame([("i", 2, 4, 1, [float(v) for v in range(8)])], "image string, height int, width int, channels int, data array<double>")
    got = prepare_image_table(rows, resize=None, crop=2, scale=0.5, mean=[1.0], std=[2.0]).first()
    assert (got.channels, got.height, got.width) == (1, 2, 2) and got.inputs == [(v * 0.5 - 1) / 2 for v in (1, 2, 5, 6)]
    # At half the size every pixel is the mean of four.
    got = prepare_image_table(rows, resize=1, crop=None, scale=None, mean=None, std=None).first()
    assert (got.height, got.width) == (1, 2) and got.inputs == [2.5, 4.5]


def test_random_search_prepares_rows_once(spark, tiny, monkeypatch):
    made, prepare = [], nn.training_rows
    monkeypatch.setattr(nn, "training_rows", lambda *args: made.append(prepare(*args)) or made[-1])
    im.random_search(spark, tiny, trials=2, epochs=1)
    assert len(made) == 1 and made[0].schema["x"].dataType.typeName() == "binary"
