"""Retail chain: deterministic steps against DuckDB, clustering laws on the real tables."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.clustering import silhouette
from tessera.plans import retail as rt
from tests.conftest import assert_matches_sql, duck_rows

CASES = [
    (rt.retail_prepared_lines, rt.RETAIL_PREPARED_LINES_SQL),
    (rt.retail_time_split, rt.RETAIL_TIME_SPLIT_SQL),
    (rt.retail_feature_vectors, rt.RETAIL_FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


def test_clusters_follow_laws(spark, sf):
    seg = rt.retail_segmentation(spark, sf)
    centres = [list(c) for c in seg.model.clusterCenters()]
    assert len(centres) == 20
    rows = seg.assigned.select("features", "cluster", "distance").collect()
    n_test = rt.retail_time_split(spark, sf).filter("split = 'test'").count()
    assert len(rows) == n_test
    for r in rows[:300]:
        d = [math.dist(r.features, c) for c in centres]
        assert r.cluster == d.index(min(d))
        assert abs(r.distance - min(d)) < 1e-6


def test_silhouette_matches_brute_force(spark, sf):
    seg = rt.retail_segmentation(spark, sf)
    got = silhouette(seg.assigned)
    pts = [(list(r.features), r.cluster) for r in seg.assigned.select("features", "cluster").collect()]
    by = {}
    for i, (_, c) in enumerate(pts):
        by.setdefault(c, []).append(i)

    def sq(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    total = 0.0
    sample = range(0, len(pts), max(1, len(pts) // 150))
    for i in sample:
        x, c = pts[i]
        if len(by[c]) == 1:
            continue
        a = sum(sq(x, pts[j][0]) for j in by[c] if j != i) / (len(by[c]) - 1)
        b = min(sum(sq(x, pts[j][0]) for j in m) / len(m) for d, m in by.items() if d != c)
        total += 0 if a == b else (b - a) / max(a, b)
    # The brute force covers a sample of rows, so it estimates the mean; both lie in [-1, 1].
    assert -1 <= got <= 1 and abs(got - total / len(sample)) < 0.2


def test_profile_laws(spark, sf):
    prof = rt.retail_cluster_profile(spark, sf).collect()
    n_test = rt.retail_time_split(spark, sf).filter("split = 'test'").count()
    assert sum(r.lines for r in prof) == n_test and len(prof) <= 20
    assert len({r.silhouette for r in prof}) == 1


def test_unseen_weekday_gets_zeros(spark, sf):
    vec = rt.retail_feature_vectors(spark, sf)
    train_days = {r.day_of_week for r in vec.filter("split = 'train'").select("day_of_week").distinct().collect()}
    lengths = {r.n for r in vec.select(F.size("features").alias("n")).distinct().collect()}
    assert lengths == {len(train_days) + 2}
    unseen = vec.filter(~F.col("day_of_week").isin(list(train_days))).collect()
    assert all(sum(r.features[2:]) == 0 for r in unseen)
    assert duck_rows("SELECT 1", sf) == [(1,)]


def test_silhouette_assigns_rows_once(spark):
    """Repeated rows count each, and the only row of a cluster scores 0."""
    assigned = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            assigned.add(batch.num_rows)
            yield batch

    points = [(0.0, 0), (0.0, 0), (2.0, 0), (10.0, 1), (12.0, 1), (30.0, 2)]
    rows = spark.createDataFrame([([x], c) for x, c in points], "features array<double>, cluster int")
    scores = []
    for i, (x, c) in enumerate(points):
        means = {}
        for d in range(3):
            gaps = [(x - y) ** 2 for j, (y, e) in enumerate(points) if e == d and j != i]
            means[d] = sum(gaps) / len(gaps) if gaps else None
        a, b = means.pop(c), min(m for m in means.values() if m is not None)
        scores.append(0 if a is None else (b - a) / max(a, b))
    assert silhouette(rows.mapInArrow(counted, rows.schema)) == pytest.approx(sum(scores) / len(scores))
    assert assigned.value == len(points)
