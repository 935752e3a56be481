"""Approximate neighbours against all distances."""

import numpy as np
from pyspark.sql import functions as F

from blotter.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, id string"


def test_recall_and_exact_scores_with_odd_vectors(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(800, 16)).astype(np.float32)
    points[300:500] = points[300]  # one vector fills a quarter of the table
    rows = [(i, p.tolist(), None, None) for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0], []]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, points[0].tolist(), None, None)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    exact, hits = points.astype(float), 0
    for q in range(0, 800, 50):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(800), distance))[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert np.allclose([s for _, _, s in mine], distance[[i for _, i, _ in mine]], rtol=0, atol=1e-12)
        hits += len(set(best) & {i for _, i, _ in mine})
    assert len(found) == 160 and hits >= 0.9 * 160


def test_few_rows_are_all_found(spark):
    rows = [(i, [float(i + 1), (-9.0) ** i], None, None) for i in range(5)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, probes=1, tables=1)
    assert sorted(r.vec_id for r in found.collect()) == [1, 2, 3, 4]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
