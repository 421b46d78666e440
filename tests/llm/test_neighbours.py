"""Nearest neighbours over the graph against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from shelfline.llm import neighbour_graph


def _found_part(spark, vectors, every):
    """The part of the true five nearest that is found for each ``every``-th vector."""
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    got = neighbour_graph.nearest_neighbours(table, F.col("vec_id") % every == 0).toPandas()
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    near = exact[::every] @ exact.T
    near[np.arange(len(near)), np.arange(0, len(exact), every)] = -9
    assert np.allclose(got["score"], near[got["query_id"] // every, got["vec_id"]], rtol=0, atol=1e-12)
    true = {(i * every, j) for i, row in enumerate(np.argsort(-near, axis=1)[:, :5]) for j in row}
    assert len(got) == len(true)
    return len(true & set(zip(got["query_id"], got["vec_id"]))) / len(true)


def test_walks_widen_until_they_find_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "BEAM", 8)
    vectors = np.random.default_rng(1).normal(size=(4000, 48)).astype(np.float32)
    assert _found_part(spark, vectors, 40) >= 0.94


def test_near_copies_keep_their_order(spark):
    chance = np.random.default_rng(2)
    crowd = chance.normal(size=64) + chance.normal(size=(3000, 64)) * 0.004
    assert _found_part(spark, crowd.astype(np.float32), 60) >= 0.94


def test_small_and_odd_tables(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.0]), (4, [0.0, 1.0]), (5, [0.0, 0.0]), (6, None), (7, [float("nan"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbour_graph.nearest_neighbours(table, F.col("vec_id") == 2).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 1, 1.0), (2, 3, 1.0), (3, 4, 0.0)]
    assert neighbour_graph.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
