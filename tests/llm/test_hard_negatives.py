"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import hard_negatives as module

FIELDS = "vec_id long, embedding array<float>, label int, anchor_id string"


def _all_pairs(vectors, labels, anchors, positives=5, negatives=5):
    whole = np.floor(vectors.astype(np.float32).astype(np.float64) * 256).astype(np.int64)
    found = set()
    for a in anchors:
        products = whole @ whole[a]
        scores, order = products.tolist(), [int(i) for i in np.lexsort((np.arange(len(labels)), -products)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near[:negatives], 1)}
    return found


@pytest.mark.parametrize("block, size", [(1024, 1.0), (16, 1.0), (64, 3e5)])
def test_negatives_equal_all_pairs(spark, monkeypatch, block, size):
    monkeypatch.setattr(module, "BLOCK", block)
    chance = np.random.default_rng(3)
    vectors, labels = (chance.normal(size=(500, 6)) + 0.5) * size, chance.integers(0, 3, 500)
    vectors[100:260] = vectors[0]  # a crowd of ties
    rows = [(i, v.tolist(), int(label), "clash") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1, ""), (1010, [None] + [1.0] * 5, 1, ""), (1020, [float("nan")] * 6, 1, ""), (1030, [float("inf")] * 6, 1, ""),
           (1040, [1.0] * 6, None, ""), (None, [1.0] * 6, 1, "")]
    got = module.hard_negatives(spark.createDataFrame(rows + odd + rows[:3], FIELDS).repartition(3), F.col("vec_id") % 10 == 0)
    want = _all_pairs(vectors, labels, range(0, 500, 10))
    assert got.count() == len(want) > 200 and set(map(tuple, got.collect())) == want


def test_few_and_missing_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 1.0], 0, ""), (2, [1.0], 0, ""), (3, [0.9, 0.0], 1, ""), (4, [], 1, "")], FIELDS)
    got = module.hard_negatives(table, F.col("vec_id") == 1).collect()
    assert list(map(tuple, got)) == [(1, 2, 1, 3, 65536, 230 * 256)]
    assert module.hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert module.hard_negatives(table.limit(0), F.lit(True)).count() == 0
