"""Risk bands, counts, ranking, exact AUC and the two splits."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F
from shelfline.operators import evaluation


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_matches_pairwise_count(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.choice([0.1, 0.2, 0.2, 0.5, 0.9, rng.random()]), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "p double, y int")
    row = evaluation.exact_auc(df, "p", "y").first()
    assert row.auc == pytest.approx(_brute_auc(pairs), abs=1e-12)
    assert row.positives + row.negatives == 300


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "p double, y int")
    row = evaluation.exact_auc(df, "p", "y").first()
    assert row.auc is None and row.positives == 2 and row.negatives == 0


def test_stratified_split_quota_and_determinism(spark):
    rows = [(f"S{i}", 1 if i % 5 == 0 else 0) for i in range(1002)]
    df = spark.createDataFrame(rows, "store_id string, churned int")
    a = evaluation.stratified_split(df, "churned", "store_id")
    counts = {(r.churned, r.in_test): r["count"] for r in a.groupBy("churned", "in_test").count().collect()}
    n1, n0 = 201, 801
    assert counts[(1, True)] == int(n1 * 0.25 + 0.5) and counts[(0, True)] == int(n0 * 0.25 + 0.5)
    b = evaluation.stratified_split(df.repartition(7).orderBy(F.rand(3)), "churned", "store_id")
    assert a.exceptAll(b).count() == 0
    c = evaluation.stratified_split(df, "churned", "store_id", hot_key_rows=1)
    assert a.exceptAll(c).count() == 0


def test_halves_round_up(spark):
    df = spark.createDataFrame([(f"S{i}", 0) for i in range(2)], "store_id string, churned int")
    assert evaluation.stratified_split(df, "churned", "store_id").where("in_test").count() == 1


def test_time_split_and_baseline(spark):
    d0 = dt.date(2024, 1, 1)
    rows = [(d0 + dt.timedelta(days=i), "S", "K", i) for i in range(40)]
    df = spark.createDataFrame(rows, "order_date date, store_id string, sku string, units bigint")
    split = evaluation.time_split(df, 30)
    assert split.where("split = 'test'").count() == 30
    row = evaluation.baseline_mae(split).first()
    assert row.train_rows == 10 and row.baseline == pytest.approx(4.5)
    assert row.baseline_mae == pytest.approx(sum(abs(i - 4.5) for i in range(10, 40)) / 30)
