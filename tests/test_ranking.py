"""Both physical paths of the ranking helpers give the same exact ranks."""

import pytest
from pyspark.sql import functions as F

from shelfline.operators.ranking import global_rank, rank_within_key


@pytest.fixture(scope="module")
def rows(spark):
    # Few distinct values, so ties and a dominant key are both present.
    return (spark.range(5000)
            .select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.format_string("k%d", F.col("id") % 50)).alias("key"),
                    (F.col("id") % 97).alias("a"), (F.col("id") * 7 % 13).alias("b"), "id")
            .repartition(6))


def test_global_rank_range_path_equals_window(rows):
    window = global_rank(rows, ["a", "b", "id"], "r")
    ranged = global_rank(rows, ["a", "b", "id"], "r", partitions=5, small_rows=0)
    assert window.exceptAll(ranged).count() == 0
    got = sorted(r.r for r in ranged.collect())
    assert got == list(range(1, 5001))


def test_global_rank_descending_order(rows):
    ranged = global_rank(rows, [F.desc("id")], "r", partitions=4, small_rows=0)
    assert {r.id: r.r for r in ranged.collect()}[4999] == 1


def test_rank_within_key_hot_path_equals_window(rows):
    window = rank_within_key(rows, "key", ["a", "b", "id"], "r", hot_key_rows=0)
    routed = rank_within_key(rows, "key", ["a", "b", "id"], "r", hot_key_rows=100)
    assert window.exceptAll(routed).count() == 0
    per_key = routed.groupBy("key").agg(F.count("*").alias("n"), F.max("r").alias("m"),
                                        F.count_distinct("r").alias("d"))
    assert per_key.where("n != m OR n != d").count() == 0
