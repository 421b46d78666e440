"""Source mixing and k-d tree sharding on small hand-made tables."""

from pyspark.sql import functions as F

from shelfline.llm.kd_shards import kd_shards
from shelfline.llm.mixing import mix_sources, rotating_weight, source_targets


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long, odds double")


def test_full_sources_pass_their_share_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes, "source", "size", F.lit(1)).collect()}
    # a stops at 30; the other 970 words are shared equally.
    assert got == {"a": 30.0, "b": 485.0, "c": 485.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "a" if i % 3 else None, 1 + i % 7, 1.0) for i in range(3000)]
    docs = _documents(spark, rows)
    first, again = (sorted(map(tuple, mix_sources(docs.repartition(n), rotating_weight()).collect()), key=str) for n in (1, 5))
    assert first == again and len(first) == 3000
    for source in ("a", None):
        mine = [r for r in first if r[1] == source]
        assert abs(sum(r[2] * r[5] for r in mine) - mine[0][4]) <= 7
        assert {r[5] for r in mine} <= {0, 1, 2, 3} and len({r[5] for r in mine}) <= 2


def test_mix_of_odd_rows(spark):
    docs = _documents(spark, [(1, "a", 0, 1.0), (1, "a", 0, 1.0), (None, "a", None, None), (2, "b", 5, 1.0)])
    assert sorted(r.copies for r in mix_sources(docs, F.lit(1)).collect()) == [0, 0, 0, 1]
    assert mix_sources(docs.limit(0), F.lit(1)).count() == 0


def test_shards_are_even_although_all_rows_agree(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(10).alias("size"), F.lit("x").alias("shard_note"))
    got = kd_shards(docs, {"size": F.col("size"), "nothing": F.lit(None)}, shards=6).groupBy("shard").agg(
        F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(got) == 6
    assert all(abs(r.n - 1000) <= 10 and r.last == r.n - 1 and r.slots == r.n for r in got)


def test_shards_split_the_widest_dimension_and_reach_their_bytes(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(100).alias("size"), F.col("id").alias("x"))
    got = kd_shards(docs, {"x": F.col("x")}, target_bytes=50_000).groupBy("shard").agg(F.min("x"), F.max("x")).orderBy("shard")
    (_, low, middle), (_, above, high) = map(tuple, got.collect())
    assert (low, high) == (0, 999) and middle < above and abs(middle - 499) <= 1
    assert kd_shards(docs.limit(0), {"x": F.col("x")}, shards=4).count() == 0
