"""Reloaded copies predict the same, and a changed file of a copy shows."""

from pyspark.sql import functions as F

from shelfline.plans import models


def test_a_changed_copy_is_noticed(spark, sf0001, monkeypatch):
    monkeypatch.setattr(models.models, "DEMAND_ROUNDS", 2)
    models.train_and_save_churn(spark, sf0001, 2)
    demand, churn = models.demand_model(spark, sf0001), models.churn_model(spark, sf0001)
    paths = models.save_copies(spark, sf0001, demand, churn)
    same = models.compare_copies(spark, sf0001, demand, churn, *paths)
    assert {r.kind for r in same.select("kind").distinct().collect()} == {"demand", "churn"}
    assert same.where("NOT before <=> after").isEmpty()

    changed = spark.read.parquet(f"{paths[0]}/sku_encoding").withColumn("encoding", F.col("encoding") * 3).collect()
    spark.createDataFrame(changed, "code int, encoding double").write.mode("overwrite").parquet(f"{paths[0]}/sku_encoding")
    spark.catalog.refreshByPath(f"{paths[0]}/sku_encoding")
    assert not models.compare_copies(spark, sf0001, demand, churn, *paths).where("NOT before <=> after").isEmpty()
