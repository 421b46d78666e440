"""Boosted trees against MLlib's, and the number of jobs that a fit starts."""

import uuid

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor as MllibRegressor
from pyspark.sql import functions as F

from shelfline.operators import models
from shelfline.operators.boosting import GBTRegressor, level_cuts, with_levels


@pytest.fixture(scope="module")
def rows(spark):
    noise = F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000
    return spark.range(3000).select(
        F.pmod("id", F.lit(17)).cast("double").alias("a"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(23)).cast("double").alias("b"),
        noise.alias("noise")).withColumn("units", F.col("a") * F.col("b") + F.when(F.col("a") > 9, 40).otherwise(0) + F.col("noise")).cache()


def test_trees_equal_those_of_mllib(rows):
    cuts = level_cuts(rows, ("a", "b"))
    leveled = with_levels(rows, ("a", "b"), cuts).withColumn("rows", F.lit(1))
    ours = GBTRegressor(("a", "b"), cuts, "units", 6, 0.05, 4, 42).fit(leveled.repartition(1))
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(leveled)
    theirs = MllibRegressor(labelCol="units", maxIter=6, stepSize=0.05, maxDepth=4, seed=42).fit(vectors)
    found = theirs.transform(vectors).withColumn("margin", ours.margin()).select("margin", "prediction").collect()
    assert [r.margin for r in found] == pytest.approx([r.prediction for r in found])


def test_more_rounds_start_no_more_jobs(spark, rows):
    def jobs(fit):
        group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(group, "fit")
        fit()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    churn = rows.select(*[F.col(c).alias(n) for c, n in zip(("a", "b", "noise", "units"), models.CHURN_FEATURES)],
                        (F.col("noise") > 0.5).cast("int").alias("churned"))
    demand = rows.select(F.col("a").cast("int").alias("store_code"), F.col("b").cast("int").alias("sku_code"), F.lit(1).alias("day_of_week"),
                         F.lit(2).alias("day_of_month"), F.lit(3).alias("month"), "units")
    for fit in (lambda n: models.fit_churn(churn, n), lambda n: models.fit_demand(demand, None, n)):
        fit(1)
        assert jobs(lambda: fit(1)) == jobs(lambda: fit(12))
