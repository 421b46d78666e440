"""Model quality on planted signal, and save/load equality."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.operators import evaluation, models

ROUNDS = 10  # enough for planted signal; the library default is the full setting


@pytest.fixture(scope="module")
def demand(spark):
    days = spark.range(120).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("order_date"))
    stores = spark.range(20).select(F.format_string("ST%03d", "id").alias("store_id"))
    skus = spark.range(10).select(F.col("id").alias("k"), F.format_string("SKU-%02d", "id").alias("sku"))
    noise = (F.pmod(F.xxhash64("order_date", "store_id", "sku"), F.lit(201)) - 100) / 100.0
    rows = (days.crossJoin(stores).crossJoin(skus)
            .withColumn("units", (8 + 3 * (F.col("k") % 5)
                                  + F.when(F.dayofweek("order_date") == 1, 6).otherwise(0) + noise)
                        .cast("long"))
            .withColumn("day_of_week", F.dayofweek("order_date") - 1)
            .withColumn("day_of_month", F.dayofmonth("order_date"))
            .withColumn("month", F.month("order_date"))
            .drop("k"))
    return rows.cache()


def test_demand_beats_baseline_and_knows_sundays(spark, demand, tmp_path):
    codes = models.category_codes(demand).cache()
    split = evaluation.time_split(demand)
    final, metrics = models.train_demand(split, codes, rounds=ROUNDS)
    baseline = evaluation.baseline_mae(split).first().baseline_mae
    assert metrics.first().model_mae < baseline / 2
    week = spark.createDataFrame(
        [("ST001", "SKU-03", dt.date(2024, 6, 2) + dt.timedelta(days=i)) for i in range(7)],
        "store_id string, sku string, forecast_date date")
    preds = {r.forecast_date.weekday(): r.predicted_units
             for r in final.predict_for(week, "forecast_date").collect()}
    assert max(preds, key=preds.get) == 6  # Python's Sunday
    final.save(str(tmp_path / "demand"))
    again = models.DemandModel.load(spark, str(tmp_path / "demand"))
    a = final.predict_for(week, "forecast_date").orderBy("forecast_date").collect()
    b = again.predict_for(week, "forecast_date").orderBy("forecast_date").collect()
    assert [r.predicted_units for r in a] == [r.predicted_units for r in b]


def test_trees_read_sums_that_do_not_grow_with_the_rows(demand, monkeypatch):
    read, fit = [], models.GBTRegressor.fit
    monkeypatch.setattr(models.GBTRegressor, "fit", lambda self, df: read.append(df.count()) or fit(self, df))
    rows = models.attach_codes(demand, models.category_codes(demand))
    one, three = (models.fit_demand(df, None, rounds=2) for df in (rows, rows.union(rows).union(rows)))
    assert read[0] == read[1] <= 24_000
    units = [model.predict(rows).agg(F.avg("prediction")).first()[0] for model in (one, three)]
    assert units[0] == pytest.approx(units[1], rel=0.01)


def test_trees_read_few_rows_in_few_tasks(demand, churn, monkeypatch):
    tasks = []
    for trees in (models.GBTRegressor, models.GBTClassifier):
        monkeypatch.setattr(trees, "fit", lambda self, df, fit=trees.fit: tasks.append(df.rdd.getNumPartitions()) or fit(self, df))
    rows = models.attach_codes(demand, models.category_codes(demand)).repartition(40)
    models.fit_demand(rows, None, rounds=1)
    models.fit_churn(churn.repartition(40), rounds=1)
    assert tasks == [1, 1]


def test_category_codes_are_dense_and_sorted(demand):
    codes = models.category_codes(demand).collect()
    stores = sorted((r.value, r.code) for r in codes if r.kind == "store")
    assert [c for _, c in stores] == list(range(20))


@pytest.fixture(scope="module")
def churn(spark):
    recency = F.pmod(F.xxhash64("id"), F.lit(60)).cast("int")
    flip = F.pmod(F.xxhash64("id", F.lit(9)), F.lit(100)) < 2
    label = (recency > 45).cast("int")
    return (spark.range(1000)
            .select(F.format_string("ST%04d", "id").alias("store_id"),
                    recency.alias("days_since_last_order"),
                    (F.pmod("id", 7) + 1).alias("order_count"),
                    (F.pmod("id", 13) * 10.0 + 1).alias("lifetime_spend"),
                    F.when(flip, 1 - label).otherwise(label).alias("churned"))
            .withColumn("avg_basket_size", F.col("lifetime_spend") / F.col("order_count"))
            .cache())


def test_churn_auc_on_planted_signal(churn):
    split = evaluation.stratified_split(churn, "churned", "store_id")
    final, scored = models.train_churn(split, rounds=ROUNDS)
    auc = evaluation.exact_auc(scored, "churn_probability", "churned").first().auc
    assert auc > 0.85
    probs = models.churn_probability(final, churn).agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_single_class_is_refused(churn):
    split = evaluation.stratified_split(churn.withColumn("churned", F.lit(0)), "churned", "store_id")
    with pytest.raises(ValueError, match="both churned and retained"):
        models.train_churn(split, rounds=ROUNDS)
