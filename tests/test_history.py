"""Past snapshots, kept forecasts and score runs know nothing that landed or happened later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.operators import backtest, features
from shelfline.operators.evaluation import forecast_accuracy
from shelfline.plans import common, history

W = 45


def test_snapshots_equal_one_computed_per_date(spark, sf0001):
    clean = common.silver(spark, sf0001)
    latest = clean.agg(F.max("order_date")).first()[0]
    snapshots = backtest.past_snapshots(clean).cache()
    for step in (1, 3, 5):
        asof = latest - dt.timedelta(days=step * W)
        known = clean.where(F.col("order_date") <= F.lit(asof + dt.timedelta(days=W)))
        # Reaching exactly to the end of the label's window, the usual features give the same stores.
        edge = known.agg(F.max("order_date")).first()[0]
        want = features.store_snapshot(known, (edge - asof).days, with_label=True)
        def rounded(df):
            return {r.store_id: (r.asof, r.order_count, round(r.lifetime_spend, 4), round(r.avg_basket_size, 4), r.days_since_last_order, r.churned)
                    for r in df.collect()}
        assert rounded(snapshots.where(F.col("step") == step)) == rounded(want)


def test_later_lines_never_reach_a_model(spark, sf0001):
    clean = common.silver(spark, sf0001).select("store_id", "order_date", "revenue")
    cut = F.date_sub(F.lit(clean.agg(F.max("order_date")).first()[0]), W)
    changed = clean.withColumn("revenue", F.when(F.col("order_date") > cut, 1e6).otherwise(F.col("revenue")))
    one, two = (sorted(backtest.churn_backtest(df, dates=2, rounds=3).collect()) for df in (clean, changed))
    assert one == two and [r.train_stores > 0 for r in one] == [True, True]
    assert backtest.churn_backtest(clean.limit(0)).count() == 0


def test_accuracy_counts_only_days_with_an_order(spark):
    day = dt.date(2025, 6, 1)
    forecast = spark.createDataFrame([("S", "K", day, 4.0), ("S", "K", day + dt.timedelta(1), 9.0), ("T", "K", day, 1.0)],
                                     "store_id string, sku string, forecast_date date, predicted_units double")
    demand = spark.createDataFrame([(day, "S", "K", 6), (day, "U", "K", 5)], "order_date date, store_id string, sku string, units long")
    got = sorted(map(tuple, forecast_accuracy(forecast, demand).collect()))
    assert got == [("S", "K", 1, 6, 4.0, 2.0), ("T", "K", 0, 0, 0.0, None)]


def test_saved_forecast_is_compared_not_a_new_one(spark, sf0001):
    first = {(r.store_id, r.sku): r for r in history.demand_forecast_accuracy(spark, sf0001, rounds=2).collect()}
    again = {(r.store_id, r.sku): r for r in history.demand_forecast_accuracy(spark, sf0001, rounds=9).collect()}
    assert first == again and any(r.days for r in first.values())
    known = history.silver_at(spark, sf0001, history.FORECAST_MADE_AT)
    days = history.forecast_made_at(spark, sf0001, history.FORECAST_MADE_AT).agg(F.min("forecast_date"), F.max("forecast_date")).first()
    latest = known.agg(F.max("order_date")).first()[0]
    assert tuple(days) == (latest + dt.timedelta(1), latest + dt.timedelta(14))


@pytest.mark.parametrize("earlier", [history.EARLIER_RUN, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)])
def test_drift_between_two_kept_runs(spark, sf0001, earlier):
    drift = history.churn_score_drift(spark, sf0001, earlier=earlier, rounds=2).collect()
    scored = {r.store_id for r in history.scores_at(spark, sf0001, earlier).collect()}
    assert {r.store_id for r in drift if r.previous_probability is not None} == scored
    assert len(drift) == history.silver_at(spark, sf0001, history.LATER_RUN).select("store_id").distinct().count()
    assert all(r.probability_change == r.churn_probability - r.previous_probability for r in drift if r.store_id in scored)
