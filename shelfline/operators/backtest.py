"""The churn model at several past dates, each time knowing only the past."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.evaluation import exact_auc
from shelfline.operators.kpis import latest_order_date
from shelfline.operators.models import CHURN_ROUNDS, churn_probability, fit_churn

WINDOW_DAYS = 45
TEST_DATES = 4
RESULT = "asof date, train_stores long, test_stores long, churned_stores long, auc double"


def past_snapshots(silver: DataFrame, window_days: int = WINDOW_DAYS, dates: int = TEST_DATES + 1) -> DataFrame:
    """Store features at ``window_days`` times 1, 2, ... ``dates`` before the latest order date.

    ``step`` numbers the dates backward. ``churned`` is 1 if the store has no line in the
    window after the date, which is all that a label looks at. Lines are added up
    once per store and window between two dates; each date then sums the windows before it.
    """
    age = F.datediff(F.col("__latest"), "order_date")
    windows = (silver.withColumn("__latest", latest_order_date(silver))
               .groupBy("store_id", "__latest", F.least(F.floor(age / window_days), F.lit(dates)).cast("int").alias("window"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.max("order_date").alias("last")))
    # A window lies before the dates up to its own number; the one right after a date decides its label.
    reached = windows.withColumn("step", F.explode(F.sequence(F.lit(1), F.least(F.col("window") + 1, F.lit(dates)))))
    before = F.col("window") >= F.col("step")
    stores = (reached.groupBy("store_id", "step", F.expr(f"date_sub(__latest, step * {window_days})").alias("asof"))
              .agg(F.coalesce(F.sum(F.when(before, F.col("orders"))), F.lit(0)).alias("order_count"),
                   F.sum(F.when(before, F.col("revenue"))).alias("lifetime_spend"),
                   F.max(F.when(before, F.col("last"))).alias("last"), F.min(before.cast("int")).alias("churned"))
              .where("order_count > 0"))
    return stores.select("step", "store_id", "asof", "order_count", "lifetime_spend",
                         (F.col("lifetime_spend") / F.col("order_count")).alias("avg_basket_size"),
                         F.datediff("asof", "last").alias("days_since_last_order"), "churned")


def churn_backtest(silver: DataFrame, window_days: int = WINDOW_DAYS, dates: int = TEST_DATES, rounds: int = CHURN_ROUNDS) -> DataFrame:
    """One row per test date: how well a model fitted one window earlier ranks the stores that then stopped ordering.

    ``auc`` is null unless both the training and the test stores hold both classes. Without lines there are no rows.
    """
    spark = silver.sparkSession
    snapshots = past_snapshots(silver, window_days, dates + 1).checkpoint()
    latest = silver.agg(F.max("order_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], RESULT)
    sizes = {r.step: (r.stores, r.churned) for r in snapshots.groupBy("step").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("churned").alias("churned")).collect()}

    def test(step: int) -> tuple:
        (known, gone), (stores, churned) = sizes.get(step + 1, (0, 0)), sizes.get(step, (0, 0))
        auc = None
        if 0 < gone < known and 0 < churned < stores:
            model = fit_churn(snapshots.where(F.col("step") == step + 1), rounds)
            scored = churn_probability(model, snapshots.where(F.col("step") == step))
            auc = exact_auc(scored, "churn_probability", "churned").first().auc
        return step, known, stores, churned, auc

    with ThreadPoolExecutor(dates) as pool:
        tested = spark.createDataFrame(list(pool.map(test, range(1, dates + 1))),
                                       "step int, train_stores long, test_stores long, churned_stores long, auc double")
    return tested.select(F.date_sub(F.lit(latest), F.col("step") * window_days).alias("asof"),
                         "train_stores", "test_stores", "churned_stores", "auc")
