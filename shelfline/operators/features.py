"""Gold feature tables: demand per day/store/SKU and point-in-time snapshots.

Snapshots are computed against a cutoff held in the plan as a scalar
subquery (latest clean order date minus an offset), so no date literal is
spliced in and an empty Silver gives empty tables. Per-store features and the
churn label come from one aggregation with conditional aggregates, so the
label needs no self-join; partial aggregation keeps hot stores cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.calendar import calendar_fields
from shelfline.operators.kpis import latest_order_date

SNAPSHOT_COLUMNS = ("store_id", "asof", "order_count", "lifetime_spend",
                    "avg_basket_size", "days_since_last_order")


def demand_features(silver: DataFrame) -> DataFrame:
    """Units per (order_date, store_id, sku) with calendar fields; no zero fill."""
    return (silver.groupBy("order_date", "store_id", "sku")
            .agg(F.sum(F.col("quantity").cast("long")).alias("units"))
            .withColumns(calendar_fields("order_date")))


def _cutoff(silver: DataFrame, offset_days: int):
    return F.date_sub(latest_order_date(silver), offset_days)


def store_snapshot(silver: DataFrame, offset_days: int = 0,
                   with_label: bool = False) -> DataFrame:
    """Per-store features as of (latest date - ``offset_days``).

    Only lines dated on or before ``asof`` feed the features; stores first
    seen later are absent. With ``with_label``, ``churned`` is 1 when the
    store has no clean line after ``asof``.
    """
    # The cutoff is projected first: a scalar subquery may not sit inside an
    # aggregate's arguments.
    upto = F.col("order_date") <= F.col("__asof")
    agg = (silver.withColumn("__asof", _cutoff(silver, offset_days))
           .groupBy("store_id")
           .agg(F.count(F.when(upto, F.lit(1))).alias("order_count"),
                F.sum(F.when(upto, F.col("revenue"))).alias("lifetime_spend"),
                F.max(F.when(upto, F.col("order_date"))).alias("__last_upto"),
                F.max("order_date").alias("__last_any"),
                F.max("__asof").alias("asof"))
           .where(F.col("order_count") > 0))
    cols = [
        F.col("store_id"), F.col("asof"), F.col("order_count"),
        F.col("lifetime_spend"),
        (F.col("lifetime_spend") / F.col("order_count")).alias("avg_basket_size"),
        F.datediff("asof", "__last_upto").alias("days_since_last_order"),
    ]
    if with_label:
        cols.append((F.col("__last_any") <= F.col("asof")).cast("int").alias("churned"))
    return agg.select(*cols)


def churn_features(silver: DataFrame, window_days: int = 45) -> DataFrame:
    """Training set: snapshot ``window_days`` before L, labelled by later activity."""
    return store_snapshot(silver, window_days, with_label=True)


def churn_scoring_set(silver: DataFrame) -> DataFrame:
    """Scoring set: snapshot as of L itself, no label."""
    return store_snapshot(silver, 0)


def churn_rate(features: DataFrame) -> DataFrame:
    return features.agg(F.avg(F.col("churned").cast("double")).alias("churn_rate"),
                        F.count(F.lit(1)).alias("stores"))
