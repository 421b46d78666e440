"""Gold feature questions: demand table, churn sets, store snapshots and units to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import features, purchasing
from shelfline.plans.common import silver
from shelfline.plans.medallion import CHURN_FEATURES, CHURN_SCORING, DEMAND, mark_source
from shelfline.sources.tables import write_table

PURCHASE_FORECAST = "gold_purchase_forecast"


def _publish(spark: SparkSession, folder: str, df: DataFrame, name: str) -> DataFrame:
    written = write_table(df, name)
    mark_source(spark, folder, (name,))
    return written


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return gold_demand_features."""
    return _publish(spark, folder, features.demand_features(silver(spark, folder)), DEMAND)


def purchase_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return gold_purchase_forecast: units per SKU for the next 14 days, and a test on the last 14."""
    return _publish(spark, folder, purchasing.purchase_forecast(silver(spark, folder)), PURCHASE_FORECAST)


def churn_features(spark: SparkSession, folder: str, window_days: int = 45) -> DataFrame:
    """Write and return gold_churn_features (labelled training set)."""
    return _publish(spark, folder, features.churn_features(silver(spark, folder), window_days),
                    CHURN_FEATURES)


def churn_scoring_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return gold_churn_scoring (features as of the latest date)."""
    return _publish(spark, folder, features.churn_scoring_set(silver(spark, folder)), CHURN_SCORING)


def churn_rate(spark: SparkSession, folder: str, window_days: int = 45) -> DataFrame:
    """Share of churned stores in the training set, and the store count."""
    return features.churn_rate(features.churn_features(silver(spark, folder), window_days))


def store_snapshot_asof(spark: SparkSession, folder: str, days_before: int = 90) -> DataFrame:
    """Per-store features as of ``days_before`` days before the latest date."""
    return features.store_snapshot(silver(spark, folder), days_before)
