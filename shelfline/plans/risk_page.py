"""The churn risk page, served from the scores that the last scoring run stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import risk
from shelfline.plans.medallion import CHURN_SCORES, built_from
from shelfline.plans.models import churn_score_publish
from shelfline.sources.tables import qualified, source_fingerprint


def stored_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``gold_churn_scores`` of ``folder``; scored first if its data was not scored yet."""
    if not built_from(spark, source_fingerprint(spark, folder, "sales_log"), (CHURN_SCORES,)):
        churn_score_publish(spark, folder)
    return spark.table(qualified(CHURN_SCORES))


def risk_table(scores: DataFrame) -> DataFrame:
    """All scored stores in order of risk, each with its position and the number of stores in its band."""
    bands = scores.groupBy("risk_band").agg(F.count(F.lit(1)).alias("band_stores"))
    return risk.risk_ranking(scores).join(F.broadcast(bands), "risk_band", "left").select(
        "store_id", "churn_probability", "risk_band", *risk.FEATURES, "position", "band_stores")


def churn_risk_page(spark: SparkSession, folder: str) -> DataFrame:
    """The page's table; :func:`band_tiles` and :func:`at_risk_stores` are its other parts."""
    return risk_table(stored_scores(spark, folder))


def band_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stores in each of the three bands."""
    return risk.risk_band_counts(stored_scores(spark, folder))


def at_risk_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The High stores alone, highest probability first."""
    return risk.high_risk_stores(stored_scores(spark, folder))
