"""Runs as of an earlier moment, kept as tables so that later runs can be held against them.

The first copy of an order id is the one that Silver keeps. So Silver as it stood
at some moment is today's Silver without the lines that landed from then on.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.concurrency import run_concurrently
from shelfline.operators import backtest, evaluation, features, models
from shelfline.operators.risk import score_drift
from shelfline.plans.common import SALES_LOG, silver
from shelfline.plans.medallion import CHURN_SCORES, built_from, mark_source
from shelfline.plans.models import FORECAST_TABLE, MODEL_CHURN_WINDOW, churn_scores, forecast_pairs
from shelfline.sources.tables import qualified, source_fingerprint, write_table

FORECAST_MADE_AT = datetime(2025, 6, 1, tzinfo=timezone.utc)
EARLIER_RUN = datetime(2025, 6, 24, tzinfo=timezone.utc)
LATER_RUN = datetime(2025, 7, 1, tzinfo=timezone.utc)


def silver_at(spark: SparkSession, folder: str, moment: datetime) -> DataFrame:
    """Clean lines that had landed before ``moment``."""
    return silver(spark, folder).where(F.col("received_at") < F.lit(moment))


def _kept_run(spark: SparkSession, folder: str, table: str, moment: datetime, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that a run at ``moment`` left, made now unless it was made from the same landed files."""
    name = f"past_{table}_{moment:%Y%m%d_%H%M%S}"  # not among the current Silver and Gold tables
    if not built_from(spark, source_fingerprint(spark, folder, SALES_LOG), (name,)):
        write_table(make(), name)
        mark_source(spark, folder, (name,))
    return spark.table(qualified(name))


def forecast_made_at(spark: SparkSession, folder: str, moment: datetime, rounds: int = models.DEMAND_ROUNDS) -> DataFrame:
    """The forecast for all active pairs that could be made at ``moment``, with a model trained on the lines known then."""
    def make() -> DataFrame:
        known = silver_at(spark, folder, moment)
        demand = features.demand_features(known)
        codes = models.category_codes(demand)
        return forecast_pairs(models.fit_demand(models.attach_codes(demand, codes), codes, rounds), known)

    return _kept_run(spark, folder, FORECAST_TABLE, moment, make)


def demand_forecast_accuracy(spark: SparkSession, folder: str, made_at: datetime = FORECAST_MADE_AT,
                             rounds: int = models.DEMAND_ROUNDS) -> DataFrame:
    """How far the saved forecast of ``made_at`` was off, per store and SKU, by the units that have landed by now."""
    return evaluation.forecast_accuracy(forecast_made_at(spark, folder, made_at, rounds),
                                        features.demand_features(silver(spark, folder)))


def scores_at(spark: SparkSession, folder: str, moment: datetime, rounds: int = models.CHURN_ROUNDS) -> DataFrame:
    """Churn scores of a nightly run at ``moment``, by a model trained on the lines known then; none without lines."""
    def make() -> DataFrame:
        known = silver_at(spark, folder, moment)
        scoring = features.churn_scoring_set(known)
        if known.isEmpty():
            return scoring.withColumns({"churn_probability": F.lit(None).cast("double"), "risk_band": F.lit(None).cast("string")})
        labelled = features.churn_features(known, MODEL_CHURN_WINDOW)
        models.check_two_classes(labelled)
        return churn_scores(models.fit_churn(labelled, rounds), scoring)

    return _kept_run(spark, folder, CHURN_SCORES, moment, make)


def churn_score_drift(spark: SparkSession, folder: str, earlier: datetime = EARLIER_RUN, later: datetime = LATER_RUN,
                      rounds: int = models.CHURN_ROUNDS) -> DataFrame:
    """Change in each store's churn probability and band between two nightly runs."""
    silver(spark, folder)  # built once, before both runs read it
    return score_drift(*run_concurrently(lambda: scores_at(spark, folder, earlier, rounds),
                                         lambda: scores_at(spark, folder, later, rounds)))


def churn_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well the churn model would have found the stores that stopped ordering, at four past dates."""
    return backtest.churn_backtest(silver(spark, folder))
