"""Model questions: splits, training, saving, scoring and forecasting.

Saved models live under ``<models root>/<input fingerprint>/`` (see
:func:`shelfline.sources.tables.storage_root`), so serving questions reuse a
model trained on the same landed data instead of training again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.text import normalize_code
from shelfline.operators import evaluation, features, models
from shelfline.operators.boosting import BoostedTrees
from shelfline.operators.kpis import latest_order_date
from shelfline.operators.risk import with_risk_band
from shelfline.plans.common import SALES_LOG, silver
from shelfline.plans.medallion import CHURN_SCORES, mark_source
from shelfline.plans.progress import mark_done
from shelfline.sources.tables import (latest_version, new_version, read_source,
                                      source_fingerprint, storage_root, write_table)

FORECAST_REQUESTS = "forecast_requests"
FORECAST_TABLE = "demand_forecast"
HORIZON_DAYS = 14
MODEL_CHURN_WINDOW = 45


def model_folder(spark: SparkSession, folder: str) -> str:
    return f"{storage_root(spark, 'models')}/{source_fingerprint(spark, folder, SALES_LOG)}"


# ------------------------------------------------------------------- demand

def _demand(spark: SparkSession, folder: str) -> DataFrame:
    return features.demand_features(silver(spark, folder))


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Shared numbering of stores and SKUs of the demand table."""
    return models.category_codes(_demand(spark, folder))


def demand_time_split(spark: SparkSession, folder: str, holdout_days: int = 30) -> DataFrame:
    """Demand rows labelled train/test; the last ``holdout_days`` days are test."""
    return evaluation.time_split(_demand(spark, folder), holdout_days).select(
        "order_date", "store_id", "sku", "units", "split")


def demand_baseline_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out MAE of predicting the training mean."""
    return evaluation.baseline_mae(evaluation.time_split(_demand(spark, folder)))


def _fit_demand(spark: SparkSession, folder: str, rounds: int) -> tuple[models.DemandModel, DataFrame]:
    """Train and save; the model as it is in memory, and its measures."""
    demand = _demand(spark, folder).cache()
    codes = models.category_codes(demand).cache()
    split = evaluation.time_split(demand).cache()
    final, metrics = models.train_demand(split, codes, rounds)
    final.save(new_version(spark, f"{model_folder(spark, folder)}/demand"))
    mark_done(spark, folder, "train_demand")
    measured = metrics.first()
    baseline = evaluation.baseline_mae(split).first().baseline_mae
    return final, spark.createDataFrame([(measured.model_mae, baseline, measured.test_rows)],
                                        "model_mae double, baseline_mae double, test_rows bigint")


def train_and_save_demand(spark: SparkSession, folder: str,
                          rounds: int = models.DEMAND_ROUNDS) -> DataFrame:
    return _fit_demand(spark, folder, rounds)[1]


def demand_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, evaluate on the held-out 30 days, refit on all rows and save."""
    return train_and_save_demand(spark, folder)


def demand_model_path(spark: SparkSession, folder: str) -> str | None:
    return latest_version(spark, f"{model_folder(spark, folder)}/demand", f"{models.TREES}/_SUCCESS")


def churn_model_path(spark: SparkSession, folder: str) -> str | None:
    return latest_version(spark, f"{model_folder(spark, folder)}/churn", f"{models.TREES}/_SUCCESS")


def demand_model(spark: SparkSession, folder: str) -> models.DemandModel:
    """The newest saved demand model for this input; if there is none, one trained and saved now."""
    if demand_model_path(spark, folder) is None:
        return _fit_demand(spark, folder, models.DEMAND_ROUNDS)[0]
    return models.DemandModel.load(spark, demand_model_path(spark, folder))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast requests with cleaned codes and the default date filled in."""
    latest = latest_order_date(silver(spark, folder))
    req = read_source(spark, folder, FORECAST_REQUESTS)
    return req.select(
        "request_id",
        normalize_code("store_id").alias("store_id"),
        normalize_code("sku").alias("sku"),
        F.coalesce(F.col("forecast_date"), F.date_add(latest, 1)).alias("forecast_date"))


def score_requests(model: models.DemandModel, requests: DataFrame) -> DataFrame:
    """Every request with status and, for 'ok' ones, units floored at 0."""
    coded = models.attach_codes(requests, model.codes)
    status = (F.when(F.col("store_code").isNull(), "unknown_store")
              .when(F.col("sku_code").isNull(), "unknown_sku").otherwise("ok"))
    flagged = coded.withColumn("status", status).drop("store_code", "sku_code")
    ok = model.predict_for(flagged.where(F.col("status") == "ok").select(
        "request_id", "store_id", "sku", "forecast_date"), "forecast_date")
    return (flagged.join(ok.select("request_id", "predicted_units"), "request_id", "left")
            .select("request_id", "store_id", "sku", "forecast_date", "predicted_units", "status"))


def demand_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each forecast request with the saved model's expected units."""
    return score_requests(demand_model(spark, folder), _requests(spark, folder))


def _horizon(pairs: DataFrame, latest, days: int) -> DataFrame:
    return pairs.withColumn("forecast_date", F.explode(
        F.sequence(F.date_add(latest, 1), F.date_add(latest, days))))


def demand_forecast_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen days after the latest date for every requested known pair."""
    model = demand_model(spark, folder)
    scored = score_requests(model, _requests(spark, folder))
    pairs = scored.where(F.col("status") == "ok").select("store_id", "sku").distinct()
    latest = latest_order_date(silver(spark, folder))
    return model.predict_for(_horizon(pairs, latest, HORIZON_DAYS), "forecast_date").select(
        "store_id", "sku", "forecast_date", "predicted_units")


def forecast_pairs(model: models.DemandModel, clean: DataFrame, active_days: int = 30) -> DataFrame:
    """Units on the fourteen days after the latest date of ``clean``, for every pair sold in its last ``active_days`` days."""
    latest = latest_order_date(clean)
    pairs = (clean.where(F.col("order_date") > F.date_sub(latest, active_days))
             .select("store_id", "sku").distinct())
    return model.predict_for(_horizon(pairs, latest, HORIZON_DAYS), "forecast_date").select(
        "store_id", "sku", "forecast_date", "predicted_units")


def forecast_all_pairs(spark: SparkSession, folder: str, active_days: int = 30) -> DataFrame:
    """Fourteen-day forecast for every pair sold in the last 30 days; written as a table."""
    return write_table(forecast_pairs(demand_model(spark, folder), silver(spark, folder), active_days), FORECAST_TABLE)


# -------------------------------------------------------------------- churn

def _churn_split(spark: SparkSession, folder: str) -> DataFrame:
    labelled = features.churn_features(silver(spark, folder), MODEL_CHURN_WINDOW)
    return evaluation.stratified_split(labelled, "churned", "store_id")


def churn_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the churn training stores held out, per class."""
    return _churn_split(spark, folder).select("store_id", "churned", "in_test")


def train_and_save_churn(spark: SparkSession, folder: str,
                         rounds: int = models.CHURN_ROUNDS) -> DataFrame:
    split = _churn_split(spark, folder).cache()
    final, scored = models.train_churn(split, rounds)
    final.save(spark, f"{new_version(spark, f'{model_folder(spark, folder)}/churn')}/{models.TREES}")
    mark_done(spark, folder, "train_churn")
    auc = evaluation.exact_auc(scored, "churn_probability", "churned").first().auc
    rate = split.agg(F.avg(F.col("churned").cast("double")).alias("churn_rate"),
                     F.count(F.lit(1)).alias("rows")).first()
    return spark.createDataFrame([(auc, rate.churn_rate, rate.rows)],
                                 "auc double, churn_rate double, rows bigint")


def churn_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training stores, AUC on the hold-out, refit on all and save."""
    return train_and_save_churn(spark, folder)


def churn_model(spark: SparkSession, folder: str) -> BoostedTrees:
    """The newest saved churn model for this input, trained first if missing."""
    if churn_model_path(spark, folder) is None:
        train_and_save_churn(spark, folder)
    return BoostedTrees.load(spark, f"{churn_model_path(spark, folder)}/{models.TREES}")


def churn_scores(model: BoostedTrees, scoring: DataFrame) -> DataFrame:
    return with_risk_band(models.churn_probability(model, scoring))


def churn_score_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Score current store features, band them and write gold_churn_scores."""
    scoring = features.churn_scoring_set(silver(spark, folder))
    scores = write_table(churn_scores(churn_model(spark, folder), scoring), CHURN_SCORES)
    mark_source(spark, folder, (CHURN_SCORES,))
    mark_done(spark, folder, "score_churn")
    return scores


# ---------------------------------------------------------------- round trip

def save_copies(spark: SparkSession, folder: str, demand: models.DemandModel, churn: BoostedTrees) -> tuple[str, str]:
    """Save both models, as they are in memory, to new folders."""
    paths = [new_version(spark, f"{model_folder(spark, folder)}/copies/{kind}") for kind in ("demand", "churn")]
    demand.save(paths[0])
    churn.save(spark, f"{paths[1]}/{models.TREES}")
    return paths[0], paths[1]


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of both models in memory, and of copies saved now and reloaded in a new session."""
    demand, churn = demand_model(spark, folder), churn_model(spark, folder)
    return compare_copies(spark, folder, demand, churn, *save_copies(spark, folder, demand, churn))


def compare_copies(spark: SparkSession, folder: str, demand: models.DemandModel, churn: BoostedTrees,
                   demand_path: str, churn_path: str) -> DataFrame:
    """Each request's and store's prediction by the models in memory and by those in the two folders."""
    fresh = spark.newSession()
    demand_again = models.DemandModel.load(fresh, demand_path)
    churn_again = BoostedTrees.load(fresh, f"{churn_path}/{models.TREES}")

    requests = _requests(spark, folder).cache()
    before = score_requests(demand, requests).select("request_id", F.col("predicted_units").alias("before"))
    after = score_requests(demand_again, requests).select("request_id", F.col("predicted_units").alias("after"))
    demand_rows = before.join(after, "request_id").select(
        F.lit("demand").alias("kind"), F.col("request_id").cast("string").alias("id"), "before", "after")

    scoring = features.churn_scoring_set(silver(spark, folder)).cache()
    cb = models.churn_probability(churn, scoring).select("store_id", F.col("churn_probability").alias("before"))
    ca = models.churn_probability(churn_again, scoring).select("store_id", F.col("churn_probability").alias("after"))
    churn_rows = cb.join(ca, "store_id").select(
        F.lit("churn").alias("kind"), F.col("store_id").alias("id"), "before", "after")
    return demand_rows.unionByName(churn_rows)
