"""Splits and metrics for the models, computed exactly and distributedly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.ranking import global_rank, rank_within_key


def time_split(demand: DataFrame, holdout_days: int = 30) -> DataFrame:
    """Label rows 'train' (on or before L - holdout) or 'test' (later)."""
    cutoff = F.date_sub(demand.agg(F.max("order_date")).scalar(), holdout_days)
    return demand.withColumn("split", F.when(F.col("order_date") <= cutoff, "train")
                             .otherwise("test"))


def baseline_mae(split: DataFrame, label: str = "units") -> DataFrame:
    """MAE on test rows of always predicting the mean label of train rows."""
    train = split.where(F.col("split") == "train")
    baseline = train.agg(F.avg(F.col(label).cast("double"))).scalar()
    train_rows = train.agg(F.count(F.lit(1))).scalar()
    test = split.where(F.col("split") == "test")
    mae = test.agg(F.count(F.lit(1)).alias("test_rows"),
                   F.avg(F.abs(F.col(label) - baseline)).alias("baseline_mae"))
    return mae.select(train_rows.alias("train_rows"), "test_rows", baseline.alias("baseline"),
                      F.when((train_rows > 0) & (F.col("test_rows") > 0),
                             F.col("baseline_mae")).alias("baseline_mae"))


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.25,
                     seed: int = 42, hot_key_rows: int | None = None) -> DataFrame:
    """Mark exactly round(share * n) rows per label value as ``in_test``.

    Rows are ordered inside each class by a seeded hash of ``key`` (then the
    key), so the choice depends only on the data and the seed, never on
    partitioning or row order. Halves round up. Each row's position inside
    its class comes from :func:`rank_within_key`, which range-partitions a
    large class instead of sorting it in one task.
    """
    # Class sizes, hot-class detection and ranking each pass over the input.
    hashed = df.withColumn("__h", F.xxhash64(F.col(key), F.lit(seed))).checkpoint(eager=True)
    sizes = hashed.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    quota = sizes.withColumn(
        "__quota", F.floor(F.col("__n") * F.lit(test_share) + F.lit(0.5)).cast("long"))
    ranked = rank_within_key(hashed, key=label, order=["__h", key], out="__pos",
                             hot_key_rows=hot_key_rows)
    return (ranked.join(F.broadcast(quota), label)
            .withColumn("in_test", F.col("__pos") <= F.col("__quota"))
            .drop("__h", "__n", "__quota", "__pos"))


def exact_auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """ROC-AUC with ties counted one half, from a rank sum (no binning).

    AUC = (sum of positive midranks - P(P+1)/2) / (P * N). Rows get their
    position in score order from a range-partitioned global rank; a tie group
    shares the midrank (first + last) / 2, found by grouping on the score.
    """
    valid = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    ranked = global_rank(valid.select(score, label), [score], "__r")
    per_score = ranked.groupBy(score).agg(
        ((F.min("__r") + F.max("__r")) / 2.0).alias("__mid"),
        F.sum(F.col(label).cast("long")).alias("__pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("__neg"))
    totals = per_score.agg(F.sum(F.col("__pos") * F.col("__mid")).alias("__rank_sum"),
                           F.sum("__pos").alias("positives"),
                           F.sum("__neg").alias("negatives"))
    p, n = F.col("positives"), F.col("negatives")
    return totals.select(
        F.when((p > 0) & (n > 0),
               (F.col("__rank_sum") - p * (p + 1) / 2.0) / (p * n)).alias("auc"),
        F.coalesce(p, F.lit(0)).cast("long").alias("positives"),
        F.coalesce(n, F.lit(0)).cast("long").alias("negatives"))


def forecast_accuracy(forecast: DataFrame, demand: DataFrame) -> DataFrame:
    """How far a forecast was off, per store and SKU.

    ``forecast`` has a row per pair and ``forecast_date``. A forecast means units on a day
    with an order, so only days on which the pair has units in ``demand`` count. Pairs
    without such a day stay, with a null ``mae``; pairs without a forecast are absent.
    """
    actual = demand.select("store_id", "sku", F.col("order_date").alias("forecast_date"), "units")
    counted = F.col("units").isNotNull()
    return (forecast.join(actual, ["store_id", "sku", "forecast_date"], "left").groupBy("store_id", "sku")
            .agg(F.count("units").alias("days"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("actual_units"),
                 F.coalesce(F.sum(F.when(counted, F.col("predicted_units"))), F.lit(0.0)).alias("predicted_units"),
                 F.avg(F.abs(F.col("units") - F.col("predicted_units"))).alias("mae")))
