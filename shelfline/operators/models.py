"""Demand and churn models on MLlib, with distributed encodings.

Demand: gradient-boosted regression trees on units per (date, store, SKU).
Store and SKU are categories numbered by :func:`category_codes` (sorted
text order, shared by training and serving). Native categorical splits need
``maxBins`` at least the number of categories, which grows with the store
count, so each category enters the trees through a smoothed target mean
fitted on the training rows only. The code lists and encodings are ordinary
tables saved with the model and joined at scoring time; nothing proportional
to the number of stores is collected to the driver.

Churn: gradient-boosted trees on log loss over four store features.

Both kinds of trees see features cut into levels, and are fitted on one weighted
row per combination of levels. The number of combinations is bounded.

Both training functions fit the hold-out model and the all-rows refit in two
driver threads; Spark runs the two independent fits concurrently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.calendar import calendar_fields
from shelfline.operators.boosting import BoostedTrees, GBTClassifier, GBTRegressor, level, level_cuts, with_levels
from shelfline.operators.ranking import global_rank

DEMAND_FEATURES = ("store_code", "sku_code", "day_of_week", "day_of_month", "month")
CHURN_FEATURES = ("order_count", "lifetime_spend", "avg_basket_size", "days_since_last_order")
TREES = "boosted_trees"  # part of a saved model's folder that is written last

# Settings of the two boosted models: rounds, learning rate, depth, seed.
DEMAND_ROUNDS = 400
DEMAND_LEARNING_RATE = 0.05
DEMAND_DEPTH = 6  # up to 64 leaves, the depth-wise stand-in for 63 leaves
CHURN_ROUNDS = 200
CHURN_LEARNING_RATE = 0.08
CHURN_DEPTH = 3
CHURN_ROW_SAMPLE = 0.9
SEED = 42
ENCODING_SMOOTHING = 20.0


# ------------------------------------------------------------ category codes

def category_codes(demand: DataFrame) -> DataFrame:
    """(kind, value, code): distinct stores and SKUs numbered 0..n-1 in text order."""
    parts = []
    for kind, col in (("store", "store_id"), ("sku", "sku")):
        values = demand.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
        ranked = global_rank(values, ["value"], "code")
        parts.append(ranked.select(F.lit(kind).alias("kind"), "value",
                                   (F.col("code") - 1).cast("int").alias("code")))
    return parts[0].unionByName(parts[1])


def attach_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add store_code and sku_code (NULL when unknown) by joining the code list."""
    stores = codes.where(F.col("kind") == "store").select(
        F.col("value").alias("store_id"), F.col("code").alias("store_code"))
    skus = codes.where(F.col("kind") == "sku").select(
        F.col("value").alias("sku"), F.col("code").alias("sku_code"))
    return df.join(stores, "store_id", "left").join(skus, "sku", "left")


# ---------------------------------------------------------- target encoding

def fit_target_encoding(train: DataFrame, code_col: str, label: str,
                        smoothing: float = ENCODING_SMOOTHING) -> DataFrame:
    """(code, encoding): smoothed mean label per category over ``train``.

    encoding = (sum + smoothing * global_mean) / (count + smoothing); the
    global mean rides along as a row with a NULL code for unseen categories.
    """
    stats = train.groupBy(code_col).agg(F.sum(F.col(label).cast("double")).alias("__s"),
                                        F.count(F.lit(1)).alias("__n"))
    prior = train.agg(F.avg(F.col(label).cast("double")).alias("__prior"))
    prior_value = prior.scalar()
    enc = stats.select(F.col(code_col).alias("code"),
                       ((F.col("__s") + smoothing * prior_value) / (F.col("__n") + smoothing))
                       .alias("encoding"))
    return enc.unionByName(prior.select(F.lit(None).cast("int").alias("code"),
                                        F.col("__prior").alias("encoding")))


def apply_target_encoding(df: DataFrame, enc: DataFrame, code_col: str, out: str) -> DataFrame:
    known = enc.where(F.col("code").isNotNull()).select(
        F.col("code").alias(code_col), F.col("encoding").alias(out))
    prior = enc.where(F.col("code").isNull()).select("encoding").scalar()
    return (df.join(known, code_col, "left")
            .withColumn(out, F.coalesce(F.col(out), prior)))


# ------------------------------------------------------------- demand model

@dataclass
class DemandModel:
    """Trees plus the code list and per-category encodings they were fit with."""

    trees: BoostedTrees
    codes: DataFrame
    store_encoding: DataFrame
    sku_encoding: DataFrame
    features: tuple[str, ...] = DEMAND_FEATURES

    def encode(self, rows: DataFrame) -> DataFrame:
        """Rows with store_code and sku_code already set -> model inputs."""
        out = apply_target_encoding(rows, self.store_encoding, "store_code", "store_signal")
        return apply_target_encoding(out, self.sku_encoding, "sku_code", "sku_signal")

    def predict(self, rows: DataFrame, out: str = "prediction") -> DataFrame:
        """Unclipped predictions for rows with codes and calendar fields."""
        leveled = with_levels(self.encode(rows), _TREE_INPUTS, self.trees.cuts)
        # The trees are asked once per combination of levels: there are few, however many rows.
        answers = leveled.select(*_LEVELS).distinct().withColumn(out, self.trees.margin())
        return leveled.join(F.broadcast(answers), list(_LEVELS)).drop(*_SIGNALS, *_LEVELS)

    def predict_for(self, requests: DataFrame, date_col: str, out: str = "predicted_units") -> DataFrame:
        """Predictions floored at 0 for (store_id, sku, date) rows with known codes."""
        rows = attach_codes(requests, self.codes).withColumns(calendar_fields(date_col))
        known = rows.where(F.col("store_code").isNotNull() & F.col("sku_code").isNotNull())
        return (self.predict(known, "__raw")
                .withColumn(out, F.greatest(F.col("__raw"), F.lit(0.0)))
                .drop("__raw", "store_code", "sku_code", "day_of_week", "day_of_month", "month"))

    def save(self, path: str) -> None:
        """Write the bundle to a new folder ``path``; the trees come last,
        so a folder with trees is complete."""
        self.codes.write.parquet(f"{path}/codes")
        self.store_encoding.write.parquet(f"{path}/store_encoding")
        self.sku_encoding.write.parquet(f"{path}/sku_encoding")
        self.trees.save(self.codes.sparkSession, f"{path}/{TREES}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        return cls(BoostedTrees.load(spark, f"{path}/{TREES}"),
                   spark.read.parquet(f"{path}/codes"),
                   spark.read.parquet(f"{path}/store_encoding"),
                   spark.read.parquet(f"{path}/sku_encoding"))


_SIGNALS = ("store_signal", "sku_signal")
_TREE_INPUTS = (*_SIGNALS, "day_of_week", "day_of_month", "month")
_LEVELS = tuple(level(f) for f in _TREE_INPUTS)
_CALENDAR_CUTS = [[float(v) for v in range(first + 1, last + 1)] for first, last in ((0, 6), (1, 31), (1, 12))]


def demand_cells(leveled: DataFrame) -> DataFrame:
    """Mean units and number of rows for each combination of levels.

    Squared error picks the same splits and leaves from weighted means as from the
    rows. There are at most 32 x 32 levels for each of 2,604 calendar combinations,
    however many rows are summed up.
    """
    return leveled.groupBy(*_LEVELS).agg(F.avg("units").alias("units"), F.count(F.lit(1)).alias("rows"))


def fit_demand(rows: DataFrame, codes: DataFrame, rounds: int = DEMAND_ROUNDS) -> DemandModel:
    """Fit encodings and trees on ``rows`` (demand rows with codes attached)."""
    rows = rows.cache()
    store_enc = fit_target_encoding(rows, "store_code", "units").cache()
    sku_enc = fit_target_encoding(rows, "sku_code", "units").cache()
    encoded = DemandModel(None, codes, store_enc, sku_enc).encode(rows).select(*_TREE_INPUTS, "units").cache()
    cuts = level_cuts(encoded, _SIGNALS) + _CALENDAR_CUTS
    gbt = GBTRegressor(_TREE_INPUTS, cuts, "units", rounds, DEMAND_LEARNING_RATE, DEMAND_DEPTH, SEED)
    trees = gbt.fit(demand_cells(with_levels(encoded, _TREE_INPUTS, cuts)).repartition(1))
    encoded.unpersist()
    return DemandModel(trees, codes, store_enc, sku_enc)


def train_demand(split: DataFrame, codes: DataFrame, rounds: int = DEMAND_ROUNDS
                 ) -> tuple[DemandModel, DataFrame]:
    """Fit on train rows and score test rows; refit on all rows concurrently.

    Returns the refit model and a one-row frame with model_mae (unclipped
    predictions on test rows) and test_rows.
    """
    rows = attach_codes(split, codes)
    train = rows.where(F.col("split") == "train")
    with ThreadPoolExecutor(2) as pool:
        held_out = pool.submit(fit_demand, train, codes, rounds)
        refit = pool.submit(fit_demand, rows, codes, rounds)
        evaluation_model = held_out.result()
        final = refit.result()
    test = rows.where(F.col("split") == "test")
    scored = evaluation_model.predict(test)
    metrics = scored.agg(F.avg(F.abs(F.col("units") - F.col("prediction"))).alias("model_mae"),
                         F.count(F.lit(1)).alias("test_rows"))
    return final, metrics


# -------------------------------------------------------------- churn model

def churn_probability(model: BoostedTrees, rows: DataFrame,
                      out: str = "churn_probability") -> DataFrame:
    """Rows plus the model's probability that ``churned`` is 1."""
    return (with_levels(rows, CHURN_FEATURES, model.cuts)
            .withColumn(out, 1 / (1 + F.exp(-2 * model.margin())))
            .drop(*[level(f) for f in CHURN_FEATURES]))


def check_two_classes(labelled: DataFrame, label: str = "churned") -> None:
    classes = labelled.agg(F.count_distinct(label)).first()[0]
    if classes < 2:
        raise ValueError("churn training needs both churned and retained stores; "
                         f"found {classes} class(es)")


def fit_churn(labelled: DataFrame, rounds: int = CHURN_ROUNDS) -> BoostedTrees:
    """Fit the churn trees on all rows of ``labelled``."""
    rows = labelled.select(*CHURN_FEATURES, (2 * F.col("churned") - 1).alias("side")).cache()
    cuts = level_cuts(rows, CHURN_FEATURES)
    cells = (with_levels(rows, CHURN_FEATURES, cuts)
             .groupBy(*[level(f) for f in CHURN_FEATURES], "side").agg(F.count(F.lit(1)).alias("rows")))
    gbt = GBTClassifier(CHURN_FEATURES, cuts, "side", rounds, CHURN_LEARNING_RATE, CHURN_DEPTH, SEED, CHURN_ROW_SAMPLE)
    trees = gbt.fit(cells.repartition(1))
    rows.unpersist()
    return trees


def train_churn(split: DataFrame, rounds: int = CHURN_ROUNDS) -> tuple[BoostedTrees, DataFrame]:
    """Fit on in_test = false rows and score the rest; refit on all rows concurrently.

    ``split`` is the churn training set with an ``in_test`` column. Returns the
    refit model and the scored hold-out rows (churned, churn_probability).
    """
    split = split.cache()
    check_two_classes(split)
    train = split.where(~F.col("in_test"))
    check_two_classes(train)
    with ThreadPoolExecutor(2) as pool:
        held_out = pool.submit(fit_churn, train, rounds)
        refit = pool.submit(fit_churn, split, rounds)
        evaluation_model = held_out.result()
        final = refit.result()
    scored = churn_probability(evaluation_model, split.where(F.col("in_test")))
    return final, scored
