"""Daily KPIs per sales region and product category, as the master data stood on each day.

Master records hold from a day on until the next record of the same code. They
are turned into periods that don't overlap, so each line meets one record at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import normalize_code

UNKNOWN = "UNKNOWN"


def master_periods(master: DataFrame, code: str, value: str) -> DataFrame:
    """``code``, ``value`` and the days ``starts`` (inclusive) to ``ends`` (exclusive, null: open).

    Of several records of a code for one day, that with the highest id counts.
    A blank value is :data:`UNKNOWN`; records without a code are left out.
    """
    records = master.select(normalize_code(code).alias(code), F.col("valid_from").alias("starts"), "record_id",
                            normalize_code(value).alias(value)).where(F.col(code) != "")
    daily = records.groupBy(code, "starts").agg(F.max_by(F.struct(value), "record_id")[value].alias(value))
    following = F.lead("starts").over(Window.partitionBy(code).orderBy("starts"))
    return daily.select(code, F.when(F.col(value) != "", F.col(value)).otherwise(UNKNOWN).alias(value),
                        "starts", following.alias("ends"))


def _with_master(rows: DataFrame, periods: DataFrame, code: str, value: str) -> DataFrame:
    held = periods.withColumnRenamed(code, "master_code")
    within = (F.col("order_date") >= F.col("starts")) & (F.col("ends").isNull() | (F.col("order_date") < F.col("ends")))
    return (rows.join(held, (F.col(code) == F.col("master_code")) & within, "left")
            .withColumn(value, F.coalesce(value, F.lit(UNKNOWN))).drop("master_code", "starts", "ends"))


def region_category_kpis(silver: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, orders, units and active stores per order date, region and category.

    Categories come first: summed per day, store and category, even a store with
    a large part of all lines has few rows left when the regions are joined. A
    store has one region on a day, so those rows also count the active stores.
    """
    lines = silver.select("order_date", "store_id", "sku", "quantity", "revenue")
    per_store = (_with_master(lines, master_periods(products, "sku", "category"), "sku", "category")
                 .groupBy("order_date", "store_id", "category")
                 .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"),
                      F.sum(F.col("quantity").cast("long")).alias("units")))
    return (_with_master(per_store, master_periods(stores, "store_id", "region"), "store_id", "region")
            .groupBy("order_date", "region", "category")
            .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), F.sum("units").alias("units"),
                 F.count(F.lit(1)).alias("active_stores")))
