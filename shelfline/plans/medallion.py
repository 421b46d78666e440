"""The batch medallion build: sales log -> Bronze -> Silver -> Gold tables.

Every run replaces all seven objects in full. Bronze is written first and
read back, which cuts the lineage to the raw files; the classified lines are
persisted once so Silver and quarantine come from a single ranking shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.cleanse import classify, silver_quarantine, silver_sales
from shelfline.operators.features import churn_features, churn_scoring_set, demand_features
from shelfline.concurrency import run_concurrently
from shelfline.plans.progress import mark_done
from shelfline.sources.bronze import audit_columns
from shelfline.sources.csv import read_csv_log
from shelfline.sources.tables import (marks, publish_view, qualified, read_source, set_mark,
                                      source_fingerprint, table_exists, table_path, write_table)

#: Columns of a sales log that arrives as CSV.
SALES_FIELDS = ["order_id", "order_date", "store_id", "sku", "quantity", "unit_price"]

BRONZE = "bronze_sales"
SILVER = "silver_sales"
QUARANTINE = "silver_quarantine"
DAILY_KPIS = "gold_daily_kpis"
DEMAND = "gold_demand_features"
CHURN_FEATURES = "gold_churn_features"
CHURN_SCORING = "gold_churn_scoring"
CHURN_SCORES = "gold_churn_scores"

BUILD_TABLES = (BRONZE, SILVER, QUARANTINE, DAILY_KPIS, DEMAND, CHURN_FEATURES, CHURN_SCORING)

# The daily KPI view over Silver; orders is a row count because order ids
# are unique in Silver.
DAILY_KPIS_VIEW = """
SELECT order_date,
       sum(revenue) AS revenue,
       count(1) AS orders,
       sum(CAST(quantity AS BIGINT)) AS units,
       count(DISTINCT store_id) AS active_stores
FROM {silver}
GROUP BY order_date
ORDER BY order_date
"""


def ingest_bronze(raw: DataFrame, database: str | None = None,
                  batch_id: str | None = None) -> DataFrame:
    """Write the raw lines, unchanged plus audit columns, as bronze_sales.

    Landed data arriving as a few large files is spread over the default
    parallelism first, so the write and every later read of Bronze use all
    task slots.
    """
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < parallelism:
        raw = raw.repartition(parallelism)
    return write_table(audit_columns(raw, batch_id), BRONZE, database)


def build_silver(bronze: DataFrame, database: str | None = None,
                 hot_key_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Write silver_sales and silver_quarantine from one classification."""
    classified = classify(bronze, hot_key_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Sorted by date inside each task (no extra shuffle), so Parquet
        # row-group statistics let date filters skip most of the table.
        clean = silver_sales(classified).sortWithinPartitions("order_date", "store_id")
        silver, rejected = run_concurrently(
            lambda: write_table(clean, SILVER, database),
            lambda: write_table(silver_quarantine(classified), QUARANTINE, database))
    finally:
        classified.unpersist()
    return silver, rejected


def publish_daily_view(spark: SparkSession, database: str | None = None) -> DataFrame:
    """(Re)publish the daily KPI view over the Silver table of ``database``."""
    return publish_view(spark, DAILY_KPIS_VIEW.format(silver=qualified(SILVER, database)), DAILY_KPIS, database)


def build_gold(silver: DataFrame, database: str | None = None,
               churn_window: int = 45) -> None:
    spark = silver.sparkSession
    publish_daily_view(spark, database)
    run_concurrently(
        lambda: write_table(demand_features(silver), DEMAND, database),
        lambda: write_table(churn_features(silver, churn_window), CHURN_FEATURES, database),
        lambda: write_table(churn_scoring_set(silver), CHURN_SCORING, database))


def table_counts(spark: SparkSession, names: tuple[str, ...],
                 database: str | None = None) -> DataFrame:
    """One row per table: its name and row count (one job over all of them)."""
    parts = [spark.table(qualified(n, database))
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_build(spark: SparkSession, raw: DataFrame, database: str | None = None,
              churn_window: int = 45, batch_id: str | None = None) -> DataFrame:
    """Run the whole build and return the row count of each written object."""
    bronze = ingest_bronze(raw, database, batch_id)
    silver, _ = build_silver(bronze, database)
    build_gold(silver, database, churn_window)
    return table_counts(spark, BUILD_TABLES, database)


SOURCE_MARK = "_source-"
SILVER_BUILD = (BRONZE, SILVER, QUARANTINE)


def mark_source(spark: SparkSession, folder: str, names: tuple[str, ...], database: str | None = None) -> None:
    """Record on each written table which landed data it was built from."""
    fingerprint = source_fingerprint(spark, folder, "sales_log")
    for name in names:
        if name != DAILY_KPIS:  # a view over Silver
            set_mark(spark, f"{table_path(spark, name, database)}/{SOURCE_MARK}{fingerprint}")


def built_from(spark: SparkSession, fingerprint: str, names: tuple[str, ...], database: str | None = None) -> bool:
    """Whether all the named tables exist and were built from the landed data with this fingerprint."""
    for name in names:
        if name == DAILY_KPIS:
            if not table_exists(spark, name, database):  # views don't outlive every catalog
                publish_daily_view(spark, database)
        elif not (table_exists(spark, name, database)
                  and fingerprint in marks(spark, table_path(spark, name, database), SOURCE_MARK)):
            return False
    return True


def medallion_build(spark: SparkSession, folder: str) -> DataFrame:
    """Whole batch build from the landed sales log; row count per table."""
    counts = run_build(spark, read_source(spark, folder, "sales_log"))
    mark_source(spark, folder, BUILD_TABLES)
    mark_done(spark, folder, "build")
    return counts


def build_from_csv(spark: SparkSession, path: str, database: str | None = None) -> DataFrame:
    """Whole batch build from a log of header CSV files; row count per table.

    The files form one log in order of their names. CSV carries no landing time, so
    all records get that of this run, and their place in the log decides which comes first.
    """
    landed = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    log = read_csv_log(spark, path, SALES_FIELDS).withColumn("received_at", landed)
    return run_build(spark, log, database)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the sales log as bronze_sales and return the written table."""
    return ingest_bronze(read_source(spark, folder, "sales_log"))


def build_silver_from(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Land Bronze afresh and write both Silver tables; record their source."""
    silver, rejected = build_silver(bronze_ingest(spark, folder))
    mark_source(spark, folder, SILVER_BUILD)
    return silver, rejected


def ensure_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The Silver table for ``folder``, built unless it was built from the same files."""
    if not built_from(spark, source_fingerprint(spark, folder, "sales_log"), SILVER_BUILD):
        build_silver_from(spark, folder)
    return spark.table(qualified(SILVER))


def silver_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver_sales (and its quarantine) from a fresh Bronze; return Silver."""
    silver, _ = build_silver_from(spark, folder)
    return silver


def silver_quarantine_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver_quarantine (and Silver) from a fresh Bronze; return quarantine."""
    _, rejected = build_silver_from(spark, folder)
    return rejected


def daily_kpis_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish gold_daily_kpis over the Silver table of ``folder`` and return it."""
    ensure_silver(spark, folder)
    return publish_daily_view(spark)
