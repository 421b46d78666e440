"""Executive dashboard questions over a landed sales log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import activity, kpis, regions, reported, revenue_causes
from shelfline.plans.common import quarantine, silver
from shelfline.plans.medallion import daily_kpis_view
from shelfline.sources.tables import read_source

KPI_REQUESTS = "kpi_requests"


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, orders, units and active stores over clean lines,
    published as the gold_daily_kpis view."""
    return daily_kpis_view(spark, folder)


def daily_kpis_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs with a sketch-based distinct store count."""
    return kpis.daily_kpis_approx(silver(spark, folder))


def revenue_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with its seven-row trailing mean over all history."""
    return kpis.revenue_moving_avg(kpis.daily_kpis(silver(spark, folder)))


def kpi_range_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and days over each dashboard date-range request."""
    return kpis.kpi_range_totals(kpis.daily_kpis(silver(spark, folder)),
                                 read_source(spark, folder, KPI_REQUESTS))


def reported_kpi_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each dashboard request's revenue and orders when it was made and now, to explain changed figures."""
    return reported.reported_kpi_audit(silver(spark, folder), read_source(spark, folder, KPI_REQUESTS))


def active_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stores active in each requested range, gained and lost against the equally long period before."""
    return activity.active_store_changes(silver(spark, folder), read_source(spark, folder, KPI_REQUESTS))


def revenue_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's change in revenue, split into stores, range, volume and price."""
    return revenue_causes.revenue_change_causes(silver(spark, folder))


def kpi_range_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, the daily revenue in range and its in-range 7-row mean."""
    return kpis.kpi_range_series(kpis.daily_kpis(silver(spark, folder)),
                                 read_source(spark, folder, KPI_REQUESTS))


def active_stores(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Stores with a clean sale in the last ``days`` days of data."""
    return kpis.active_stores(silver(spark, folder), days)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last clean order date."""
    return kpis.date_bounds(silver(spark, folder))


def data_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Clean share of landed lines and the quarantined count."""
    return kpis.data_quality_score(silver(spark, folder), quarantine(spark, folder))


def rejection_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per rejection reason, largest first."""
    return kpis.rejection_breakdown(quarantine(spark, folder))


def top_skus(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the most clean revenue."""
    return kpis.top_by_revenue(silver(spark, folder), "sku", k)


def top_stores(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` stores with the most clean revenue."""
    return kpis.top_by_revenue(silver(spark, folder), "store_id", k)


def region_category_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs per sales region and product category, by the master data of each day."""
    return regions.region_category_kpis(silver(spark, folder), read_source(spark, folder, "store_master"),
                                        read_source(spark, folder, "product_master"))


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles per date-range request: in-range revenue and orders, and the
    range-independent active stores and data quality.

    Everything comes from one pass over Silver, pre-aggregated per (date,
    store) and cached: daily totals, the stores active in the last 30 days,
    and the clean row count. Quarantined rows are all landed lines minus the
    clean ones.
    """
    day_store = kpis.daily_store_totals(silver(spark, folder)).cache()
    daily = kpis.daily_from_store_totals(day_store)
    totals = kpis.kpi_range_totals(daily, read_source(spark, folder, KPI_REQUESTS))
    latest = day_store.agg(F.max("order_date")).scalar()
    active = (day_store.where(F.col("order_date") > F.date_sub(latest, 30))
              .agg(F.count_distinct("store_id")))
    lines = read_source(spark, folder, "sales_log").agg(F.count(F.lit(1))).scalar()
    clean = day_store.agg(F.coalesce(F.sum("orders"), F.lit(0))).scalar()
    active_now = active.scalar()
    return totals.select(
        "request_id", "revenue", "orders",
        active_now.alias("active_stores"),
        (lines - clean).alias("quarantined_rows"),
        F.when(lines > 0, clean / lines).alias("clean_share"))
