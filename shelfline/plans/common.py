"""Shared first steps of the plans: the Silver tables of a landed sales log.

Silver and quarantine are persisted tables (the medallion's middle layer).
A plan reads them when they were built from the same landed files (same
paths, sizes and modification times, recorded on the Silver table) and
builds them first otherwise, so a session answering many questions over one
landing cleanses it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.medallion import QUARANTINE, ensure_silver
from shelfline.sources.bronze import audit_columns
from shelfline.sources.tables import qualified, read_source

SALES_LOG = "sales_log"


def bronze_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed sales log with this run's audit columns (not written)."""
    return audit_columns(read_source(spark, folder, SALES_LOG))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_silver(spark, folder)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    ensure_silver(spark, folder)
    return spark.table(qualified(QUARANTINE))


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, received_at, rejection_reason) for every landed line."""
    kept = silver(spark, folder).select("source_file", "received_at",
                                        F.lit(None).cast("string").alias("rejection_reason"))
    rejected = quarantine(spark, folder).select("source_file", "received_at", "rejection_reason")
    return kept.unionByName(rejected)
