"""Data-quality questions: per-file outcomes and duplicated order ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import reports
from shelfline.plans.common import bronze_lines, outcomes, silver


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing: lines, clean lines and rejections by reason."""
    return reports.file_quality_report(outcomes(spark, folder))


def duplicate_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids landed more than once, and which copy Silver kept."""
    return reports.duplicate_order_report(bronze_lines(spark, folder))


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing: clean lines dated before the file day, and how late."""
    return reports.late_line_report(silver(spark, folder))
