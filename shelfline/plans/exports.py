"""CSV export and re-import of raw sales lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans.medallion import SALES_FIELDS
from shelfline.sources.csv import export_csv, read_csv_text
from shelfline.sources.tables import read_source, storage_root

BUSINESS_COLUMNS = SALES_FIELDS


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six business columns as header CSV and read them back as text.

    The files go to a new folder under the exports root; the returned frame
    reads them, so every value has made the trip through CSV.
    """
    target = f"{storage_root(spark, 'exports')}/sales-{uuid.uuid4().hex[:12]}"
    export_csv(read_source(spark, folder, "sales_log").select(*BUSINESS_COLUMNS), target)
    return read_csv_text(spark, target, BUSINESS_COLUMNS)
