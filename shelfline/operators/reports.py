"""Data-quality reports over landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.cleanse import REJECTION_REASONS, typed_values, validation_rules
from shelfline.functions.text import blank_to_null

RAW_VALUE_COLUMNS = ("order_date", "store_id", "sku", "quantity", "unit_price")


def file_quality_report(classified: DataFrame) -> DataFrame:
    """Per landing (source_file, received_at): lines, clean and per-reason counts.

    One grouped aggregate with a conditional count per reason; partial
    aggregation keeps a very large file as cheap as a small one.
    """
    reason = F.col("rejection_reason")
    counts = [F.count(F.when(reason == r, F.lit(1))).alias(r) for r in REJECTION_REASONS]
    return (classified.groupBy("source_file", "received_at")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(reason.isNull(), F.lit(1))).alias("clean"),
                 *counts)
            .withColumn("clean_share", F.col("clean") / F.col("lines")))


def duplicate_order_report(bronze: DataFrame) -> DataFrame:
    """Order ids on two or more landed lines, with copies, files, versions,
    the first line and whether Silver kept it.

    The first line of an id has rank 1, so it is kept exactly when it passes
    the seven content rules. The exact distinct counts run over the lines of
    repeated ids only. Grouping carries the first line's raw fields
    (the smallest arrival key wins; rows tied on it are identical), and only
    those first lines of repeated ids are parsed, after the shuffle.
    """
    keyed = (bronze.withColumn("order_id", blank_to_null("order_id"))
             .where(F.col("order_id").isNotNull()))
    # Repeated ids are usually a small share: find them with a narrow count
    # (only the id crosses the shuffle), then bring back only their lines.
    # AQE turns the join into a broadcast when the measured id side is small.
    repeated = (keyed.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") >= 2))
    lines = keyed.join(repeated, "order_id")
    version = F.struct(*[F.col(c) for c in RAW_VALUE_COLUMNS])
    first = F.min(F.struct("received_at", "source_file", "line_no", *RAW_VALUE_COLUMNS))
    grouped = (lines.groupBy("order_id")
               .agg(F.first("copies").alias("copies"),
                    F.count_distinct("source_file").alias("files"),
                    F.count_distinct(version).alias("versions"),
                    first.alias("__first")))
    firsts = grouped.select("order_id", "copies", "files", "versions",
                            *[F.col(f"__first.{c}").alias(c)
                              for c in ("source_file", "line_no", *RAW_VALUE_COLUMNS)])
    typed = typed_values(firsts)
    content_rules = [pred for name, pred in validation_rules() if name != "duplicate_order_id"]
    failing = content_rules[0]
    for pred in content_rules[1:]:
        failing = failing | pred
    return typed.select(
        "order_id", "copies", "files", "versions",
        F.col("source_file").alias("first_file"),
        F.col("line_no").alias("first_line"),
        (~F.coalesce(failing, F.lit(False))).alias("kept"))



# Landed file names carry the file day: sales_F<feed>_<yyyymmdd>.csv
FILE_DAY_PATTERN = r"_([0-9]{8})\.csv$"


def late_line_report(silver: DataFrame) -> DataFrame:
    """Per landing: clean lines, lines dated before the file's day, and the
    largest lateness in days. A file day that cannot be read gives NULLs.

    Late lines are accepted like any other; this shows which feeds deliver
    them and how late, which matters for how far back KPIs keep changing.
    """
    file_day = F.try_to_date(F.regexp_extract("source_file", FILE_DAY_PATTERN, 1), "yyyyMMdd")
    late_days = F.datediff(F.col("__file_day"), F.col("order_date"))
    return (silver.withColumn("__file_day", file_day)
            .groupBy("source_file", "received_at")
            .agg(F.first("__file_day").alias("file_day"),
                 F.count(F.lit(1)).alias("clean_lines"),
                 F.count(F.when(late_days >= 1, F.lit(1))).alias("late_lines"),
                 F.max(F.when(late_days >= 1, late_days)).alias("max_days_late")))
