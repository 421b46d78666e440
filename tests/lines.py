"""Builders for small hand-made sales log tables."""

import datetime as dt

RAW_SCHEMA = ("source_file string, line_no bigint, received_at timestamp, order_id string, "
              "order_date string, store_id string, sku string, quantity string, unit_price string")
T0 = dt.datetime(2024, 7, 1, 6, 0, 0)


def raw_lines(spark, rows, file="sales_F0_20240701.csv", received_at=T0):
    """rows: (order_id, order_date, store_id, sku, quantity, unit_price) in line order."""
    data = [(file, i + 1, received_at, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


TYPED_SCHEMA = "order_id string, order_date date, store_id string, sku string, quantity int, unit_price double"


def silver_rows(spark, rows):
    """rows: (order_id, order_date, store_id, sku, quantity, unit_price); adds revenue."""
    from pyspark.sql import functions as F
    return spark.createDataFrame(rows, TYPED_SCHEMA).withColumn(
        "revenue", F.col("quantity") * F.col("unit_price"))
