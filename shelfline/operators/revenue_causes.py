"""Why revenue changed from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def revenue_change_causes(silver: DataFrame) -> DataFrame:
    """Split each month's change in revenue into five causes that add up to it.

    Stores that ordered in one of both months only count as gained or lost. For
    the others, SKUs ordered in one month only make the change in range, and the
    rest splits into volume, at the previous price, and price, at this month's units.

    Lines are first summed per month, store and SKU. Each sum then counts twice, as
    its own month's and as the one before the next, so nothing is joined and even
    a store with a large part of all lines is spread by SKU.
    """
    sums = (silver.groupBy(F.trunc("order_date", "month").alias("month"), "store_id", "sku")
            .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")))
    sides = F.array(*[F.struct(F.add_months("month", later).alias("month"),
                               *[F.when(F.lit(side == later), F.col(name)).alias(f"{name}_{side}")
                                 for side in (0, 1) for name in ("units", "revenue")])
                      for later in (0, 1)])
    pairs = (sums.select("store_id", "sku", F.inline(sides)).groupBy("month", "store_id", "sku")
             .agg(*[F.sum(name).alias(name) for name in ("units_0", "revenue_0", "units_1", "revenue_1")]))
    now, before = F.coalesce("revenue_0", F.lit(0.0)), F.coalesce("revenue_1", F.lit(0.0))
    at_old_price = F.col("revenue_1") / F.col("units_1") * F.col("units_0")  # null unless ordered in both months
    stores = pairs.groupBy("month", "store_id").agg(
        F.count("units_0").alias("ordered"), F.count("units_1").alias("ordered_before"),
        F.sum(now).alias("revenue"), F.sum(before).alias("previous_revenue"),
        F.sum(F.when(at_old_price.isNull(), now - before).otherwise(0.0)).alias("range"),
        F.sum(F.coalesce(at_old_price - before, F.lit(0.0))).alias("volume"),
        F.sum(F.coalesce(now - at_old_price, F.lit(0.0))).alias("price"))
    stayed = (F.col("ordered") > 0) & (F.col("ordered_before") > 0)

    def total(amount: str, of=stayed):
        return F.sum(F.when(of, F.col(amount)).otherwise(0.0))

    return (stores.groupBy("month")
            .agg(F.sum("ordered").alias("ordered"), F.sum("revenue").alias("revenue"),
                 F.sum("previous_revenue").alias("previous_revenue"),
                 total("revenue", F.col("ordered_before") == 0).alias("gained_stores"),
                 (F.lit(0.0) - total("previous_revenue", F.col("ordered") == 0)).alias("lost_stores"),
                 total("range").alias("range_change"), total("volume").alias("volume_change"),
                 total("price").alias("price_change"))
            .where("ordered > 0").drop("ordered"))
