"""Stores active in any range of dates, and those gained and lost against the period before.

A store counts once in a range, on its first active day there. That is the one day
in the range whose previous active day lies before it. So each active day is kept
with the store's previous one, and a distinct count becomes a plain count of days
in range with an early enough previous day. Only numbers of stores per pair of days
are summed, however many stores there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.kpis import day_number, with_ends
from shelfline.operators.reported import sums_before

DAYS_TOGETHER = 64


def _moment(day: Column) -> dict[str, Column]:
    return {"__at": day.cast("long"), "__landed": F.floor(day / DAYS_TOGETHER).cast("int")}


def active_store_changes(silver: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, the stores with a line in its range and in the equally long period before, those gained and those lost.

    Both ends count. Without either end all dates are in range and the period before is
    empty, as it is for a reversed range, which has no active stores.
    """
    store = Window.partitionBy("store_id").orderBy("__day")
    points = (silver.select("store_id", day_number("order_date").alias("__day")).distinct()
              .withColumn("previous", F.coalesce(F.lag("__day").over(store), F.lit(-1)))
              .groupBy("__day", "previous").agg(F.count(F.lit(1)).alias("orders"))
              .select("__day", "orders", F.lit(0.0).alias("revenue"), *[c.alias(n) for n, c in _moment(F.col("previous")).items()]))
    asked = with_ends(requests, "range_start", "range_end").withColumn(
        "back", F.when(F.col("range_start") <= F.col("range_end"), F.greatest(2 * F.col("__from") - F.col("__to") - 1, F.lit(0))))
    start, end, back = F.col("__from"), F.col("__to"), F.col("back")
    # Days that are counted, and the day before which a store's previous one must lie.
    cases = {"active": (start, end, start), "previous": (back, start - 1, back), "gained": (start, end, F.coalesce(back, start))}
    ranges = asked.select("request_id", F.inline(F.array(*[
        F.struct(F.lit(case).alias("case"), first.alias("__from"), last.alias("__to"), *[c.alias(n) for n, c in _moment(moment).items()])
        for case, (first, last, moment) in cases.items()]))).where("__from IS NOT NULL")
    counted = ranges.join(sums_before(points, ranges), ["__from", "__to", "__at"]).groupBy("request_id").agg(
        *[F.sum(F.when(F.col("case") == case, F.col("orders"))).alias(case) for case in cases])
    active, previous, gained = (F.coalesce(case, F.lit(0)).cast("long") for case in cases)
    return requests.select("request_id").join(counted, "request_id", "left").select(
        "request_id", active.alias("active_stores"), previous.alias("previous_active_stores"), gained.alias("gained_stores"),
        (previous - active + gained).alias("lost_stores"))
