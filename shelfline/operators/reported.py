"""What the dashboard showed when it was asked, next to what it shows today.

A line counts at a moment if it had landed before. As the first copy of an order
id is kept, Silver at any moment is today's Silver without the lines that landed
later, so nothing has to be cleansed again.

A request is a rectangle of order dates and landing times. Its dates are tiled by
aligned blocks of days; inside a block, revenue is added up in order of landing
and read off at the request's moment. Sums only ever grow: nothing is subtracted,
so a huge amount outside the rectangle can't blur the total. Days of landing are
added up apart from the hours within them, so no block is summed by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.kpis import by_block, daily_kpis, day_number, kpi_range_totals, ranges_in_blocks, with_ends

_CELL = ["__level", "__block", "__landed"]
_SUMS = ["revenue", "orders"]


def _landing(moment: str) -> dict:
    return {"__at": F.unix_micros(moment), "__landed": F.unix_date(F.to_date(moment))}


def _sums_before(landed: DataFrame, asked: DataFrame, within: list[str], order: str) -> DataFrame:
    """For each row of ``asked``, the sums of ``landed`` rows in the same group that are strictly earlier."""
    both = landed.select(*within, order, *_SUMS, F.lit(False).alias("__asked")).unionByName(
        asked.select(*within, order).distinct().withColumns(
            {"revenue": F.lit(None).cast("double"), "orders": F.lit(None).cast("long"), "__asked": F.lit(True)}))
    earlier = Window.partitionBy(*within).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return (both.select(*within, order, "__asked", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(s) for s in _SUMS])
            .where("__asked").drop("__asked"))


def sums_before(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per range of days and moment, the sums over points on those days that are strictly earlier than the moment.

    ``points`` have ``__day``, ``__at``, ``__landed`` and what is summed, ``revenue`` and ``orders``; ``ranges``
    have ``__from``, ``__to``, ``__at`` and ``__landed``. ``__landed`` is a coarser ``__at``. Ranges without points are absent.
    """
    asked = ranges_in_blocks(ranges, "__at", "__landed")
    sums = [F.sum(s).alias(s) for s in _SUMS]
    days = points.groupBy("__day", "__landed").agg(*sums)
    days_before = _sums_before(by_block(days).groupBy(*_CELL).agg(*sums), asked, ["__level", "__block"], "__landed")
    # Hours within a day of landing matter only in blocks that some range asks for on that day.
    wanted = (by_block(days.select("__day", "__landed", F.col("__day").alias("__of")))
              .join(asked.select(*_CELL).distinct(), _CELL, "left_semi").withColumnRenamed("__of", "__day"))
    landed = points.join(wanted, ["__day", "__landed"]).groupBy(*_CELL, "__at").agg(*sums)
    same_day = _sums_before(landed, asked, _CELL, "__at")
    return (asked.join(days_before, _CELL).unionByName(asked.join(same_day, [*_CELL, "__at"]))
            .groupBy("__from", "__to", "__at").agg(*sums))


def totals_when_asked(silver: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, revenue and orders over the lines in range that had landed before ``requested_at``."""
    ranges = with_ends(requests, "requested_at").withColumns(_landing("requested_at")).drop("requested_at")
    per_day = (silver.groupBy("order_date", "received_at").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
               .withColumns({"__day": day_number("order_date"), **_landing("received_at")}).drop("order_date", "received_at"))
    return ranges.join(sums_before(per_day, ranges), ["__from", "__to", "__at"], "left").select(
        "request_id", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


def reported_kpi_audit(silver: DataFrame, requests: DataFrame) -> DataFrame:
    """Per dashboard request, revenue and orders as they stood when it was made and as they stand now.

    Both ends of a range count. Without either end all dates are in range; a
    reversed range and one without lines give 0.
    """
    then = totals_when_asked(silver, requests).withColumnsRenamed({"revenue": "revenue_then", "orders": "orders_then"})
    now = kpi_range_totals(daily_kpis(silver), requests).select(
        "request_id", F.col("revenue").alias("revenue_now"), F.col("orders").alias("orders_now"))
    return then.join(now, "request_id")
