"""Dashboard KPIs over Silver: daily series, date ranges, tiles and top-k.

All "latest" dates come from the data (a scalar subquery on Silver), never
from the clock. Daily tables have one row per order date, so their size is
bounded by the date span rather than by the number of lines: order dates
only parse with four-digit years, so there are never more than about 3.65
million of them, which one ordered window task handles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Every order date is one of 2**DAY_LEVELS days counted from the day before the year 0.
DAY_LEVELS = 22
DAYS_TO_EPOCH = 719_529


def daily_kpis(silver: DataFrame) -> DataFrame:
    """Revenue, orders, units and active stores per order date, by date.

    Order ids are unique in Silver, so the order count is a plain row count;
    only stores need a distinct count.
    """
    return (silver.groupBy("order_date")
            .agg(F.sum("revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.count_distinct("store_id").alias("active_stores"))
            .orderBy("order_date"))


def daily_store_totals(silver: DataFrame) -> DataFrame:
    """Revenue, orders and units per (order_date, store_id): a pre-aggregate
    from which daily KPIs, active stores and clean-row counts all follow."""
    return (silver.groupBy("order_date", "store_id")
            .agg(F.sum("revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("quantity").cast("long")).alias("units")))


def daily_from_store_totals(day_store: DataFrame) -> DataFrame:
    return (day_store.groupBy("order_date")
            .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
                 F.sum("units").alias("units"), F.count(F.lit(1)).alias("active_stores"))
            .orderBy("order_date"))


def daily_kpis_approx(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Daily KPIs with a sketch estimate of distinct stores.

    Orders stay an exact row count (ids are unique in Silver). Stores use an
    HLL sketch, which needs no shuffle of (date, store) pairs; at
    ``lg_config_k=14`` the relative error is about 0.8%, and small counts
    are exact because the sketch keeps a coupon list until it fills.
    """
    return (silver.groupBy("order_date")
            .agg(F.sum("revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("store_id", lg_config_k))
                 .alias("active_stores"))
            .orderBy("order_date"))


def revenue_moving_avg(kpis: DataFrame, rows: int = 7) -> DataFrame:
    """Daily revenue with the mean of this row and up to ``rows - 1`` before.

    The window counts rows, not days. The daily table has one row per date
    (bounded, see the module notes), so a single ordered window is cheap.
    """
    w = Window.orderBy("order_date").rowsBetween(-(rows - 1), 0)
    return kpis.select("order_date", "revenue",
                       F.avg("revenue").over(w).alias("revenue_7d_avg"))


def latest_order_date(silver: DataFrame):
    """Scalar subquery column: the latest clean order date."""
    return silver.agg(F.max("order_date")).scalar()


def active_stores(silver: DataFrame, days: int = 30) -> DataFrame:
    """Distinct stores with a clean line in the ``days`` days ending on L."""
    latest = latest_order_date(silver)
    recent = silver.where(F.col("order_date") > F.date_sub(latest, days))
    return (recent.agg(F.count_distinct("store_id").alias("active_stores"))
            .select(latest.alias("as_of"), "active_stores"))


def date_bounds(silver: DataFrame) -> DataFrame:
    return silver.agg(F.min("order_date").alias("first_date"),
                      F.max("order_date").alias("last_date"))


def data_quality_score(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Clean and quarantined row counts and the clean share of all lines."""
    clean = silver.agg(F.count(F.lit(1)).alias("clean_rows"))
    rejected = quarantine.agg(F.count(F.lit(1))).scalar()
    total = F.col("clean_rows") + F.col("quarantined_rows")
    return (clean.withColumn("quarantined_rows", rejected)
            .withColumn("clean_share", F.when(total > 0, F.col("clean_rows") / total)))


def rejection_breakdown(quarantine: DataFrame) -> DataFrame:
    return (quarantine.groupBy("rejection_reason")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.desc("row_count"), "rejection_reason"))


def top_by_revenue(silver: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` values of ``key`` with most revenue, ties by key, with rank.

    The aggregate is partial per task, so a hot store costs nothing extra;
    the final top-k is a bounded ``TakeOrderedAndProject``.
    """
    top = (silver.groupBy(key).agg(F.sum("revenue").alias("revenue"))
           .orderBy(F.desc("revenue"), key).limit(k))
    w = Window.orderBy(F.desc("revenue"), key)
    return top.select(key, "revenue", F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------- date ranges

def kpi_date_range(kpis: DataFrame, start=None, end=None) -> DataFrame:
    """Daily rows with start <= order_date <= end; no filter unless both are given.

    A reversed range selects nothing. The filter is on the aggregate's group
    key, so Catalyst applies it below the aggregation.
    """
    if start is None or end is None:
        return kpis
    return kpis.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def kpi_totals(kpis: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue, orders and day count over one date range (zeros when empty)."""
    selected = kpi_date_range(kpis, start, end)
    return selected.agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
                        F.count(F.lit(1)).alias("days"))


def day_number(date: Column | str) -> Column:
    """Days since the day before the year 0, kept inside the days that a range can cover."""
    return F.greatest(F.least(F.unix_date(date) + DAYS_TO_EPOCH, F.lit((1 << DAY_LEVELS) - 1)), F.lit(0))


def by_block(daily: DataFrame) -> DataFrame:
    """Each daily row once for every aligned block of 1, 2, 4, ... days that holds it."""
    return (daily.withColumn("__level", F.explode(F.sequence(F.lit(0), F.lit(DAY_LEVELS))))
            .withColumn("__block", F.expr("shiftright(__day, __level)")).drop("__day"))


def ranges_in_blocks(requests: DataFrame, *keys: str) -> DataFrame:
    """Each distinct range, with its ``keys``, once for every block of the few that exactly tile it.

    A range applies only when both ends are given; otherwise it covers all
    days. Of each size, at most one block lies at either end of a range, so
    even the longest takes about forty, and reversed ranges take none.
    """
    levels = F.sequence(F.lit(0), F.lit(DAY_LEVELS))
    tiled = (requests.select("__from", "__to", *keys).distinct()
             .withColumn("__level", F.explode(levels))
             # First block that starts inside the range, and the one after the last that ends inside it.
             .withColumn("__a", F.expr("shiftright(__from + shiftleft(1, __level) - 1, __level)"))
             .withColumn("__b", F.expr("shiftright(__to + 1, __level)"))
             .where("__a < __b"))
    # A pair of neighbours is left to the next size, so only odd ends remain.
    ends = F.array_compact(F.array(F.when(F.col("__a") % 2 == 1, F.col("__a")),
                                   F.when(F.col("__b") % 2 == 1, F.col("__b") - 1)))
    return tiled.select("__from", "__to", *keys, "__level", F.explode(ends).alias("__block"))


def with_ends(requests: DataFrame, *keys: str) -> DataFrame:
    """The ends of each request's range as day numbers, with its id and ``keys``."""
    both = F.col("range_start").isNotNull() & F.col("range_end").isNotNull()
    return requests.select(
        "request_id", *keys,
        F.when(both, day_number("range_start")).otherwise(0).alias("__from"),
        F.when(both, day_number("range_end")).otherwise((1 << DAY_LEVELS) - 1).alias("__to"))


def kpi_range_totals(kpis: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: revenue, orders and day count over daily rows in range.

    Revenue is added up over blocks of days inside the range. Nothing is ever
    subtracted, so a huge amount outside the range can't blur the total.
    """
    ranges = with_ends(requests)
    blocks = (by_block(kpis.select(day_number("order_date").alias("__day"), "revenue", "orders"))
              .groupBy("__level", "__block")
              .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("days")))
    totals = (ranges_in_blocks(ranges).join(blocks, ["__level", "__block"]).groupBy("__from", "__to")
              .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), F.sum("days").alias("days")))
    return ranges.join(totals, ["__from", "__to"], "left").select(
        "request_id", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"))


def kpi_range_series(kpis: DataFrame, requests: DataFrame, rows: int = 7) -> DataFrame:
    """Per request and selected date: revenue and its trailing mean in range.

    The mean covers this row and up to ``rows - 1`` earlier rows of the same
    selection. Each day carries its means over 1 to ``rows`` rows; the longest
    that starts inside the range is taken, so the (large) request-by-date
    output needs no window.
    """
    by_date = Window.orderBy("order_date")
    means = [F.struct(F.lag("__day", n).over(by_date).alias("start"),
                      F.avg("revenue").over(by_date.rowsBetween(-n, 0)).alias("mean")).alias(f"__mean{n}")
             for n in range(rows)]
    daily = by_block(kpis.withColumn("__day", day_number("order_date"))
                      .select("order_date", "revenue", "__day", *means))
    in_range = ranges_in_blocks(with_ends(requests)).join(daily, ["__level", "__block"])
    longest = F.coalesce(*[F.when(F.col(f"__mean{n}.start") >= F.col("__from"), F.col(f"__mean{n}.mean"))
                           for n in reversed(range(rows))])
    series = in_range.select("__from", "__to", "order_date", "revenue", longest.alias("revenue_7d_avg"))
    return with_ends(requests).join(series, ["__from", "__to"]).select(
        "request_id", "order_date", "revenue", "revenue_7d_avg")
