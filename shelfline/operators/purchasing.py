"""Expected units of each SKU over all stores, for purchasing.

Most SKUs sell on few days, so a SKU's own days say little about its level or its
week. The forecast therefore takes the level of all sales from the last weeks and
their spread over weekdays from the last year, and gives each SKU its part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS_AHEAD = 14
LEVEL_WEEKS, WEEKDAY_WEEKS = 8, 52


def units_ahead(daily: DataFrame, made_on: list, days: int = DAYS_AHEAD) -> DataFrame:
    """Forecasts made on each day of ``made_on`` from the lines dated up to then, for the ``days`` after it.

    ``daily`` holds ``units`` per ``sku`` and ``day``; missing days count as 0. Returns
    ``sku``, ``forecast_date`` and ``predicted_units`` for each SKU known by then.
    """
    made = F.array(*[F.lit(day) for day in made_on])
    known = daily.withColumn("made_on", F.explode(F.filter(made, lambda day: day >= F.col("day"))))
    # Whole weeks only, so that each weekday counts equally often.
    first = daily.agg(F.min("day")).scalar()
    weeks = F.greatest(F.lit(1), F.floor((F.datediff("made_on", first) + 1) / 7))
    age = F.datediff("made_on", "day")
    level_weeks = F.least(weeks, F.lit(LEVEL_WEEKS))

    def units_within(span):
        return F.sum(F.when(age < 7 * span, F.col("units")).otherwise(0))

    weekdays = known.groupBy("made_on", F.dayofweek("day").alias("weekday")).agg(
        F.sum("units").alias("ever"), units_within(level_weeks).alias("lately"),
        units_within(F.least(weeks, F.lit(WEEKDAY_WEEKS))).alias("usual"))
    # One row for each day in made_on.
    sales = weekdays.groupBy("made_on").agg(
        F.sum("ever").alias("ever"), (F.sum("lately") / F.first(level_weeks)).alias("per_week"),
        F.sum("usual").alias("usual"), F.map_from_entries(F.collect_list(F.struct("weekday", "usual"))).alias("by_weekday"))
    ahead = F.explode(F.sequence(F.date_add("made_on", 1), F.date_add("made_on", days)))
    of_day = F.try_divide(F.col("by_weekday")[F.dayofweek("forecast_date")], F.col("usual"))
    return (known.groupBy("made_on", "sku").agg(F.sum("units").alias("units"))
            .join(F.broadcast(sales), "made_on").withColumn("forecast_date", ahead)
            .select("sku", "forecast_date", F.coalesce(F.col("units") / F.col("ever") * F.col("per_week") * of_day, F.lit(0.0))
                    .alias("predicted_units")))


def purchase_forecast(silver: DataFrame, days: int = DAYS_AHEAD) -> DataFrame:
    """Units of each SKU on each of the next ``days`` days, and a test on the last ``days``.

    The test forecast knows no line of the days it covers and has their
    ``actual_units``, which are null for days to come. Without lines there are no rows.
    """
    daily = silver.groupBy("sku", F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units")).checkpoint()
    last, tested_from = daily.agg(F.max("day"), F.date_sub(F.max("day"), days)).first()
    actual = F.when(F.col("forecast_date") <= F.lit(last).cast("date"), F.coalesce("units", F.lit(0)))
    return (units_ahead(daily, [tested_from, last] if last else [F.lit(None).cast("date")], days)
            .join(daily.withColumnRenamed("day", "forecast_date"), ["sku", "forecast_date"], "left")
            .select("sku", "forecast_date", "predicted_units", actual.cast("long").alias("actual_units")))
