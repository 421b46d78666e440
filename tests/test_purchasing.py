"""Forecasts of units per SKU."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.operators.purchasing import purchase_forecast
from shelfline.plans.common import silver
from tests.lines import silver_rows

START = dt.date(2024, 1, 1)  # a Monday


def lines(spark, days, units=lambda day: 2):
    return silver_rows(spark, [(str(d), START + dt.timedelta(d), "S", "A" if d % 2 else "B", units(d), 1.0)
                               for d in days if units(d)])


def test_steady_sales_go_on_by_weekday(spark):
    # 28 days, 4 units on weekdays and none at weekends, each SKU on every other day.
    got = purchase_forecast(lines(spark, range(28), lambda d: 0 if d % 7 > 4 else 4)).toPandas()
    per_day = got.groupby("forecast_date").predicted_units.sum()
    assert len(per_day) == 28 and len(got) == 56
    for day, units in per_day.items():
        assert units == pytest.approx(0 if day.weekday() > 4 else 4)
    # The last line is of Friday the 26th, so the test covers the 14 days up to it.
    assert got[got.actual_units.notna()].forecast_date.max() == dt.date(2024, 1, 26)
    assert got.actual_units.sum() == 40


def test_the_tested_days_are_not_known(spark):
    def tested(df):
        rows = purchase_forecast(df).where("actual_units IS NOT NULL").collect()
        return {(r.sku, r.forecast_date): r.predicted_units for r in rows}
    assert tested(lines(spark, range(40))) == tested(lines(spark, range(40), lambda d: 2 if d < 26 else 900))


def test_few_or_no_lines(spark):
    assert purchase_forecast(silver_rows(spark, [])).isEmpty()
    assert purchase_forecast(lines(spark, [3])).count() == 14
    far = purchase_forecast(lines(spark, [0, 900])).where("actual_units IS NOT NULL").collect()
    assert {r.predicted_units for r in far} == {0.0}  # nothing was sold for over a year before


def test_beats_the_mean_of_each_sku(spark, sf001):
    clean = silver(spark, sf001)
    tested = purchase_forecast(clean).where("actual_units IS NOT NULL").toPandas()
    first = clean.agg(F.min("order_date")).first()[0]
    until = tested.forecast_date.min()
    sums = {r.sku: r.units for r in clean.where(F.col("order_date") < F.lit(until)).groupBy("sku")
            .agg(F.sum("quantity").alias("units")).collect()}
    tested["mean"] = tested.sku.map(sums) / (until - first).days

    def errors(column):
        totals = tested.groupby("forecast_date")[[column, "actual_units"]].sum()
        return (((tested[column] - tested.actual_units) ** 2).mean() ** 0.5,
                (totals[column] - totals.actual_units).abs().mean())
    assert set(tested.sku) == set(sums)
    assert all(ours < plain for ours, plain in zip(errors("predicted_units"), errors("mean")))
