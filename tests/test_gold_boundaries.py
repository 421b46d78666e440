"""Gold boundary cases: cutoff days, active window, weekday numbering."""

import datetime as dt

import pytest

from shelfline.operators import features, kpis
from tests.lines import silver_rows

d = dt.date
# Made-up clean lines for this test, placed on the cutoff and window edges.
ROWS = [
    ("B1", d(2024, 5, 1), "S1", "K1", 2, 10.0),
    ("B2", d(2024, 5, 16), "S1", "K1", 1, 10.0),
    ("B3", d(2024, 5, 1), "S2", "K2", 4, 5.0),
    ("B4", d(2024, 5, 17), "S2", "K2", 1, 5.0),
    ("B5", d(2024, 5, 31), "S3", "K1", 3, 10.0),
    ("B6", d(2024, 6, 30), "S4", "K2", 2, 5.0),
    ("B7", d(2024, 6, 30), "S4", "K2", 6, 5.0),
]


@pytest.fixture(scope="module")
def silver(spark):
    return silver_rows(spark, ROWS).cache()


def test_daily_kpis_and_moving_average(silver):
    daily = kpis.daily_kpis(silver).collect()
    assert [(r.revenue, r.orders, r.units, r.active_stores) for r in daily] == [
        (40.0, 2, 6, 2), (10.0, 1, 1, 1), (5.0, 1, 1, 1), (30.0, 1, 3, 1), (40.0, 2, 8, 1)]
    avg = [r.revenue_7d_avg for r in kpis.revenue_moving_avg(kpis.daily_kpis(silver)).collect()]
    assert avg == pytest.approx([40, 25, 55 / 3, 21.25, 25])


def test_active_stores_window_is_strict(silver):
    assert kpis.active_stores(silver).first().active_stores == 1


def test_top_skus(silver):
    assert [(r.sku, r.revenue, r.rank) for r in kpis.top_by_revenue(silver, "sku").collect()] == [
        ("K2", 65.0, 1), ("K1", 60.0, 2)]


def test_demand_weekday_is_sunday_zero(silver):
    rows = {(r.order_date, r.store_id): r for r in features.demand_features(silver).collect()}
    assert len(rows) == 6
    sunday = rows[(d(2024, 6, 30), "S4")]
    assert (sunday.units, sunday.day_of_week, sunday.day_of_month, sunday.month) == (8, 0, 30, 6)


def test_churn_features_use_only_lines_up_to_cutoff(silver):
    got = {r.store_id: r for r in features.churn_features(silver, 45).collect()}
    assert set(got) == {"S1", "S2"}
    s1, s2 = got["S1"], got["S2"]
    assert (s1.order_count, s1.lifetime_spend, s1.avg_basket_size, s1.days_since_last_order, s1.churned) == (2, 30.0, 15.0, 0, 1)
    assert (s2.order_count, s2.lifetime_spend, s2.avg_basket_size, s2.days_since_last_order, s2.churned) == (1, 20.0, 20.0, 15, 0)
    assert s1.asof == d(2024, 5, 16)


def test_scoring_set(silver):
    got = {r.store_id: (r.order_count, r.lifetime_spend, r.avg_basket_size, r.days_since_last_order)
           for r in features.churn_scoring_set(silver).collect()}
    assert got == {"S1": (2, 30.0, 15.0, 45), "S2": (2, 25.0, 12.5, 44),
                   "S3": (1, 30.0, 30.0, 30), "S4": (2, 40.0, 20.0, 0)}


def test_changing_later_lines_changes_only_the_label(spark, silver):
    later = silver_rows(spark, [r if r[1] <= d(2024, 5, 16) else (r[0], r[1], r[2], r[3], r[4] * 7, r[5] * 3)
                                for r in ROWS] + [("B9", d(2024, 6, 30), "S1", "K1", 5, 1.0)])
    before = {r.store_id: r for r in features.churn_features(silver, 45).collect()}
    after = {r.store_id: r for r in features.churn_features(later, 45).collect()}
    for store in before:
        b, a = before[store].asDict(), after[store].asDict()
        b.pop("churned"), a.pop("churned")
        assert a == b
    assert after["S1"].churned == 0 and before["S1"].churned == 1


def test_single_range_filter_and_totals(silver):
    daily = kpis.daily_kpis(silver)
    assert kpis.kpi_date_range(daily, None, d(2024, 5, 1)).count() == 5
    assert kpis.kpi_date_range(daily, d(2024, 5, 16), d(2024, 5, 31)).count() == 3
    assert kpis.kpi_date_range(daily, d(2024, 6, 1), d(2024, 5, 1)).count() == 0
    row = kpis.kpi_totals(daily, d(2024, 5, 16), d(2024, 5, 31)).first()
    assert (row.revenue, row.orders, row.days) == (45.0, 3, 3)
    empty = kpis.kpi_totals(daily, d(2025, 1, 1), d(2025, 2, 1)).first()
    assert (empty.revenue, empty.orders, empty.days) == (0.0, 0, 0)


def test_sketch_counts_meet_their_bound(spark, sf001):
    from pyspark.sql import functions as F
    from shelfline.plans.common import silver as silver_of
    s = silver_of(spark, sf001).cache()
    j = kpis.daily_kpis_approx(s).alias("a").join(kpis.daily_kpis(s).alias("e"), "order_date")
    exact, est = F.col("e.active_stores"), F.col("a.active_stores")
    bad = j.where(((exact < 100) & (est != exact)) | (F.abs(est - exact) > 0.05 * exact)
                  | (F.col("a.orders") != F.col("e.orders")) | (F.col("a.units") != F.col("e.units")))
    assert j.count() == kpis.daily_kpis(s).count() and bad.count() == 0


def test_range_series_restarts_at_the_range_start(spark, silver):
    # Made-up dashboard requests for this test: a range starting in a gap,
    # a reversed range and an open range.
    requests = spark.createDataFrame(
        [(1, d(2024, 5, 10), d(2024, 6, 30)), (2, d(2024, 6, 1), d(2024, 5, 1)), (3, None, d(2024, 5, 20))],
        "request_id bigint, range_start date, range_end date")
    daily = kpis.daily_kpis(silver)
    rows = kpis.kpi_range_series(daily, requests).orderBy("request_id", "order_date").collect()
    first = [(r.order_date, r.revenue_7d_avg) for r in rows if r.request_id == 1]
    assert [x for x, _ in first] == [d(2024, 5, 16), d(2024, 5, 17), d(2024, 5, 31), d(2024, 6, 30)]
    assert [y for _, y in first] == pytest.approx([10, 7.5, 15, 21.25])
    assert not [r for r in rows if r.request_id == 2]
    assert [r.revenue_7d_avg for r in rows if r.request_id == 3] == pytest.approx([40, 25, 55 / 3, 21.25, 25])
    totals = {r.request_id: (r.revenue, r.orders, r.days) for r in kpis.kpi_range_totals(daily, requests).collect()}
    assert totals == {1: (85.0, 5, 4), 2: (0.0, 0, 0), 3: (125.0, 7, 5)}


def test_amounts_and_dates_outside_a_range_leave_it_alone(spark):
    # Made-up lines for this test: a huge amount before the range and a date typed as the year 9999.
    silver = silver_rows(spark, [("H1", d(2024, 1, 1), "S1", "K1", 1, 1e20), ("H2", d(2024, 5, 1), "S1", "K1", 2, 10.0),
                                 ("H3", d(2024, 5, 3), "S1", "K1", 1, 40.0), ("H4", d(9999, 12, 31), "S1", "K1", 1, 5.0)])
    requests = spark.createDataFrame(
        [(1, d(2024, 4, 1), d(2024, 6, 1)), (1, d(2024, 4, 1), d(2024, 6, 1)), (2, d(2024, 5, 3), d(9999, 12, 31)),
         (3, d(2024, 5, 2), d(2024, 5, 2)), (4, d(2024, 5, 3), d(2024, 5, 3))],
        "request_id bigint, range_start date, range_end date")
    daily = kpis.daily_kpis(silver)
    totals = sorted(tuple(r) for r in kpis.kpi_range_totals(daily, requests).collect())
    assert totals == [(1, 60.0, 2, 2), (1, 60.0, 2, 2), (2, 45.0, 2, 2), (3, 0.0, 0, 0), (4, 40.0, 1, 1)]
    series = {tuple(r) for r in kpis.kpi_range_series(daily, requests).collect()}
    assert series == {(1, d(2024, 5, 1), 20.0, 20.0), (1, d(2024, 5, 3), 40.0, 30.0), (2, d(2024, 5, 3), 40.0, 40.0),
                      (2, d(9999, 12, 31), 5.0, 22.5), (4, d(2024, 5, 3), 40.0, 40.0)}


def test_snapshot_at_zero_is_the_scoring_set(silver):
    a = features.store_snapshot(silver, 0)
    b = features.churn_scoring_set(silver)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    later = features.store_snapshot(silver, 30).collect()
    assert all(r.asof == d(2024, 5, 31) for r in later)
    assert {r.store_id for r in later} == {"S1", "S2", "S3"}
