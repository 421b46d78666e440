"""Changes in monthly revenue and their causes."""

import datetime as dt

from pytest import approx

from shelfline.operators.revenue_causes import revenue_change_causes
from tests.lines import silver_rows

JAN, FEB, APR = dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 4, 9)


def test_each_cause_alone(spark):
    lines = silver_rows(spark, [
        ("1", JAN, "stays", "A", 2, 10.0), ("2", FEB, "stays", "A", 3, 12.0),  # one more unit, 2.0 dearer
        ("3", JAN, "stays", "B", 1, 5.0), ("4", FEB, "stays", "C", 1, 7.0),
        ("5", JAN, "goes", "A", 1, 100.0), ("6", FEB, "comes", "A", 1, 40.0),
        ("7", APR, "stays", "A", 1, 9.0)])
    got = {r.month: r for r in revenue_change_causes(lines).collect()}
    assert sorted(got) == [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)]
    assert tuple(got[dt.date(2024, 2, 1)])[1:] == approx((83.0, 125.0, 40.0, -100.0, 2.0, 10.0, 6.0))
    # March has no line, so all stores of April are gained.
    assert tuple(got[dt.date(2024, 4, 1)])[1:] == approx((9.0, 0.0, 9.0, 0.0, 0.0, 0.0, 0.0))


def test_no_lines_give_no_months(spark):
    assert revenue_change_causes(silver_rows(spark, [])).isEmpty()
