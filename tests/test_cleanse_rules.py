"""Hand-worked validation cases for typing, ranking and the rejection rules."""

import datetime as dt

import pytest

from shelfline.operators.cleanse import classify, silver_quarantine, silver_sales
from shelfline.sources.bronze import audit_columns
from tests.lines import raw_lines

D = dt.date(2024, 1, 5)

# Made-up landed lines, deliberately dirty, for this test:
# (order_id, order_date, store_id, sku, quantity, unit_price), expected reason.
CASES = [
    (("A1", "2024-01-05", "S1", "K1", "2", "10.50"), None),
    ((" A2 ", "05/01/2024", " s1 ", "  k7 ", "3", "4"), None),
    ((" ", "2024-01-05", "S1", "K1", "1", "1"), "missing_order_id"),
    (("A4", None, "S1", "K1", "1", "1"), "unparseable_or_missing_date"),
    (("A5", "not-a-date", "S1", "K1", "abc", "1"), "unparseable_or_missing_date"),
    (("A6", "31/02/2024", "S1", "K1", "1", "1"), "unparseable_or_missing_date"),
    (("A7", "2024-01-05", "S1", "K1", "abc", "1"), "non_numeric_quantity"),
    (("A8", "2024-01-05", "S1", "K1", "2147483648", "1"), "non_numeric_quantity"),
    (("A9", "2024-01-05", "S1", "K1", "0", "1"), "non_positive_quantity"),
    (("A10", "2024-01-05", "S1", "K1", "-3", "0"), "non_positive_quantity"),
    (("A11", "2024-01-05", "S1", "K1", "1", "0"), "invalid_price"),
    (("A12", "2024-01-05", "S1", "K1", "1", None), "invalid_price"),
    (("A13", "2024-01-05", " ", "K1", "1", "1"), "missing_store"),
    (("A14", "2024-01-05", "S1", None, "1", "1"), "missing_sku"),
    (("A1", "2024-01-06", "S2", "K2", "9", "9"), "duplicate_order_id"),
    (("A7", "2024-01-05", "S1", "K1", "1", "1"), "duplicate_order_id"),
    (("a1", "2024-01-05", "S1", "K1", "1", "1"), None),
    (("A18", "2024-1-5", "S1", "K1", "1", "1"), None),
    (("A19", "2024-01-05", "S1", "K1", "1.5", "1"), None),
    (("A20", "2024-01-05", "S1", "K1", "1", "NaN"), "invalid_price"),
    (("A21", "2024-01-05 00:00:00", "S1", "K1", "1", "1"), "unparseable_or_missing_date"),
    (("A22", "2024-01-05", "S1", "K1", "\t4", "1"), "non_numeric_quantity"),
    (("A23", "2024-01-05", "S1", "K1", "1e2", "1"), "non_numeric_quantity"),
    (("A24", "2024-01-05", "S1", "K1", "2.5", "₹245.10"), "invalid_price"),
    (("A25", "2024-01-05", "S1", "K1", " 7 ", "-1"), "invalid_price"),
    (("A26", "2024-01-05", "S1", "K1", "-2.5", "1"), "non_positive_quantity"),
    (("A27", "2024-01-05", "S1", "K1", "1", "Infinity"), "invalid_price"),
    (("A28", "2024-01-05", "S1", "K1", "2147483647.4", "1"), None),
]


@pytest.fixture(scope="module")
def classified(spark):
    raw = raw_lines(spark, [c[0] for c in CASES])
    return classify(audit_columns(raw), hot_key_rows=0).cache()


def test_first_failed_rule(classified):
    got = {r.line_no: r.rejection_reason for r in classified.select("line_no", "rejection_reason").collect()}
    for i, (_, want) in enumerate(CASES, start=1):
        assert got[i] == want, f"line {i}: {CASES[i - 1][0]}"


def test_typed_values_of_clean_lines(classified):
    rows = {r.line_no: r for r in silver_sales(classified).collect()}
    assert rows[1].revenue == pytest.approx(21.0)
    assert (rows[2].order_id, rows[2].order_date, rows[2].store_id, rows[2].sku) == ("A2", D, "S1", "K7")
    assert rows[18].order_date == D
    assert rows[19].quantity == 2
    assert rows[28].quantity == 2147483647


def test_rank_counts_invalid_lines_and_nulls(classified):
    q = {r.line_no: r for r in silver_quarantine(classified).collect()}
    assert q[15].rn == 2 and q[16].rn == 2
    assert q[3].rn is None
    assert q[7].rn == 1


def test_rounding_is_half_away_from_zero(spark):
    from shelfline.functions.parsing import parse_quantity
    df = spark.createDataFrame([(v,) for v in ["0.5", "1.5", "2.5", "-2.5", "7.49", "+3", "1.", ".5", "9" * 38 + ".9"]], "q string")
    got = [r[0] for r in df.select(parse_quantity("q")).collect()]
    assert got == [1, 2, 3, -3, 7, 3, 1, 1, None]


def test_dates_are_read_in_both_orders_and_must_exist(spark):
    from shelfline.functions.parsing import parse_order_date
    given = ["2024-02-29", " 2024-3-1 ", "29/2/2024", "1/12/2023", "2023-02-29", "31/04/2024", "1/13/2024", "2024-13-01", "05/01/24", "2024-01-05T00"]
    got = [str(r[0]) for r in spark.createDataFrame([(v,) for v in given], "d string").select(parse_order_date("d")).collect()]
    assert got == ["2024-02-29", "2024-03-01", "2024-02-29", "2023-12-01", *["None"] * 6]
