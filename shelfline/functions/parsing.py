"""Typed reads of landed text, returning NULL instead of failing.

Spark's casts are lenient in ways landed data must not be: they strip tabs,
accept exponents (``1e2``), Java suffixes (``1.5d``) and ``NaN``. Each parser
therefore checks the exact text shape with a regular expression first and
only then casts, so the accepted language is stated in one place.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import trim_spaces

# Accepted text shapes: year-month-day and day/month/year with one- or
# two-digit month and day, and plain signed decimals without exponent.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
SHORT_WHOLE_PATTERN = r"^[+-]?[0-9]{1,9}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(col: Column | str) -> Column:
    """Trimmed text as a date: ``yyyy-M-d`` first, then ``d/M/yyyy``.

    Impossible days (``31/02/2024``), trailing times and junk give NULL.
    """
    t = trim_spaces(_col(col))
    # A cast reads year-month-day several times faster than a date format does.
    turned = F.regexp_replace(t, "^([0-9]+)/([0-9]+)/([0-9]+)", "$3-$2-$1")
    return F.when(t.rlike(YMD_PATTERN), t.try_cast("date")).when(t.rlike(DMY_PATTERN), turned.try_cast("date"))


def parse_quantity(col: Column | str) -> Column:
    """Trimmed plain decimal text rounded half away from zero to an int.

    NULL when the text is not a plain decimal or the rounded value does not
    fit a 32-bit integer.
    """
    t = trim_spaces(_col(col))
    # Nearly all quantities are short whole numbers, which need no exact rounding.
    short = t.rlike(SHORT_WHOLE_PATTERN)
    # Whole part and first decimal decide; rounding a shortened decimal would round twice.
    whole = F.coalesce(F.nullif(F.regexp_extract(t, r"^[+-]?([0-9]*)", 1), F.lit("")), F.lit("0")).try_cast("decimal(38,0)")
    up = F.regexp_extract(t, r"\.([0-9])", 1).between("5", "9").cast("int")
    # All 38 digits may be taken, so the last step can go beyond them.
    size = F.try_add(whole, up)
    return F.when(short, t.try_cast("int")).when(t.rlike(DECIMAL_PATTERN), F.when(t.startswith("-"), -size).otherwise(size).try_cast("int"))


def parse_price(col: Column | str) -> Column:
    """Trimmed plain decimal text as a double; anything else is NULL.

    The pattern admits no ``NaN`` or infinity, and a number too large for a
    double is NULL too, so every parsed price is finite.
    """
    t = trim_spaces(_col(col))
    price = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(price) < float("inf")), price)
