"""Column expressions shared by the operators (no I/O, no actions)."""

from shelfline.functions.text import blank_to_null, normalize_code, trim_spaces
from shelfline.functions.parsing import parse_order_date, parse_price, parse_quantity
from shelfline.functions.calendar import day_of_week_sunday0

__all__ = [
    "blank_to_null",
    "normalize_code",
    "trim_spaces",
    "parse_order_date",
    "parse_price",
    "parse_quantity",
    "day_of_week_sunday0",
]
