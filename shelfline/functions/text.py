"""Text clean-up expressions.

Spark's ``trim`` removes the ASCII space (U+0020) only, which is exactly the
rule for landed text: tabs and no-break spaces are data, not padding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; other white space stays."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, with the empty string turned into NULL; case is kept."""
    trimmed = trim_spaces(col)
    return F.when(trimmed != F.lit(""), trimmed)


def normalize_code(col: Column | str) -> Column:
    """Store and SKU codes: trimmed and upper-cased; a blank stays ``''``."""
    return F.upper(trim_spaces(col))
