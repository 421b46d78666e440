"""Deliberate corruption of a clean sales table, for testing cleansing at scale.

Each row draws a bucket from a seeded hash of its key, so the corruption is
a pure function of the data and the seed: re-running gives the same rows and
no randomness crosses a shuffle. Buckets are split into disjoint ranges, one
per defect, so a row carries at most one defect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Defect shares in percent of rows, in bucket order: five defects the
# cleansing rules reject, then two it repairs.
DEFECT_SHARES = (
    ("negated_quantity", 2.0),
    ("empty_order_date", 2.0),
    ("junk_order_date", 2.0),
    ("text_quantity", 2.0),
    ("zero_price", 2.0),
    ("day_first_date", 20.0),
    ("messy_sku", 20.0),
)
# Reason the cleansing rules give each rejecting defect.
EXPECTED_REASON = {
    "negated_quantity": "non_positive_quantity",
    "empty_order_date": "unparseable_or_missing_date",
    "junk_order_date": "unparseable_or_missing_date",
    "text_quantity": "non_numeric_quantity",
    "zero_price": "invalid_price",
}
TEXT_COLUMNS = ("order_id", "order_date", "store_id", "sku", "quantity", "unit_price")
_RESOLUTION = 10_000


def _bucket(key: str, seed: int):
    """Uniform value in [0, 100) from the key and the seed."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_RESOLUTION)) / (_RESOLUTION / 100.0)


def inject_defects(clean: DataFrame, key: str = "order_id", seed: int = 42,
                   shares: tuple[tuple[str, float], ...] = DEFECT_SHARES) -> DataFrame:
    """The six text columns with at most one defect per row, and its name."""
    b = _bucket(key, seed)
    defect = None
    low = 0.0
    for name, share in shares:
        cond = (b >= low) & (b < low + share)
        defect = F.when(cond, F.lit(name)) if defect is None else defect.when(cond, F.lit(name))
        low += share
    d = F.col("defect")
    date_text = F.col("order_date")
    day_first = F.date_format(F.to_date(date_text, "yyyy-MM-dd"), "dd/MM/yyyy")
    return (clean.select(*TEXT_COLUMNS).withColumn("defect", defect)
            .withColumns({
                "quantity": F.when(d == "negated_quantity", F.concat(F.lit("-"), F.col("quantity")))
                             .when(d == "text_quantity", F.lit("abc"))
                             .otherwise(F.col("quantity")),
                "order_date": F.when(d == "empty_order_date", F.lit(""))
                               .when(d == "junk_order_date", F.lit("not-a-date"))
                               .when(d == "day_first_date", day_first)
                               .otherwise(date_text),
                "unit_price": F.when(d == "zero_price", F.lit("0")).otherwise(F.col("unit_price")),
                "sku": F.when(d == "messy_sku", F.concat(F.lit("  "), F.lower("sku"), F.lit(" ")))
                        .otherwise(F.col("sku")),
            }))


def inject_duplicates(raw: DataFrame, key: str = "order_id", seed: int = 42,
                      percent: float = 1.0) -> DataFrame:
    """All rows with ``copy`` 0, plus an identical ``copy`` 1 of ~``percent``% of them.

    The picked rows are read once: a generator emits one or two copies per
    row, so no second scan or union is needed.
    """
    picked = _bucket(key, seed + 1) < F.lit(percent)
    copies = F.when(picked, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return raw.withColumn("copy", F.explode(copies))
