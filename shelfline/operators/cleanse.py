"""Bronze -> Silver: type, normalise, rank duplicates and classify each line.

Every Bronze line gets exactly one outcome: it is kept in ``silver_sales`` or
it lands in ``silver_quarantine`` with the first rule it fails. The duplicate
rank ``rn`` is computed over *all* lines sharing a trimmed order id, valid or
not, so a valid later copy of an invalid first line is still a duplicate.

Scale notes
-----------
* The only shuffle is the one the duplicate rank needs: rows are hashed on
  the order id and sorted by arrival inside each id.
* Lines without an order id never need a rank, yet they would all share one
  window partition (a NULL key). They are spread over many partitions with a
  salt taken from the line's identity and its input split, so identical
  copies are bounded by one input split.
* Order ids with very many lines (a file landed over and over) are ranked by
  :func:`shelfline.operators.ranking.rank_within_key`, which splits a hot key
  over range partitions instead of sorting it in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.parsing import parse_order_date, parse_price, parse_quantity
from shelfline.functions.text import blank_to_null, normalize_code
from shelfline.operators.ranking import rank_within_key

# Arrival order of landed lines: the first line of an order id is the one
# that landed first, then by file name, then by line number.
ARRIVAL_ORDER = ("received_at", "source_file", "line_no")

# Columns of the two Silver tables, in output order.
SILVER_COLUMNS = (
    "order_id", "order_date", "store_id", "sku", "quantity", "unit_price", "revenue",
    "source_file", "line_no", "received_at", "_ingested_at", "_batch_id",
)
QUARANTINE_COLUMNS = (
    "order_id", "order_date", "store_id", "sku", "quantity", "unit_price",
    "source_file", "line_no", "received_at", "_ingested_at", "_batch_id",
    "rn", "rejection_reason",
)

# Rejection reasons in priority order; a line gets the first one it fails.
REJECTION_REASONS = (
    "missing_order_id",
    "unparseable_or_missing_date",
    "non_numeric_quantity",
    "non_positive_quantity",
    "invalid_price",
    "missing_store",
    "missing_sku",
    "duplicate_order_id",
)


def validation_rules() -> list[tuple[str, Column]]:
    """(reason, failing predicate) pairs over a typed line, in priority order."""
    c = F.col
    return [
        ("missing_order_id", c("order_id").isNull()),
        ("unparseable_or_missing_date", c("order_date").isNull()),
        ("non_numeric_quantity", c("quantity").isNull()),
        ("non_positive_quantity", c("quantity") <= 0),
        ("invalid_price", c("unit_price").isNull() | (c("unit_price") <= 0)),
        ("missing_store", c("store_id").isNull() | (c("store_id") == "")),
        ("missing_sku", c("sku").isNull() | (c("sku") == "")),
        ("duplicate_order_id", c("rn") > 1),
    ]


def rejection_reason(rules: list[tuple[str, Column]] | None = None) -> Column:
    """The first failing rule's name, or NULL for a clean line."""
    rules = rules if rules is not None else validation_rules()
    expr = None
    for reason, failing in rules:
        expr = F.when(failing, F.lit(reason)) if expr is None else expr.when(failing, F.lit(reason))
    return expr


def typed_values(lines: DataFrame) -> DataFrame:
    """Parse and normalise every landed field except the order id."""
    return lines.withColumns({
        "order_date": parse_order_date("order_date"),
        "store_id": normalize_code("store_id"),
        "sku": normalize_code("sku"),
        "quantity": parse_quantity("quantity"),
        "unit_price": parse_price("unit_price"),
    })


def typed_lines(bronze: DataFrame) -> DataFrame:
    """Typed and normalised view of Bronze lines; other columns pass through."""
    return typed_values(bronze.withColumn("order_id", blank_to_null("order_id")))


def classify(bronze: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Typed lines with their duplicate rank ``rn`` and ``rejection_reason``.

    ``hot_key_rows``: order ids with more lines than this are ranked by the
    skew-proof path; ``None`` uses the library default.
    """
    # Only the id is needed to rank; the other fields are parsed after the
    # rank's shuffle, so parsing runs at the shuffle's full parallelism even
    # when the landed files are few and large.
    keyed = bronze.withColumn("order_id", blank_to_null("order_id"))
    ranked = rank_within_key(keyed, key="order_id", order=list(ARRIVAL_ORDER),
                             out="rn", hot_key_rows=hot_key_rows)
    return typed_values(ranked).withColumn("rejection_reason", rejection_reason())


def silver_sales(classified: DataFrame) -> DataFrame:
    """Clean lines (no reason) with ``revenue = quantity * unit_price``."""
    return (classified.where(F.col("rejection_reason").isNull())
            .withColumn("revenue", F.col("quantity") * F.col("unit_price"))
            .select(*SILVER_COLUMNS))


def silver_quarantine(classified: DataFrame) -> DataFrame:
    """Every rejected line, typed, with its rank and reason."""
    return (classified.where(F.col("rejection_reason").isNotNull())
            .select(*QUARANTINE_COLUMNS))
