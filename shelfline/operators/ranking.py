"""Exact 1-based rank of rows within a key, robust to skewed keys.

``row_number`` over a window hashes every row of a key into one task. That is
the right plan for ordinary keys, but a key that holds a large share of the
rows (or the NULL key) would be sorted by a single task. This module routes:

* NULL keys: no rank is needed (the output is NULL); the rows are spread over
  ``null_salt_buckets`` window partitions by a hash of their content and
  input split, so even identical NULL-key rows stay bounded per task.
* Hot keys, found on a seeded sample: ranked like Spark's ``zipWithIndex``.
  Their rows are range-partitioned on (key, order..., tie-break) so one key
  spans many tasks, sorted inside each task, and numbered by position plus
  the row count of the same key in all earlier partitions. Hot keys are a
  table, never a list, so there is no limit on their number.
* All other keys: the plain window.

Every path gives the exact rank; routing only changes the physical plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key with more rows than this is ranked by the range-partitioned path.
DEFAULT_HOT_KEY_ROWS = 5_000_000
# A global order over at most this many rows is one window task.
SMALL_GLOBAL_ROWS = 2_000_000
NULL_SALT_BUCKETS = 1024

_SALT = "__rank_salt"
_TIE = "__rank_tie"
_PID = "__rank_pid"
_POS = "__rank_pos"


def _window_rank(df: DataFrame, key: str, order: list[str], out: str,
                 null_salt_buckets: int) -> DataFrame:
    identity = [F.col(c) for c in order] + [F.spark_partition_id()]
    salted = df.withColumn(
        _SALT,
        F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*identity), F.lit(null_salt_buckets)))
        .otherwise(F.lit(0).cast("long")),
    )
    w = Window.partitionBy(key, _SALT).orderBy(*order)
    return (salted.withColumn(out, F.when(F.col(key).isNotNull(),
                                          F.row_number().over(w).cast("long")))
            .drop(_SALT))


def _hot_keys(df: DataFrame, key: str, hot_key_rows: int) -> DataFrame | None:
    # No key can hold more rows than the whole input; counting prunes every
    # column, so small inputs skip the sampling pass.
    if df.select(F.lit(1)).count() <= hot_key_rows:
        return None
    fraction = 1.0 if hot_key_rows < 100_000 else min(1.0, 200_000 / hot_key_rows)
    sampled = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        sampled = sampled.sample(fraction=fraction, seed=17)
    threshold = max(1.0, hot_key_rows * fraction * (0.5 if fraction < 1.0 else 1.0))
    hot = sampled.groupBy(key).count().where(F.col("count") > threshold).select(key).checkpoint(eager=True)
    return None if hot.isEmpty() else hot


def _range_rank(hot: DataFrame, key: str, order: list[str], out: str,
                partitions: int) -> DataFrame:
    sort_cols = [key, *order, _TIE]
    laid_out = (hot.withColumn(_TIE, F.monotonically_increasing_id())
                .repartitionByRange(partitions, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_POS, F.monotonically_increasing_id()
                            - F.shiftleft(F.col(_PID).cast("long"), 33))
                # Positions must not move between the two uses below.
                .checkpoint(eager=True))
    per_part = laid_out.groupBy(_PID, key).agg(F.min(_POS).alias("__first"),
                                               F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return (laid_out.join(offsets.select(_PID, key, "__first", "__offset"), [_PID, key])
            .withColumn(out, (F.col(_POS) - F.col("__first") + 1 + F.col("__offset")).cast("long"))
            .drop(_TIE, _PID, _POS, "__first", "__offset"))


def rank_within_key(df: DataFrame, key: str, order: list[str], out: str,
                    hot_key_rows: int | None = None,
                    null_salt_buckets: int = NULL_SALT_BUCKETS) -> DataFrame:
    """Add ``out``: the 1-based position of each row among rows of its key.

    Rows are ordered by ``order``; rows equal in ``order`` get distinct,
    consecutive ranks in an unspecified order. NULL keys get a NULL rank.
    ``hot_key_rows=0`` skips hot-key detection (plain window only).
    """
    hot_key_rows = DEFAULT_HOT_KEY_ROWS if hot_key_rows is None else hot_key_rows
    hot = _hot_keys(df, key, hot_key_rows) if hot_key_rows > 0 else None
    if hot is None:
        return _window_rank(df, key, order, out, null_salt_buckets)
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows without a key match no hot key and stay with the cold ones.
    cold = _window_rank(df.join(hot, key, "left_anti"), key, order, out, null_salt_buckets)
    warm = _range_rank(df.join(hot, key, "left_semi"), key, order, out, partitions)
    return cold.unionByName(warm).select(*df.columns, out)


def global_rank(df: DataFrame, order: list, out: str,
                partitions: int | None = None,
                small_rows: int = SMALL_GLOBAL_ROWS) -> DataFrame:
    """Add ``out``: the 1-based position of each row in the order ``order``.

    Inputs proven small by a count use one ordered window. Larger ones would
    sort everything in one task that way; instead this range-partitions the sort instead and offsets each partition by the row
    counts of the partitions before it. Rows equal in ``order`` get distinct
    consecutive positions in an unspecified order.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Several passes follow (count, then sample and sort); compute the input
    # once into the checkpoint folder instead of re-running its plan.
    df = df.checkpoint(eager=True)
    if df.count() <= small_rows:
        # The count bounds the single task's work; no layout to pin down.
        w = Window.orderBy(*order_cols)
        return df.withColumn(out, F.row_number().over(w).cast("long"))
    laid_out = (df.withColumn(_TIE, F.monotonically_increasing_id())
                .repartitionByRange(partitions, *order_cols, F.col(_TIE))
                .sortWithinPartitions(*order_cols, F.col(_TIE))
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_POS, F.monotonically_increasing_id()
                            - F.shiftleft(F.col(_PID).cast("long"), 33))
                .checkpoint(eager=True))
    sizes = laid_out.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (laid_out.join(F.broadcast(offsets), _PID)
            .withColumn(out, (F.col(_POS) + 1 + F.col("__offset")).cast("long"))
            .drop(_TIE, _PID, _POS, "__offset"))
