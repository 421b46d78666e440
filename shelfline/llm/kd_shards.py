"""Shards of near-equal bytes that keep alike documents together: a k-d tree.

The whole table is one box. Every box that still covers several shards is cut
across its widest metadata dimension at the weighted median, or at the nearest
fraction when it covers an odd number of shards. All boxes of a level are cut
at once, by Spark aggregations over a slim table of positions and bytes.

A position is 20 bits of the dimension and 20 bits of the document's hash, so
a value that many documents share, or even all of them, can still be cut
anywhere. The cut is found digit by digit from histograms; only those counts
are ever brought together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.workspace import Workspace
from shelfline.sources.tables import read_source

DIGIT_BITS = 10
DIGITS = 4
VALUE_STEPS = 1 << 20
ROWS_PER_SLOT_GROUP = 100_000
#: Bytes that a stored document takes besides its text.
RECORD_BYTES = 8


def leading_bytes(text: Column) -> Column:
    """A number that orders strings by their first six bytes; null for null."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")


def _positions(docs: DataFrame, key: str, dimensions: list[str]) -> dict[str, Column]:
    """Scale every dimension over its own range; null lies at the low end."""
    # One row: the ends of each dimension.
    ends = docs.agg(*[f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]).first()
    spread = F.pmod(F.xxhash64(F.lit(11), F.col(key)), F.lit(VALUE_STEPS))

    def position(d: str) -> Column:
        low, high = ends[f"low_{d}"], ends[f"high_{d}"]
        scaled = (F.col(d) - low) / (high - low) if low is not None and high > low else F.lit(0.0)
        return F.floor(F.coalesce(scaled, F.lit(0.0)) * (VALUE_STEPS - 1)).cast("long") * VALUE_STEPS + spread

    return {f"at_{d}": position(d) for d in dimensions}


def _cut(boxes: DataFrame, dimensions: list[str]) -> DataFrame:
    """Cut each box that covers several shards in two."""
    widths = [F.max(f"at_{d}") - F.min(f"at_{d}") for d in dimensions]
    cuts = (boxes.where("covers > 1").groupBy("first", "covers")
            .agg(F.sum("bytes").alias("total"), F.greatest(*widths, F.lit(0)).alias("width"),
                 *[w.alias(f"width_{d}") for w, d in zip(widths, dimensions)])
            .select("first", "covers",
                    F.coalesce(*[F.when(F.col(f"width_{d}") == F.col("width"), F.lit(d))
                                 for d in dimensions]).alias("widest"),
                    F.floor(F.col("covers") / 2).cast("int").alias("left"),
                    (F.col("total") * F.floor(F.col("covers") / 2) / F.col("covers")).alias("wanted"),
                    F.lit(0).cast("long").alias("prefix")))
    at = F.coalesce(*[F.when(F.col("widest") == d, F.col(f"at_{d}")) for d in dimensions])
    for digit in reversed(range(DIGITS)):
        low = digit * DIGIT_BITS
        here = (boxes.join(cuts, ["first", "covers"])
                .where(F.shiftright(at, low + DIGIT_BITS) == F.col("prefix"))
                .groupBy("first", "covers", "widest", "left", "wanted", F.shiftright(at, low).alias("prefix"))
                .agg(F.sum("bytes").alias("bytes")))
        running = Window.partitionBy("first").orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)
        # The last digit at which the wanted bytes aren't reached yet.
        cuts = (here.withColumn("before", F.coalesce(F.sum("bytes").over(running), F.lit(0)))
                .where((F.col("before") == 0) | (F.col("before") < F.col("wanted")))
                .groupBy("first", "covers", "widest", "left")
                .agg(F.max_by("prefix", "prefix").alias("prefix"),
                     F.max_by(F.col("wanted") - F.col("before"), "prefix").alias("wanted")))
    is_left = at < F.col("prefix")
    return (boxes.join(cuts.drop("wanted"), ["first", "covers"], "left")
            .withColumn("moved", F.when(~is_left, F.col("left")).otherwise(0))
            .withColumn("kept", F.when(F.col("left").isNull(), F.col("covers"))
                        .when(is_left, F.col("left")).otherwise(F.col("covers") - F.col("left")))
            .select(*[c for c in boxes.columns if c not in ("first", "covers")],
                    (F.col("first") + F.coalesce("moved", F.lit(0))).cast("int").alias("first"),
                    F.col("kept").cast("int").alias("covers")))


def _slots(sharded: DataFrame, key: str, rows: int) -> DataFrame:
    """Number the documents of each shard without gaps, a group of rows at a time."""
    groups = max(1, math.ceil(rows / ROWS_PER_SLOT_GROUP))
    grouped = sharded.withColumn("_group", F.pmod(F.xxhash64(F.lit(12), F.col(key)), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grouped.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    place = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(key))
    return (grouped.withColumn("_place", place).join(starts, ["shard", "_group"])
            .withColumn("slot", (F.col("_start") + F.col("_place") - 1).cast("long"))
            .drop("_group", "_start", "_place"))


def kd_shards(docs: DataFrame, dimensions: dict[str, Column], *, key: str = "doc_id",
              size: str = "size", shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless in its shard) to ``docs``.

    Give the number of shards, or the bytes that one should reach. ``dimensions``
    names numeric columns or expressions; a null lies at their low end, and a
    dimension without any value never counts as wide. Documents that agree in
    everything, even a hot group of copies, may be cut apart. Rows with equal
    keys stay together. Null sizes count as 0. An empty table stays empty.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    work = Workspace(docs.sparkSession)
    names = [f"dim{i}" for i in range(len(dimensions))]
    carried = [c for c in docs.columns if c != key]
    slim = work.keep(docs.select(F.col(key).alias("_id"), *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carried)],
                                 F.coalesce(F.col(size), F.lit(0)).cast("long").alias("bytes"),
                                 *[d.cast("double").alias(n) for n, d in zip(names, dimensions.values())]), "measured")
    rows, total = slim.agg(F.count(F.lit(1)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    shards = shards or max(1, math.ceil(total / target_bytes))
    boxes = slim.withColumns(_positions(slim, "_id", names)).select(
        "_id", *[f"_c{i}" for i in range(len(carried))], "bytes", *[f"at_{n}" for n in names],
        F.lit(0).alias("first"), F.lit(shards).alias("covers"))
    for level in range(math.ceil(math.log2(shards))):
        boxes = work.keep(_cut(boxes, names), f"level{level}")
        if level:
            work.drop(f"level{level - 1}")
    out = _slots(boxes.withColumnRenamed("first", "shard"), "_id", rows)
    return out.select(F.col("_id").alias(key), *[F.col(f"_c{i}").alias(c) for i, c in enumerate(carried)], "shard", "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Spread all documents over shards of near-equal bytes by length, source and language."""
    docs = read_source(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES
    measured = docs.select("doc_id", size.alias("size"), "source", "lang",
                           F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).alias("text_crc32"))
    placed = kd_shards(measured, {"length": F.log("size"), "source": leading_bytes(F.col("source")),
                                  "language": leading_bytes(F.col("lang"))}, shards=shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source", "lang")
