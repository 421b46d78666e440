"""Document fingerprints from closed syncmers.

A run of five words is an anchor when the smallest of its words' hashes lies at
one of its ends. That depends on the run alone and not on what surrounds it, so
passages that two documents share give the same anchors in both, wherever they
stand. The fingerprint lists all anchors in the order of the text, beside their
positions, so that even a short passage of a long text can be found and placed.
The part of anchors that two documents share tells how alike they are; a passage
counts the same wherever it stands.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.sources.tables import read_source

WORDS = 5
#: Stands before and after the text, below every hash, so that short texts have anchors too.
EDGE = -(2 ** 63)
ROWS_PER_GROUP, MAX_GROUPS, BORDERS_TOGETHER = 500, 16_384, 128


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def anchors(text: Column, words: int = WORDS) -> Column:
    """All anchors of a text in its order: ``mark``, 32 bits of hash, and ``at``, the number of the first word.

    Words count from 0; runs that begin before the text have numbers below.
    """
    edge = F.array(*[F.lit(EDGE)] * (words - 1))
    hashes = F.transform(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))

    def closed(run: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            rest = [F.get(run, i + n) for n in range(1, words)]
            return F.when(F.least(*rest[:-1]) >= F.least(first, rest[-1]),
                          F.struct(F.shiftrightunsigned(F.xxhash64(first, *rest), 32).alias("mark"), (i - (words - 1)).alias("at")))
        return F.array_compact(F.transform(F.slice(run, 1, F.size(run) - (words - 1)), anchor))

    return _let(F.concat(edge, hashes, edge), closed)


def fingerprint(found: Column) -> Column:
    """Marks of anchors as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(found["mark"], lambda a: F.lpad(F.lower(F.hex(a)), 8, "0")), "")


def likeness(one: Column, two: Column) -> Column:
    """The part of the different anchors of both documents that they share."""
    return F.size(F.array_intersect(one["mark"], two["mark"])) / F.size(F.array_union(one["mark"], two["mark"]))


def _places(docs: DataFrame, key: str) -> Column:
    """Number of a row's group by ascending key: groups of about equally many rows, however the keys are spread.

    Null keys have the group -1, and equal keys share one.
    """
    groups = min(math.ceil(docs.count() / ROWS_PER_GROUP), MAX_GROUPS)
    parts = [n / groups for n in range(1, groups)]
    found = docs.approxQuantile(key, parts, 1 / (4 * groups)) if parts else []
    borders = sorted({min(max(int(border), -(2 ** 63)), 2 ** 63 - 1) for border in found})
    if not borders:
        return F.when(F.col(key).isNull(), -1).otherwise(0)

    def listed(numbers: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")

    def below(numbers: Column) -> Column:
        return F.size(F.filter(numbers, lambda border: border < F.col(key)))

    # First among every 128th border, then among those between two of them.
    start = F.greatest(below(listed(borders[::BORDERS_TOGETHER])) - 1, F.lit(0)) * BORDERS_TOGETHER
    return F.when(F.col(key).isNull(), -1).otherwise(start + below(F.slice(listed(borders), start + 1, BORDERS_TOGETHER)))


def with_next(docs: DataFrame, carried: list[str], *, key: str = "doc_id") -> DataFrame:
    """Add to each document the columns ``carried`` of the next one by descending key, as ``next_<name>``.

    The first follows the last. Null keys come last; equal keys follow each other.
    Documents are cut into groups of like size by key, and each group borrows the first
    document of the one that follows, so no task sorts them all.
    """
    group = _places(docs, key)
    # At most MAX_GROUPS + 1 rows: the first key of each group and the group before it.
    firsts = docs.groupBy(group.alias("_of")).agg(F.max(key).alias("_first"))
    order = Window.orderBy(F.desc("_of"))
    firsts = firsts.withColumn("_lender", F.coalesce(F.lag("_of").over(order), F.min("_of").over(Window.partitionBy())))
    lent = docs.withColumn("_group", group).join(
        F.broadcast(firsts), (F.col("_group") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_first")), "left")
    places = F.array_compact(F.array(F.struct(F.col("_group").alias("at"), F.lit(False).alias("borrowed")),
                                     F.when(F.col("_lender").isNotNull(),
                                            F.struct(F.col("_lender").alias("at"), F.lit(True).alias("borrowed")))))
    placed = lent.withColumn("_place", F.explode(places)).select(*docs.columns, "_place.*")
    following = Window.partitionBy("at").orderBy("borrowed", F.desc_nulls_last(key), *carried)
    return (placed.withColumns({f"next_{name}": F.lead(name).over(following) for name in carried})
            .where("NOT borrowed").drop("at", "borrowed"))


def edited(text: Column, following: Column) -> Column:
    """``text`` with its second half replaced by as much of the start of another."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of each document and how it stands up to an edit of half the text.

    Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``positions``,
    ``edited_fingerprint``, ``edited_positions``, ``near_edited`` and ``near_next``,
    a row per row of ``docs``. Positions are those of the anchors, in words. A null text counts as empty. Equal texts have equal fingerprints,
    and the empty text has one as well. ``key`` is an integer.
    """
    plain = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    paired = with_next(plain, ["text"], key="id").withColumn("edited", edited(F.col("text"), F.col("next_text")))
    found = paired.select("id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                          *[anchors(F.col(name)).alias(name) for name in ("text", "edited", "next_text")])
    return found.select(
        F.col("id").alias(key), "n_chars", "edited_sha256",
        fingerprint(F.col("text")).alias("fingerprint"), F.col("text.at").alias("positions"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"), F.col("edited.at").alias("edited_positions"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("next_text")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprints(read_source(spark, folder, "documents"))
