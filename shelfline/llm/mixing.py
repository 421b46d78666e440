"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of a word budget. Where the share exceeds the source,
every document is first repeated a certain whole number of times. The rest of
the share is a fixed-size sample without replacement: documents are ranked by
random odds divided by their inclusion odds, and the lowest ranks are taken
until the share is filled. The random odds come from a hash of the document's
id, so a rerun takes the same documents whatever the partitioning.

No source is ever sorted as a whole. A histogram of the ranking variable finds
the bin in which a source's share fills up; earlier bins are taken in full and
only the documents of that one bin are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.workspace import Workspace
from shelfline.sources.tables import read_source

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
RANK_BINS = 4096
#: Documents of this many words have half the inclusion odds of very long ones.
HALF_ODDS_WORDS = 50


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str, size: str, weight: Column,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the total of all sizes out by weight, at most ``max_repeats`` times a source.

    What a full source cannot take goes to the others by weight. Filling sources
    in the order in which they run full, the common level per unit of weight is
    the highest that any number of full sources leaves for the rest.

    ``sizes`` has a row per source, so the ordering below is over the catalogue
    of sources and not over documents.
    """
    filling = Window.orderBy(F.col("_ceiling") / F.col("_weight"), F.col(source).asc_nulls_last())
    before = F.coalesce(F.sum("_ceiling").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes
            .withColumns({"_weight": weight.cast("double"), "_ceiling": F.col(size) * max_repeats})
            .withColumn("_level", (F.sum(size).over(everything) - before) / open_weight)
            .withColumn("target", F.least(F.col("_ceiling").cast("double"),
                                          F.max("_level").over(everything) * F.col("_weight")))
            .drop("_weight", "_ceiling", "_level"))


def mix_sources(docs: DataFrame, weight: Column, *, key: str = "doc_id", source: str = "source",
                size: str = "size", odds: str = "odds", max_repeats: int = MAX_REPEATS,
                seed: int = 20_000_003) -> DataFrame:
    """Number of copies of each document in the mix.

    ``docs`` needs the four named columns: ``size`` counts the words, ``odds``
    scales a document's inclusion odds within its source (0: never sampled).
    ``weight`` is evaluated on a row per source with ``source`` and its total
    ``source_size``. Returns ``key``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies``, a row for each row of ``docs``.

    A null source is a source of its own. Empty documents are never taken. Rows
    with equal keys have equal ranks and are taken one by one. An empty table
    gives an empty table. Other columns of ``docs`` are ignored.
    """
    work = Workspace(docs.sparkSession)
    slim = work.keep(docs.select(F.col(key).alias("_key"), F.col(source).alias("_source"),
                                 F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
                                 F.coalesce(F.col(odds), F.lit(0.0)).cast("double").alias("_odds")), "documents")
    per_source = (slim.groupBy(F.col("_source").alias(source))
                  .agg(F.sum("_size").alias("source_size")))
    repeats = F.try_divide("target", "source_size")  # null for a source without words
    targets = work.keep(
        source_targets(per_source, source, "source_size", weight, max_repeats)
        .withColumn("_whole", F.coalesce(F.floor(repeats), F.lit(0)).cast("long"))
        .withColumn("_share", F.coalesce(repeats - F.col("_whole"), F.lit(0.0)))
        .withColumn("_open", F.col("target") - F.col("_whole") * F.col("source_size")), "targets")

    # A uniform number strictly between 0 and 1 from 52 bits of the key's hash.
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_key")), 12) + 0.5) / F.lit(2.0 ** 52)
    inclusion_odds = F.col("_odds") * F.col("_share") / (1 - F.col("_share"))
    rank = chance / (1 - chance) / inclusion_odds
    ranked = (slim.join(targets, slim["_source"].eqNullSafe(targets[source])).drop("_source")
              .withColumn("_rank", F.when((F.col("_size") > 0) & (inclusion_odds > 0), rank))
              .withColumn("_bin", F.floor(F.col("_rank") / (1 + F.col("_rank")) * RANK_BINS)))
    running = (Window.partitionBy(source).orderBy("_bin")
               .rowsBetween(Window.unboundedPreceding, -1))
    bins = (ranked.where("_bin IS NOT NULL").groupBy(source, "_bin")
            .agg(F.sum("_size").alias("_words"), F.first("_open").alias("_bin_open"))
            .withColumn("_before", F.coalesce(F.sum("_words").over(running), F.lit(0))))
    last = work.keep(bins.where(F.col("_before") < F.col("_bin_open")).groupBy(F.col(source).alias("_last_of"))
                     .agg(F.max("_bin").alias("_last_bin"), F.max("_before").alias("_last_before")), "last_bins")

    placed = ranked.join(last, F.col(source).eqNullSafe(F.col("_last_of")), "left")
    in_order = (Window.partitionBy(source).orderBy("_rank", "_key")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    midpoint = F.col("_last_before") + F.sum("_size").over(in_order) - F.col("_size") / 2
    on_edge = F.coalesce(F.col("_bin") == F.col("_last_bin"), F.lit(False))
    edge = placed.where(on_edge).withColumn("_sampled", midpoint <= F.col("_open"))
    rest = placed.where(~on_edge).withColumn(
        "_sampled", F.coalesce(F.col("_bin") < F.col("_last_bin"), F.lit(False)))
    return edge.unionByName(rest).select(
        F.col("_key").alias(key), source, F.col("_size").alias("size"), "source_size", "target",
        F.when(F.col("_size") > 0, F.col("_whole") + F.col("_sampled").cast("long"))
        .otherwise(0).alias("copies"))


def rotating_weight(source: str = "source") -> Column:
    """Weights 1, 2, 3, 1, ... over the sources in code-point order, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return (place - 1) % 3 + 1


def measured(docs: DataFrame) -> DataFrame:
    """Documents with their words and odds: a scrap is seldom worth one more pass."""
    size = word_count(F.col("text"))
    return docs.select("doc_id", "source", size.alias("size")).withColumn(
        "odds", F.col("size") / (F.col("size") + HALF_ODDS_WORDS))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    mixed = mix_sources(measured(read_source(spark, folder, "documents")), rotating_weight())
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("size") * F.col("copies")).alias("taken"))
