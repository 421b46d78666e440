"""Prepare a training corpus from raw documents, stage by stage.

Bad documents go first, then all but one of each group of near duplicates, so
that later stages work on less. Personal data is replaced before the sources
are mixed to their weights, and the mix is turned into pieces at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.jaccard_join import jaccard_classes
from shelfline.llm.mixing import measured, mix_sources, rotating_weight
from shelfline.llm.piece_sampling import model_path, sample_pieces
from shelfline.llm.pseudonyms import session_key, with_pseudonyms
from shelfline.llm.site_quality import rate_documents
from shelfline.llm.workspace import Workspace
from shelfline.sources.tables import read_source


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return rate_documents(docs, folder, carry=tuple(docs.columns)).where("judged.keep").drop("judged")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Documents without an id can't stand for a group and stay.
    """
    work = Workspace(spark)
    classes = jaccard_classes(docs)
    doubles = work.keep(classes.where("doc_id != class_id").select("doc_id").distinct(), "doubles")
    repeated = work.keep(classes.where("copies > 1 AND doc_id = class_id").groupBy("doc_id").count()
                         .where("count > 1").select("doc_id"), "repeated")
    kept = docs.join(doubles, "doc_id", "left_anti")
    if not repeated.isEmpty():  # rows that occur again under the same id
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def hide_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with pseudonyms for personal data."""
    hidden = with_pseudonyms(docs, session_key(spark), count="_replaced")
    return hidden.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_sources(measured(docs), rotating_weight())
    copies = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled SentencePiece ids of each document."""
    return sample_pieces(docs, model_path())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("PII", hide_people),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each to the written result of the one before."""
    work = Workspace(spark)
    docs = read_source(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, folder), f"stage{number}")
        if number:
            work.drop(f"stage{number - 1}")
    return docs
