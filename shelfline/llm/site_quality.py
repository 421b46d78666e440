"""Document quality from a text classifier and the record of the site it came from.

A classifier trained on labelled documents gives the evidence of the text. The
site gives the prior: how often its documents are good. A site with few
documents says little, so its rate is shrunk toward that of all sites, and the
rate of a section of the site toward that of the whole site. How strongly is
estimated from how much sites, and sections, truly differ (empirical Bayes).
The verdict adds the evidence to the section's prior odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shelfline.llm.workspace import Workspace
from shelfline.sources.tables import read_source

#: The classifier learns from at most about this many labelled documents.
MAX_LABELLED = 40_000
#: A telling word occurs in so many bad documents, and in so much larger a part of them than
#: of good ones, even if the true ratio lies this many standard errors below the measured one.
MIN_WORD_DOCS = 5
MIN_WORD_LIFT = 3.0
LIFT_ERRORS = 2.0
MAX_TELLING_WORDS = 2_000
REJECT_BELOW = 0.5
FEATURES = 10
PUNCTUATION = ".,;:!?*$%&#\"'"


def _measure(text: str | None, telling: frozenset[str]) -> list[float]:
    """Shape of a text, each number between 0 and about 1, and its share of telling words."""
    words = (text or "").split()
    if not words:
        return [1.0] + [0.0] * (FEATURES - 1)
    joined = "".join(words)
    n, letters = len(words), sum(map(len, words))
    distinct = set(words)
    told = sum(words.count(w) for w in distinct if w.strip(PUNCTUATION).lower() in telling) / n
    plain = len(joined.translate(_MARKS))
    return [0.0, sum(map(str.isupper, words)) / n, (letters - plain) / letters,
            len(distinct) / n, 1 / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            joined.count("|") / n, min(letters / n / 20, 1.0),
            min(20 * told, 1.0), told ** 0.5]


_MARKS = str.maketrans("", "", "!$%&*#|@^~<>{}[]=+\\/_")


def text_features(docs: DataFrame, telling: frozenset[str], text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``features``, an array of :data:`FEATURES` numbers, to each row and drop its text unless it is kept."""
    kept = [c for c in docs.columns if c != text or keep_text]
    place = docs.columns.index(text)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_measure(t.as_py(), telling) for t in batch.column(place)]
            flat = np.array(rows, dtype=np.float64).reshape(-1)
            values = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * FEATURES, flat)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], values], [*kept, "features"])

    return docs.mapInArrow(measure, StructType([*[docs.schema[c] for c in kept],
                                                StructField("features", ArrayType(DoubleType()))]))


def telling_words(labelled: DataFrame) -> frozenset[str]:
    """Words that surely occur more often in bad documents than in good ones.

    ``labelled`` is the bounded training sample; at most
    :data:`MAX_TELLING_WORDS` words leave Spark.
    """
    words = F.array_distinct(F.split(F.lower("text"), rf"[\s{PUNCTUATION}]+"))
    bad = F.sum(1 - F.col("good"))
    counts = (labelled.dropDuplicates(["text"]).select("good", F.explode(words).alias("word")).where("word != ''")
              .groupBy("word").agg(bad.alias("bad"), F.sum("good").alias("fine"))
              .where(F.col("bad") >= MIN_WORD_DOCS))
    totals = labelled.agg(F.sum(1 - F.col("good")), F.sum("good")).first()
    n_bad, n_good = (totals[0] or 0) + 1, (totals[1] or 0) + 1
    lift = (F.log((F.col("bad") + 0.5) / n_bad) - F.log((F.col("fine") + 0.5) / n_good)
            - LIFT_ERRORS * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("fine") + 0.5)))
    top = (counts.withColumn("lift", lift).where(F.col("lift") > float(np.log(MIN_WORD_LIFT)))
           .orderBy(F.desc("lift"), "word").limit(MAX_TELLING_WORDS).collect())
    return frozenset(r["word"] for r in top)


class TextClassifier:
    """Logistic regression on the shape of a text and its telling words."""

    def __init__(self, telling: frozenset[str], weights: list[float], intercept: float, base: float):
        self.telling, self.weights, self.intercept, self.base = telling, weights, intercept, base

    @classmethod
    def fit(cls, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> TextClassifier:
        """``labelled`` has ``doc_id``, ``text`` and ``good`` (1 or 0); others are left out.

        Above ``max_labelled`` rows a sample by the hash of the id is used. With
        one class only, or no rows, every text gets even evidence.
        """
        work = Workspace(labelled.sparkSession)
        known = labelled.where("good IN (0, 1)")
        rows = known.select("doc_id").count()
        if rows > max_labelled:
            known = known.where(F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.lit(1_000_000)) < 1_000_000 * max_labelled // rows)
        sample = work.keep(known.select("doc_id", "text", F.col("good").cast("double").alias("good")), "sample")
        rate = sample.agg(F.avg("good")).first()[0]
        if rate in (None, 0.0, 1.0):
            return cls(frozenset(), [0.0] * FEATURES, 0.0, 0.5)
        telling = telling_words(sample)
        data = work.keep(text_features(sample.select("good", "text"), telling), "features")
        model = LogisticRegression(featuresCol="x", labelCol="good", regParam=0.001, maxIter=60).fit(
            data.select("good", array_to_vector("features").alias("x")))
        work.drop("sample", "features")
        return cls(telling, [float(w) for w in model.coefficients], float(model.intercept), rate)

    def evidence(self, features: Column) -> Column:
        """Log odds that a text is good, beyond those of the labelled sample as a whole."""
        terms = [F.element_at(features, i + 1) * w for i, w in enumerate(self.weights)]
        return sum(terms, F.lit(self.intercept - float(np.log(self.base / (1 - self.base)))))


def _logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _shrunk(groups: DataFrame, mean: Column, strength: Column) -> Column:
    return (F.col("good") + mean * strength) / (F.col("docs") + strength)


def _strength(good: Column, docs: Column, mean: Column) -> Column:
    """Documents that the parent's rate counts for, from the spread of the groups' rates.

    The method of moments for a beta-binomial: what the rates vary beyond
    chance is the true difference between groups.
    """
    chance = F.sum(mean * (1 - mean))
    spread = F.sum(docs * F.pow(good / docs - mean, 2)) - chance
    between = F.greatest(spread / F.sum(docs), F.lit(1e-6))
    return F.greatest(F.lit(1.0), F.least(F.lit(1e5), F.avg(mean * (1 - mean)) / between - 1))


def section_priors(scored: DataFrame, work: Workspace) -> DataFrame:
    """The rate of good documents to expect of each section (``site``, ``section``).

    ``scored`` has ``site``, ``section`` and ``chance``. Null sites and null
    sections are groups of their own. One aggregation over the documents gives
    the sections; all else is computed from those.
    """
    sections = work.keep(scored.groupBy("site", "section").agg(
        F.sum("chance").alias("good"), F.count(F.lit(1)).cast("double").alias("docs")), "sections")
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("docs").alias("docs"))
    overall = sections.agg(F.sum("good") / F.sum("docs")).first()[0] or 0.5
    site_strength = sites.agg(_strength(F.col("good"), F.col("docs"), F.lit(overall))).first()[0] or 1.0
    site_rates = sites.select(F.col("site").alias("of"), _shrunk(sites, F.lit(overall), F.lit(site_strength)).alias("site_rate"))
    joined = sections.join(site_rates, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    strength = joined.agg(_strength(F.col("good"), F.col("docs"), F.col("site_rate"))).first()[0] or 1.0
    return work.keep(joined.select("site", "section", "site_rate",
                                   _shrunk(joined, F.col("site_rate"), F.lit(strength)).alias("section_rate")), "priors")


def judge_quality(docs: DataFrame, classifier: TextClassifier, site: Column, section: Column, *,
                  text: str = "text", carry: tuple[str, ...] = ("doc_id",), reject_below: float = REJECT_BELOW) -> DataFrame:
    """Quality of each document and whether to keep it.

    Returns the columns of ``docs`` that ``carry`` names and the struct
    ``judged``: ``site``, ``section``, ``evidence`` (log odds from the text),
    ``site_rate``, ``section_rate``, ``quality`` (0 to 1) and ``keep``. There is
    a row per row of ``docs``, and no shuffle of them. Null and white texts count
    as texts without words. Repeated rows get equal results.
    """
    work = Workspace(docs.sparkSession)

    def measured(columns: list[Column], keep_text: bool = False) -> DataFrame:
        given = docs.select(*columns, site.alias("site"), section.alias("section"), F.col(text).alias("text"))
        features = text_features(given, classifier.telling, keep_text=keep_text)
        return features.withColumn("evidence", classifier.evidence(F.col("features"))).drop("features")

    # Numbered names can't clash with those of the documents.
    numbered = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry) if c != text]
    scored = work.keep(measured([] if text in carry else numbered), "scored")
    # Whole texts are measured again rather than written and read once more.
    rows = measured(numbered, keep_text=True).withColumnRenamed("text", f"c{carry.index(text)}") if text in carry else scored
    prior_odds = float(np.log(classifier.base / (1 - classifier.base)))
    priors = section_priors(scored.select("site", "section", _logistic(F.col("evidence") + prior_odds).alias("chance")), work)
    priors = priors.withColumnsRenamed({"site": "of_site", "section": "of_section"})
    rate = F.col("section_rate")
    quality = _logistic(F.col("evidence") + F.log(rate / (1 - rate)))
    return (rows.join(priors, F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section")))
            .withColumn("quality", quality).withColumn("keep", F.col("quality") >= reject_below)
            .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(carry)],
                    F.struct("site", "section", "evidence", "site_rate", "section_rate", "quality", "keep").alias("judged")))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents; a good one is of high quality and not toxic."""
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    return docs.select("doc_id", "text").join(labels.select("doc_id", good.alias("good")), "doc_id")


def rate_documents(docs: DataFrame, folder: str, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Judge ``docs`` with a classifier trained on the labels in ``folder``; sections are a source's languages."""
    spark = docs.sparkSession
    labelled = labelled_documents(read_source(spark, folder, "documents"), read_source(spark, folder, "labels"))
    return judge_quality(docs, TextClassifier.fit(labelled), F.col("source"), F.col("lang"), carry=carry)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and verdict of every document."""
    return rate_documents(read_source(spark, folder, "documents"), folder).select("doc_id", "judged.*")
