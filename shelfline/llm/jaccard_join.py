"""Similarity self-join of documents on their word n-grams.

Documents with the same words are one text. Each text gets a MinHash signature,
cut into bands; texts that share a band are candidates. The numbers of bands
and of rows in a band follow from the similarity asked for and the part of the
pairs to find. Candidates are first held against each other by their whole
signatures, which leaves small clusters of alike texts. Within a cluster every
pair is verified on the full n-gram sets.

Pairs never become rows. A task compares the texts of a cluster, or of two
blocks of a large cluster, and returns a row per text with its number of links
and the smallest text it hangs together with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.components import components
from shelfline.llm.workspace import Workspace
from shelfline.sources.tables import read_source

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 150
#: Estimated similarities from which texts of a band are held together, and from
#: which one needs no further comparison in this band. Both allow for the error of a signature.
TOGETHER, SETTLED = 0.5, 0.8
#: Texts of a band that one task compares, and texts in a block of a cluster.
BAND_GROUP, BLOCK = 20_000, 256
#: Rows of small bands that go to a task's function together.
BUNDLE = 5_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows: the longest bands that find ``recall`` of all pairs within ``max_hashes``."""
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if rows * bands > max_hashes:
            break
        best = (bands, rows)
    return best


def ngram_hashes(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of all texts, where each text starts, and a hash of all its words.

    Words are split at white space. A text with fewer than ``n`` words has one
    n-gram of all its words; one without words has the n-gram of the empty text.
    """
    split = [(t or "").split() or [""] for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = pd.util.hash_array(np.array([w for ws in split for w in ws], dtype=object), categorize=False)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    place = np.arange(len(words)) - np.repeat(starts, counts)
    left = np.repeat(counts, counts) - place
    grams = words.copy()
    for k in range(1, n):
        following = np.append(words[k:], np.zeros(min(k, len(words)), np.uint64))
        grams = np.where(left > k, grams * _MIX + following, grams)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    # Positions count in the hash of the whole text, so that word order does too.
    whole = np.add.reduceat((words ^ (words >> np.uint64(31))) * (2 * place.astype(np.uint64) + np.uint64(1)) * _MIX, starts)
    full = (left >= n) | (place == 0)
    sizes = np.maximum(counts - n + 1, 1)
    return grams[full], np.concatenate([[0], np.cumsum(sizes)[:-1]]), whole


def _signed(bands: int, rows: int, n: int):
    multipliers = np.random.default_rng(8).integers(1, 2 ** 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                grams, starts, words = ngram_hashes(batch.column(1).to_pylist(), n)
                least = np.stack([np.minimum.reduceat(grams * m, starts) for m in multipliers], axis=1)
                keys = np.zeros((len(starts), bands), np.uint64)
                for row in range(rows):
                    keys = (keys ^ least[:, row::rows]) * _MIX
                    keys ^= keys >> np.uint64(30)
                # The high byte of each minimum, mixed, stands for it in the signature.
                short = ((least * _MIX) >> np.uint64(56)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(words.view(np.int64)), pa.array((grams[starts]).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * bands, keys.reshape(-1).view(np.int64)),
                    pa.array([r.tobytes() for r in short], pa.binary())], ["doc", "words", "start", "bands", "signature"])
    return sign


def _parts(table: pd.DataFrame, by: list[str]) -> list[np.ndarray]:
    """Row numbers of each group; many small groups share a call to save its overhead."""
    return list(table.groupby(by, sort=False).indices.values())


def _cluster_bands(bundle: pd.DataFrame) -> pd.DataFrame:
    """Hang the alike texts of each band together, by signature: each on the first of its cluster."""
    bundle = bundle.sort_values(["leads", "text"], ascending=[False, True], ignore_index=True)
    ids, signatures = bundle["text"].to_numpy(), np.stack([np.frombuffer(s, np.uint8) for s in bundle["signature"]])
    found = [_cluster(ids[rows], signatures[rows]) for rows in _parts(bundle, ["band", "value", "group"])]
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _cluster(ids: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    low, rest = np.arange(len(ids)), np.arange(len(ids))
    while len(rest) > 1:
        leader, rest = rest[0], rest[1:]
        alike = (signatures[rest] == signatures[leader]).mean(axis=1)
        joined = np.unique(low[np.append(rest[alike >= TOGETHER], leader)])
        if len(joined) > 1:
            low[np.isin(low, joined)] = joined[0]
        rest = rest[alike < SETTLED]
    moved = np.flatnonzero(low != np.arange(len(ids)))
    return np.stack([ids[moved], ids[low[moved]]], axis=1)


def _verified(similarity: float, n: int):
    def verify(bundle: pd.DataFrame) -> pd.DataFrame:
        """Links within each cluster, or between its blocks ``one`` and ``two``, on full n-gram sets."""
        bundle = bundle.reset_index(drop=True)
        ids, block = bundle["text"].to_numpy(), bundle["block"].to_numpy()
        across = (bundle["one"] != bundle["two"]).to_numpy()
        found = []
        for rows in _parts(bundle, ["root", "one", "two"]):
            grams, starts, _ = ngram_hashes(bundle["content"].iloc[rows].tolist(), n)
            linked = _links(grams, starts, similarity)
            low = _smallest_reached(linked, ids[rows])
            if across[rows[0]]:
                linked &= block[rows][:, None] != block[rows][None, :]
            found.append(np.stack([ids[rows], low, linked.sum(axis=1)], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["text", "low", "links"])
    return verify


def _links(grams: np.ndarray, starts: np.ndarray, similarity: float) -> np.ndarray:
    """Which texts are at least so similar, from the number of n-grams that each two have in common."""
    texts = len(starts)
    owner = np.repeat(np.arange(texts), np.diff(np.append(starts, len(grams))))
    values, column = np.unique(grams, return_inverse=True)
    order = np.argsort(column, kind="stable")
    step = min(len(values), max(1, 10_000_000 // texts))
    edges = np.searchsorted(column[order], np.arange(0, len(values) + step, step))
    common = np.zeros((texts, texts))
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        part = order[low:high]
        has = np.zeros((texts, step), np.float32)
        has[owner[part], column[part] - i * step] = 1
        common += has @ has.T
    size = common.diagonal()
    linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    return linked


def _smallest_reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    low, none = ids, np.iinfo(np.int64).max
    while True:
        new = np.minimum(low, np.where(linked, low[None, :], none).min(axis=1))
        if (new == low).all():
            return low
        low = new


def jaccard_classes(docs: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """Class of each document under links of at least ``similarity``.

    Returns ``key``, ``class_id`` (the smallest key that it hangs together
    with), ``links`` (the number of other texts that it is linked to) and
    ``copies`` (documents with the same words, itself included), a row per row
    of ``docs``. ``key`` is an integer. Documents without words, null or empty,
    are copies of each other and linked to nothing. Shorter texts than an n-gram
    are linked only to their copies. Repeated rows are copies.
    """
    spark = docs.sparkSession
    work = Workspace(spark)
    bands, rows = choose_bands(similarity, recall)
    signed = work.keep(docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("content")).mapInArrow(
        _signed(bands, rows, words), "doc long, words long, start long, bands array<long>, signature binary"), "signed")
    texts = work.keep(signed.groupBy("words", "start").agg(F.min("doc").alias("text"), F.count(F.lit(1)).alias("copies")), "texts")

    # A row per text: only the copy with the smallest key goes on.
    first = signed.join(texts.select("words", "start", "text"), ["words", "start"]).where("doc = text").dropDuplicates(["text"])
    banded = first.select("text", F.posexplode("bands").alias("band", "value"))
    shared = (banded.groupBy("band", "value").agg(F.count(F.lit(1)).alias("texts"), F.min("text").alias("leader"))
              .where("texts > 1"))
    shared = work.keep(shared, "shared")
    groups = F.ceil(F.col("texts") / BAND_GROUP).cast("int")
    members = (banded.join(shared, ["band", "value"]).withColumn("leads", F.col("text") == F.col("leader"))
               # The leader of a hot band goes to each of its groups and connects them.
               .withColumn("group", F.explode(F.when(F.col("leads"), F.sequence(F.lit(0), groups - 1))
                                              .otherwise(F.array(F.pmod(F.xxhash64("text"), groups).cast("int")))))
               .select("band", "value", "group", "text", "leads"))
    members = members.join(first.select("text", "signature"), "text")
    bundles = math.ceil((shared.agg(F.sum("texts")).first()[0] or 1) / BUNDLE)
    alike = (members.groupBy(F.pmod(F.xxhash64("band", "value", "group"), F.lit(bundles)))
             .applyInPandas(_cluster_bands, "a long, b long"))
    clusters = work.keep(components(alike, work, "alike"), "clusters")

    sizes = clusters.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # Written first, so that its true size decides whether the texts must be shuffled.
    blocked = work.keep(clusters.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")),
                        "blocked")
    content = docs.select(F.col(key).cast("long").alias("text"), F.col(text).alias("content"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (blocked.join(content, blocked["node"] == content["text"]).dropDuplicates(["text"])
             .withColumn("other", other)
             .select("root", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                     "block", "text", "content"))
    bundles = math.ceil((blocked.agg(F.sum("blocks")).first()[0] or 1) / BLOCK)
    checked = work.keep(pairs.groupBy(F.pmod(F.xxhash64("root", "one", "two"), F.lit(bundles))).applyInPandas(
        _verified(similarity, words), "text long, low long, links long"), "checked")
    linked = components(checked.select(F.col("text").alias("a"), F.col("low").alias("b")), work, "linked")
    found = checked.groupBy("text").agg(F.sum("links").alias("links")).join(
        linked.withColumnRenamed("node", "text"), "text", "left")
    classes = work.keep(texts.join(found, "text", "left").select(
        "words", "start", F.coalesce("root", "text").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), "copies"), "classes")
    work.drop_all_but("signed", "classes")
    return signed.join(classes, ["words", "start"]).select(F.col("doc").alias(key), "class_id", "links", "copies")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class, links and copies of every document."""
    return jaccard_classes(read_source(spark, folder, "documents"))
