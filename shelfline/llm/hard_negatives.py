"""Hard negatives: for each anchor and positive, the other labels' rows that score just below the positive.

Anchors meet all rows in blocks, as one matrix product per pair of blocks, and a
task keeps only the pairs that can still count. Those are packed into keys of
anchor, descending score and id and sorted by a secondary-sort shuffle. One pass
over the sorted pairs then opens a window at each positive and gives it the
negatives that follow, so no anchor's pairs are ever held at once.

Rows are compared twice: the first time finds the positives, the second time the
negatives near their scores.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.workspace import Workspace

#: Anchors and rows of one matrix product.
BLOCK = 1_024
#: Tasks per core that compare anchors with rows.
WAVES = 4
LOWEST = np.iinfo(np.int64).min + 1
EXACT = 2.0 ** 53


def _pack(rows: DataFrame, width: int, steps: int) -> DataFrame:
    """Blocks of rows in order of id: ids, labels, vectors in whole steps, and the scores of known positives."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                vectors = np.zeros((batch.num_rows, width), np.int64)
                for i, vector in enumerate(batch.column("vector")):
                    values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                    vectors[i, :len(values)] = np.floor(values * steps)
                ids, order = batch.column("id").to_numpy(), np.argsort(batch.column("id").to_numpy(), kind="stable")
                tops = [batch.column("tops")[int(i)].as_py() for i in order]
                block = ids[order], batch.column("label").to_numpy()[order], vectors[order], tops
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], ["block"])

    return rows.select("id", "label", "vector", "tops").mapInArrow(pack, "block binary")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``a`` with all of ``b``."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _below(scores: np.ndarray, ids: np.ndarray, tops: np.ndarray, least: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and window, the ``n`` best scores from ``top`` down to ``least``, and their ids."""
    order = np.argsort(-scores, axis=1, kind="stable")
    ranked = np.take_along_axis(scores, order, 1)
    first = np.stack([(ranked > top[:, None]).sum(1) for top in tops.T], 1)
    at = np.minimum(first[:, :, None] + np.arange(n), scores.shape[1] - 1)
    found = np.take_along_axis(ranked[:, None], at, 2)
    fits = (first[:, :, None] + np.arange(n) < scores.shape[1]) & (found >= least[:, :, None]) & (found != LOWEST)
    return np.where(fits, found, LOWEST), np.take_along_axis(ids[order][:, None], at, 2)


def _near_pairs(records: Iterator, same_label: bool, n: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """Pairs (anchor, score, id) that can be among the first ``n`` of a window, from one cell's sorted blocks.

    Anchors come before rows. Without known positives there is one window without ends.
    """
    for _, blocks in itertools.groupby(records, key=lambda r: r[0][0]):
        anchors = None
        for (_, is_row), packed in blocks:
            ids, labels, vectors, known = pickle.loads(packed)
            if not is_row:
                width = max(map(len, known), default=0)
                tops = np.array([t + [LOWEST] * (width - len(t)) for t in known], np.int64).reshape(len(ids), width)
                anchors = ids, labels, vectors
                # The share of each top, rounded up, without leaving 64 bits.
                least = tops // 100 * percent - (-(tops % 100) * percent // 100)
                if same_label:
                    tops, least = np.full((len(ids), 1), -LOWEST), np.full((len(ids), 1), LOWEST)
                best = np.full((*tops.shape, n), LOWEST), np.zeros((*tops.shape, n), np.int64)
                continue
            usable = ((anchors[1][:, None] == labels) == same_label) & (anchors[0][:, None] != ids)
            scores = np.where(usable, _products(anchors[2], vectors), LOWEST)
            if tops.shape[1]:
                more = _below(scores, ids, tops, least, n)
                scores, others = (np.concatenate(pair, 2) for pair in zip(best, more))
                first = np.lexsort((others, -scores), axis=-1)[:, :, :n]
                best = np.take_along_axis(scores, first, 2), np.take_along_axis(others, first, 2)
        anchor, _, _ = np.nonzero(best[0] != LOWEST)
        kept = best[0] != LOWEST
        pairs = np.unique(np.stack([anchors[0][anchor], best[0][kept], best[1][kept]], 1), axis=0)
        yield from map(tuple, pairs.tolist())


def _compare(anchors: RDD, rows: RDD, parts: int, same_label: bool, n: int, percent: int) -> RDD:
    """Bring each block of anchors together with all rows, dealt over ``parts`` cells."""
    blocks = anchors.zipWithIndex().flatMap(lambda r: [((r[1] * parts + part, 0), r[0]) for part in range(parts)])
    count = anchors.count()
    dealt = rows.zipWithIndex().flatMap(lambda r: [((block * parts + r[1] % parts, 1), r[0]) for block in range(count)])
    cells = blocks.union(dealt).repartitionAndSortWithinPartitions(max(1, count * parts), lambda key: key[0])
    return cells.mapPartitions(lambda records: _near_pairs(records, same_label, n, percent))


def _windows(keys: Iterator, negatives: int, percent: int) -> Iterator[tuple]:
    """Walk down the sorted pairs of each anchor: a positive opens a window, a negative enters those still open."""
    for anchor, pairs in itertools.groupby((key for key, _ in keys), key=lambda key: key[0]):
        windows = []
        for _, lowered, is_negative, other in pairs:
            score = -lowered
            if not is_negative:
                windows.append([other, score, 0])
                continue
            for window in windows:
                if window[2] < negatives and percent * window[1] <= 100 * score:
                    window[2] += 1
                    yield anchor, window[0], window[2], other, window[1], score


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, percent: int = 80, steps: int = 256) -> DataFrame:
    """The hardest negatives of each anchor's nearest positives.

    A score is the inner product of two vectors whose components are rounded down
    to whole steps, ``steps`` to 1. An anchor's positives are the ``positives`` best
    other rows of its label. Each gets the first ``negatives`` rows of other labels
    with a score from ``percent`` % of its own up to its own; ties go to smaller ids.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Ids and labels are whole numbers, and scores must fit in 64 bits. Rows without
    id or label, or whose vector is null or holds a null or non-finite component,
    take no part; missing components at the end count as 0. Of rows that repeat
    an id, that with the smallest label and vector counts. Other columns are left out.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = work.keep(
        vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
                       F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"), "rows")
    count, width = rows.where("anchor").count(), rows.agg(F.max(F.size("vector"))).first()[0] or 0
    parts = max(1, WAVES * spark.sparkContext.defaultParallelism // max(1, math.ceil(count / BLOCK)))
    unknown = F.array().cast("array<long>")
    blocks = work.keep(_pack(rows.withColumn("tops", unknown), width, steps), "blocks").rdd.map(lambda r: bytes(r.block))

    def compare(name: str, anchors: DataFrame, same_label: bool, n: int) -> DataFrame:
        packed = work.keep(_pack(anchors.repartition(max(1, math.ceil(count / BLOCK))), width, steps), f"{name}-anchors")
        pairs = _compare(packed.rdd.map(lambda r: bytes(r.block)), blocks, parts, same_label, n, percent)
        return work.keep(spark.createDataFrame(pairs, "anchor long, score long, other long"), name)

    anchors = rows.where("anchor")
    near = compare("positives", anchors.withColumn("tops", unknown), True, positives)
    # At most a few pairs per cell are left of each anchor.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("lowered"), "other"))), 1, positives)
    chosen = work.keep(near.groupBy("anchor").agg(best.alias("best")), "chosen")
    known = chosen.select(F.col("anchor").alias("id"), F.transform("best", lambda b: -b["lowered"]).alias("tops"))
    far = compare("negatives", anchors.join(known, "id"), False, negatives)

    keys = (chosen.select("anchor", F.explode("best").alias("b")).select("anchor", "b.lowered", F.lit(0).alias("is_negative"), "b.other")
            .union(far.select("anchor", -F.col("score"), F.lit(1), "other")))
    ordered = keys.rdd.map(lambda r: (tuple(r), None)).repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), lambda k: hash(k[0]))
    found = ordered.mapPartitions(lambda pairs: _windows(pairs, negatives, percent))
    return spark.createDataFrame(found, "anchor_id long, positive_id long, rank int, negative_id long, "
                                        "positive_score long, negative_score long")
