"""Approximate nearest neighbours by cosine: a graph built by NN-descent, searched greedily.

A neighbour of a neighbour is probably a neighbour. Starting from the best of a
few random groups, each round lets the neighbours of every vector meet: a join
brings them together, all pairs of the meeting are compared, and each vector
keeps the nearest it has ever met. The graph is done once a round brings hardly anything nearer.

A query walks the graph from its own node: the nearest vectors found so far are
expanded until nothing nearer turns up. How many it has to remember for that depends
on the table, so some queries are also compared with all vectors, and the walks go on
with a wider memory until they find what the comparison finds. Similarities are cosines
of the original vectors in double precision throughout, so near copies keep their order.

Equal vectors are one node of the graph, so a crowd of copies neither fills the
lists of its neighbours nor a task.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from shelfline.llm.workspace import Workspace
from shelfline.sources.tables import read_source

#: Neighbours that a node keeps, and how many meet at a node in a round.
DEGREE, MEETING = 24, 30
#: News that one member takes from a meeting.
NEWS = 5
#: The graph is done when a round renews less than this part of all neighbours.
QUIET = 0.05
START_GROUP, START_GROUPINGS = 128, 4
BLOCK = 256
#: Nodes that a query remembers at first; doubled until the walks reach the recall.
BEAM = 400
#: Part of the true nearest that walks have to find, measured on so many queries of each block.
RECALL, PROBES = 0.95, 200
#: Queries that walk together; every task holds their vectors.
ASKED = 20_000
#: Cosines that differ by less are equal but for rounding.
ROUNDING = 1e-12


def _unpack(column, kind: str) -> np.ndarray:
    """Directions of packed vectors, a row each."""
    values = np.frombuffer(b"".join(column), kind).reshape(len(column), -1).astype(np.float64)
    return values / np.sqrt(_dot(values, values))[:, None]


def _dot(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Products of vectors along the last axis, which do not depend on what else is computed with them."""
    return (one * two).sum(axis=-1)


def usable(vector: Column) -> Column:
    """Vectors with a direction: not null or zero, every component a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _nodes(points: DataFrame, kind: str) -> DataFrame:
    """One row per distinct vector: its smallest id and its components as they are."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, kind).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["node", "packed"])

    first = points.groupBy("same").agg(F.min("id").alias("node"), F.min_by("vector", "id").alias("vector"))
    return first.select("node", "vector").mapInArrow(pack, "node long, packed binary")


def _nearest_in(vectors: np.ndarray, valid: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For groups of vectors, the ``count`` nearest others of each member and their similarities."""
    near = vectors @ vectors.transpose(0, 2, 1)
    near[~np.broadcast_to(valid[:, None, :], near.shape)] = -9
    near[:, np.arange(near.shape[1]), np.arange(near.shape[1])] = -9
    best = np.argpartition(-near, min(count, near.shape[2] - 1), axis=2)[:, :, :count]
    return best, np.take_along_axis(near, best, 2)


def _start(group: pd.DataFrame, kind: str) -> pd.DataFrame:
    ids, vectors = group["node"].to_numpy(), _unpack(group["packed"], kind)
    best, near = _nearest_in(vectors[None], np.ones((1, len(ids)), bool), DEGREE // 2)
    known = near[0].ravel() > -9
    node, other = np.repeat(np.arange(len(ids)), best.shape[2])[known], best[0].ravel()[known]
    return pd.DataFrame({"node": ids[node], "other": ids[other], "near": _dot(vectors[node], vectors[other])})


def _meet(block: pd.DataFrame, kind: str) -> pd.DataFrame:
    """Let the members of every meeting of a block compare each other."""
    block = block.sort_values("at", kind="stable")
    ids, lowest, vectors = block["node"].to_numpy(), block["lowest"].to_numpy(), _unpack(block["packed"], kind)
    _, sizes = np.unique(block["at"].to_numpy(), return_counts=True)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    table = np.zeros((len(sizes), sizes.max()), np.int64)
    table[row, place] = np.arange(len(ids))
    valid = np.arange(sizes.max())[None, :] < sizes[:, None]
    best, near = _nearest_in(vectors[table], valid, NEWS)
    node = np.broadcast_to(table[:, :, None], best.shape)
    other = np.take_along_axis(np.broadcast_to(table[:, None, :], (*table.shape, table.shape[1])), best, 2)
    met = valid[:, :, None] & (near > -9)
    node, other = node[met], other[met]
    near = _dot(vectors[node], vectors[other])
    news = near > lowest[node]
    return pd.DataFrame({"node": ids[node], "other": ids[other], "near": near})[news].drop_duplicates()


def _best_known(edges: DataFrame, keep: int = DEGREE) -> DataFrame:
    """Each node's nearest neighbours, nearest first."""
    met = F.array_sort(F.array_distinct(F.collect_list(F.struct((-F.col("near")).alias("far"), "other"))))
    return edges.groupBy("node").agg(F.slice(met, 1, keep).alias("known"))


def _edges(graph: DataFrame) -> DataFrame:
    return graph.select("node", F.explode("known").alias("k")).select("node", "k.other", (-F.col("k.far")).alias("near"))


def _renewed(graph: DataFrame, before: DataFrame) -> float:
    """The part of all neighbours that an earlier state of the graph did not have."""
    both = graph.join(before.select("node", F.col("known").alias("was")), "node", "left")
    new = F.size(F.array_except("known", F.coalesce("was", F.array().cast(before.schema["known"].dataType))))
    return both.agg(F.coalesce(F.sum(new) / F.sum(F.size("known")), F.lit(0.0))).first()[0]


def build_graph(nodes: DataFrame, kind: str, work: Workspace) -> DataFrame:
    """``node`` and ``known``, its neighbours with the negative of their similarity."""
    count = nodes.count()
    bits = max(0, int(math.log2(max(count, 1) / START_GROUP)))
    dimensions = len((nodes.select("packed").first() or [b""])[0]) // np.dtype(kind).itemsize

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sides of random planes; the last grouping is by chance alone and ties far parts together.
        planes = np.random.default_rng(6).normal(size=(dimensions, (START_GROUPINGS - 1) * bits))
        for batch in batches:
            if batch.num_rows:
                sides = (_unpack(batch.column(1).to_pylist(), kind) @ planes > 0).reshape(batch.num_rows, START_GROUPINGS - 1, bits)
                codes = (sides * (1 << np.arange(bits, dtype=np.int64))).sum(axis=2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(list(np.pad(codes, ((0, 0), (0, 1)))), pa.list_(pa.int64()))],
                    ["node", "packed", "codes"])

    grouped = nodes.mapInArrow(group, "node long, packed binary, codes array<long>").select(
        "node", "packed", F.posexplode("codes").alias("grouping", "code"))
    sizes = grouped.groupBy("grouping", "code").agg(F.ceil(F.count(F.lit(1)) / (2 * START_GROUP)).alias("parts"))
    started = (grouped.join(sizes, ["grouping", "code"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
               .groupBy("grouping", "code", "part").applyInPandas(lambda group: _start(group, kind), "node long, other long, near double"))
    graph = work.keep(_best_known(started), "graph0")
    blocks = max(1, count // BLOCK)
    for turn in itertools.count(1):
        edges = _edges(graph).select("node", "other")
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
        chance = Window.partitionBy("at").orderBy(F.xxhash64(F.lit(turn), "node"))
        invited = (both.select(F.col("node").alias("at"), F.col("other").alias("node"))
                   .withColumn("turn", F.row_number().over(chance)).where(F.col("turn") <= MEETING).drop("turn"))
        lowest = graph.select("node", F.when(F.size("known") >= DEGREE, -F.element_at("known", -1)["far"])
                              .otherwise(-2.0).alias("lowest"))
        news = (invited.join(nodes.join(lowest, "node"), "node").withColumn("block", F.pmod(F.xxhash64("at"), F.lit(blocks)))
                .groupBy("block").applyInPandas(lambda block: _meet(block, kind), "node long, other long, near double"))
        before, graph = graph, work.keep(_best_known(_edges(graph).unionByName(news)), f"graph{turn}")
        renewed = _renewed(graph, before)
        work.drop(f"graph{turn - 1}")
        if renewed <= QUIET:
            return graph


def _links(graph: DataFrame) -> DataFrame:
    """``node`` and ``others``: its neighbours and the nearest of those whose neighbour it is."""
    back = Window.partitionBy("node").orderBy(F.desc("near"), "other")
    linked = (_edges(graph).select(F.col("other").alias("node"), F.col("node").alias("other"), "near")
              .withColumn("place", F.row_number().over(back)).where(F.col("place") <= DEGREE).select("node", "other"))
    return _edges(graph).select("node", "other").unionByName(linked).groupBy("node").agg(F.collect_set("other").alias("others"))


def _nearest(found: DataFrame, count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("near"), "node"))
    return found.withColumn("place", place).where(F.col("place") <= count).drop("place")


def compare_all(nodes: DataFrame, kind: str, ids: np.ndarray, asked: np.ndarray, count: int) -> DataFrame:
    """``query``, ``node``, ``near``: the ``count`` nearest of all nodes to each direction in ``asked``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, near = np.zeros((len(ids), count), np.int64), np.full((len(ids), count), -9.0)
        for batch in batches:
            names = batch.column(0).to_numpy()
            vectors = _unpack(batch.column(1).to_pylist(), kind) if len(names) else np.zeros((0, asked.shape[1]))
            for low in range(0, len(ids), 500):
                part = slice(low, low + 500)
                all_near = asked[part] @ vectors.T
                top = np.argpartition(-all_near, min(count, len(names)) - 1, axis=1)[:, :count] if len(names) else all_near.astype(int)
                joint = np.hstack([near[part], _dot(asked[part][:, None, :], vectors[top])])
                order = np.argsort(-joint, axis=1, kind="stable")[:, :count]
                best[part] = np.take_along_axis(np.hstack([best[part], names[top]]), order, 1)
                near[part] = np.take_along_axis(joint, order, 1)
        known = near > -9
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, count)[known.ravel()]), pa.array(best[known]), pa.array(near[known])],
                                         ["query", "node", "near"])

    return _nearest(nodes.mapInArrow(compare, "query long, node long, near double"), count)


def _walk(beam: DataFrame, links: DataFrame, nodes: DataFrame, kind: str, ids: np.ndarray, asked: np.ndarray,
          width: int, work: Workspace, name: str) -> DataFrame:
    """Expand the ``width`` nearest nodes of each query until all of them are expanded."""
    for step in itertools.count():
        state = beam.groupBy("query").agg(F.count(F.lit(1)), F.min("near"), F.count_if(~F.col("done"))).collect()
        if not any(row[3] for row in state):
            return beam
        lowest = np.full(len(ids), -9.0)
        full = [row for row in state if row[1] >= width]
        lowest[np.searchsorted(ids, [row[0] for row in full])] = [row[2] for row in full]

        def score(batches: Iterator[pa.RecordBatch], lowest=lowest) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    lists, vectors = batch.column(2), _unpack(batch.column(1).to_pylist(), kind)
                    ends = np.cumsum(lists.value_lengths().to_numpy())
                    query = np.searchsorted(ids, lists.flatten().to_numpy())
                    near = np.concatenate([_dot(asked[q], v) for q, v in zip(np.split(query, ends[:-1]), vectors)])
                    node = np.repeat(batch.column(0).to_numpy(), np.diff(ends, prepend=0))
                    good = near >= lowest[query]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[query[good]]), pa.array(node[good]), pa.array(near[good])],
                                                     ["query", "node", "near"])

        known = beam.groupBy("query").agg(F.collect_list("node").alias("known"))
        met = (beam.where("NOT done").join(links, "node").groupBy("query").agg(F.flatten(F.collect_list("others")).alias("met"))
               .join(known, "query").select("query", F.explode(F.array_except("met", "known")).alias("node")))
        scored = (met.groupBy("node").agg(F.collect_list("query").alias("queries")).join(nodes, "node")
                  .select("node", "packed", "queries").mapInArrow(score, "query long, node long, near double"))
        beam = work.keep(_nearest(beam.withColumn("done", F.lit(True)).unionByName(scored.withColumn("done", F.lit(False))), width),
                         f"{name}_{step}")
        if step:
            work.drop(f"{name}_{step - 1}")


def _recall(found: DataFrame, truth: DataFrame, count: int) -> float:
    """The part of the ``count`` nearest others in ``truth`` that ``found`` has, or others as near."""
    limits = _nearest(truth.where("node != query"), count).groupBy("query").agg(F.min("near").alias("limit"), F.count(F.lit(1)).alias("wanted"))
    hits = (found.where("node != query").join(F.broadcast(limits), "query").where(F.col("near") >= F.col("limit") - ROUNDING)
            .groupBy("query").agg(F.count(F.lit(1)).alias("hits")))
    return (limits.join(hits, "query", "left").agg(F.sum(F.least("wanted", F.coalesce("hits", F.lit(0)))) / F.sum("wanted"))
            .first()[0] or 1.0 * limits.isEmpty())


def search_graph(graph: DataFrame, nodes: DataFrame, kind: str, queries: DataFrame, count: int, work: Workspace) -> DataFrame:
    """``query``, ``node``, ``near``: the nearest nodes to each query's node, itself among them.

    ``queries`` holds ids of nodes as ``query``. At least :data:`RECALL` of the
    ``count`` nearest others are found, as measured on a part of the queries. Where
    walks would come to see as many nodes as there are, all are compared instead.
    """
    links, total = work.keep(_links(graph), "links"), nodes.count()
    blocks = max(1, math.ceil(queries.count() / ASKED))
    asking = work.keep(queries.join(nodes, queries["query"] == nodes["node"]).select(
        "query", "packed", F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")), "asking")
    found, width = [], BEAM
    for block in range(blocks):
        rows = sorted(asking.where(F.col("block") == block).select("query", "packed").collect())
        if not rows:
            continue
        ids, asked = np.array([row[0] for row in rows]), _unpack([row[1] for row in rows], kind)
        probes = np.sort(np.random.default_rng(block).permutation(len(ids))[:PROBES])
        truth = work.keep(compare_all(nodes, kind, ids[probes], asked[probes], count + 1), f"truth{block}")
        beam = asking.where(F.col("block") == block).select("query", F.col("query").alias("node"), F.lit(1.0).alias("near"),
                                                            F.lit(False).alias("done"))
        while True:
            beam = _walk(beam, links, nodes, kind, ids, asked, width, work, f"beam{block}_{width}")
            if _recall(beam, truth, count) >= RECALL:
                found.append(_nearest(beam.drop("done"), count + 1))
                break
            if 2 * width * 2 * DEGREE >= total:
                found.append(work.keep(compare_all(nodes, kind, ids, asked, count + 1), f"compared{block}"))
                break
            width, beam = 2 * width, beam.withColumn("done", F.lit(False))
    return functools.reduce(DataFrame.unionByName, found) if found else asking.selectExpr("query", "query AS node", "1D AS near")


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, key: str = "vec_id", vector: str = "embedding",
                       count: int = 5) -> DataFrame:
    """The ``count`` nearest other rows found for each query row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller id. Null and zero vectors and
    those with a null or non-finite component take no part. All vectors have one
    length. Repeated rows count once. With fewer rows than ``count`` all are found.
    """
    work = Workspace(vectors.sparkSession)
    kind = "float32" if vectors.schema[vector].dataType.elementType == FloatType() else "float64"
    value = F.col(vector).cast("array<double>")
    points = work.keep(vectors.where(usable(value) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), value.alias("vector"), is_query.alias("asks"),
        F.struct(F.xxhash64(value), F.xxhash64(F.lit(1), value)).alias("same")), "points")
    nodes = work.keep(_nodes(points, kind), "nodes")
    owner = points.groupBy("same").agg(F.min("id").alias("node"))
    queries = work.keep(points.where("asks").select("id", "same").dropDuplicates(["id"])
                        .join(owner, "same").select(F.col("id").alias("query_id"), F.col("node").alias("query")), "queries")
    graph = build_graph(nodes, kind, work)
    found = search_graph(graph, nodes, kind, queries.select("query").distinct(), count, work)

    # Of a crowd of copies, the first few ids are all that a result can hold.
    by_id = Window.partitionBy("same").orderBy("id")
    copies = (points.select("same", "id").distinct().withColumn("place", F.row_number().over(by_id))
              .where(F.col("place") <= count + 1).join(owner, "same").select("node", F.col("id").alias("vec_id")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.join(found, "query").join(copies, "node").where("vec_id != query_id")
            .withColumn("score", F.col("near")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all of them."""
    return nearest_neighbours(read_source(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
