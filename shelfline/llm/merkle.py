"""A Merkle manifest: one root that fixes a whole table, and a proof for each row.

The rows of each group form a tree. Its leaves are digests of the rows in order,
and every run of ``fanout`` nodes is hashed into the node above, until one is
left. The roots of the groups form a last tree in the same way.

Proofs come from pointer jumping. At first every node holds the digests beside
it, which lead to its parent. Each self-join then appends what the ancestor
holds, so the distance that a node covers doubles until all leaves reach the
root. Ancestors that very many leaves share are joined by blocks of leaves, so
no key grows with the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.workspace import Workspace
from shelfline.sources.tables import read_source

#: Nodes that one row of the tree building holds, and leaves that one join key holds, at most.
BLOCK = 256
ADDED = ("subroot", "root", "proof")
STEPS = "array<struct<before: binary, after: binary>>"


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a record as hex text: each value by its length in bytes and itself, a null as ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _as_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root to which a leaf and the digests beside its path lead."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda found, step: F.sha2(
        F.concat(_as_text(step["before"]), found, _as_text(step["after"])), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 over all digests of a proof, from the leaf upward and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: _as_text(F.concat(step["before"], step["after"])))), 256)


def _numbered(leaves: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Add ``place``: the number of each row in its ``tree``, from 0, by ``key``."""
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "key", "digest", "tie"]
    # The tie spreads rows that agree in everything; any order of those is right.
    laid = work.keep(leaves.withColumn("tie", F.monotonically_increasing_id())
                     .repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("key", "tie")
                     .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), f"{name}-laid")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (laid.groupBy("part", "tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
              .select("part", "tree", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return laid.join(starts, ["part", "tree"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _span(fanout: int) -> int:
    """Levels of a tree that fit in a block."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK:
        levels += 1
    return levels


def _beside(nodes: Column, level: int, width: int, fanout: int) -> Callable[[Column, Column], Column]:
    """For each node of a block's level, which is ``width`` nodes wide: where it is and what lies beside it in its run."""
    return lambda _, at: F.struct(
        F.lit(level).alias("level"), (F.col("block") * width + at).alias("place"),
        F.unhex(F.concat_ws("", F.slice(nodes, at - at % fanout + 1, at % fanout))).alias("before"),
        F.unhex(F.concat_ws("", F.slice(nodes, at + 2, fanout - 1 - at % fanout))).alias("after"))


def _grow(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """The next levels of each tree, a block of nodes at a time.

    Returns, per block, its number ``place``, its topmost ``digest`` and ``steps``:
    for every node with a parent, what lies beside it. Only the first block
    can be a whole tree; it ends where one node is left, others go on.
    """
    span = _span(fanout)
    block = F.floor(F.col("place") / fanout ** span).cast("long")
    grown = (nodes.groupBy("tree", block.alias("block"))
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"]).alias("level0")))
    steps = []
    for i in range(span):
        here, above = F.col(f"level{i}"), f"level{i + 1}"
        runs = F.sequence(F.lit(0), F.floor((F.size(here) - 1) / fanout).cast("int"))
        grown = grown.withColumn(above, F.when((F.col("block") > 0) | (F.size(here) > 1), F.transform(
            runs, lambda run: F.sha2(F.concat_ws("", F.slice(here, run * fanout + 1, F.lit(fanout))), 256))))
        beside = F.transform(here, _beside(here, level + i, fanout ** (span - i), fanout))
        steps.append(F.when(F.col(above).isNotNull(), beside).otherwise(F.array()))
    top = F.coalesce(*[F.col(f"level{i}") for i in reversed(range(span + 1))])
    return grown.select("tree", F.col("block").alias("place"), F.element_at(top, 1).alias("digest"),
                        F.flatten(F.array(*steps)).alias("steps"))


def _jump(held: DataFrame, distance: int, fanout: int) -> DataFrame:
    """Append to what each node holds that of its ancestor ``distance`` levels above.

    Only levels that are a multiple of twice the distance are needed from then on.
    """
    near = min(distance, _span(fanout))
    spread = fanout ** (distance - near)
    lower = held.where(F.col("level") % (2 * distance) == 0).withColumns({
        "to": F.col("level") + distance, "block": F.floor(F.col("place") / fanout ** near).cast("long")})
    upper = held.where(F.col("level") % (2 * distance) == distance).select(
        "tree", F.col("level").alias("to"), F.col("proof").alias("more"),
        F.explode(F.sequence(F.col("place") * spread, F.col("place") * spread + spread - 1)).alias("block"))
    return lower.join(upper, ["tree", "to", "block"], "left").select(
        "tree", "level", "place", F.concat("proof", F.coalesce("more", F.array().cast(STEPS))).alias("proof"))


def _prove(leaves: DataFrame, fanout: int, work: Workspace, name: str) -> tuple[DataFrame, DataFrame]:
    """The root of each tree (``tree``, ``digest``) and the proof of each leaf that isn't one."""
    most = (leaves.agg(F.max("place")).first()[0] or 0) + 1
    height = 0
    while fanout ** height < most:
        height += 1
    span, nodes, held = _span(fanout), leaves.select("tree", "place", "digest"), None
    for level in range(0, max(height, 1), span):
        grown = work.keep(_grow(nodes, level, fanout), f"{name}-level{level}")
        steps = grown.select("tree", F.explode("steps").alias("s")).select(
            "tree", "s.level", "s.place", F.array(F.struct("s.before", "s.after")).cast(STEPS).alias("proof"))
        held = steps if held is None else held.unionByName(steps)
        nodes = grown.select("tree", "place", "digest")
    distance = 1
    while distance < height:
        held = work.keep(_jump(held, distance, fanout), f"{name}-jump{distance}")
        if distance > 1:
            work.drop(f"{name}-jump{distance // 2}")
        distance *= 2
    return nodes.select("tree", "digest"), held.where("level = 0").drop("level")


def merkle_manifest(rows: DataFrame, *, leaf: str = "leaf", group: str = "lang", order: str = "doc_id",
                    fanout: int = 2) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of the table) and ``proof``.

    ``leaf`` names the digests of the rows as hex text (see :func:`record_digest`).
    Groups are ordered by their name in UTF-8 with null first, rows by ``order``
    with null first, then by leaf, so repeated rows don't change the root. A proof
    lists what lies beside the path to the root, and :func:`fold_proof` follows it;
    that of a lone row is empty. Input columns called like the added ones are
    replaced. An empty table has no rows and no root.
    """
    work = Workspace(rows.sparkSession)
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ADDED]
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = work.keep(_numbered(rows.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(order).alias("key"),
                                             F.col(leaf).alias("digest")), work, "rows"), "rows")
    work.drop("rows-laid")
    subroots, inner = _prove(leaves, fanout, work, "rows")
    groups = work.keep(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("tree").alias("group"),
                                                 "digest"), work, "groups"), "groups")
    roots, outer = _prove(groups, fanout, work, "groups")
    nothing = F.array().cast(STEPS)
    # A large group meets its rows in blocks.
    blocks = leaves.groupBy(F.col("tree").alias("group")).agg(F.max("place").alias("last"))
    above = (groups.join(outer, ["tree", "place"], "left").join(roots.select("tree", F.col("digest").alias("root")), "tree")
             .join(blocks, "group")
             .select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.coalesce("proof", nothing).alias("outer"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("last") / BLOCK))).alias("block")))
    return (leaves.join(inner, ["tree", "place"], "left").withColumn("block", F.floor(F.col("place") / BLOCK))
            .join(above, ["tree", "block"])
            .select("row.*", "subroot", "root", F.concat(F.coalesce("proof", nothing), "outer").alias("proof")))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, with a tree per language."""
    leaf = record_digest("doc_id", "source", "lang", "n_chars", "text")
    return merkle_manifest(read_source(spark, folder, "documents").select("doc_id", "lang", leaf.alias("leaf")))
