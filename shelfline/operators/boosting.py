"""Gradient-boosted trees over features cut into levels.

Spark first sums up the training rows per combination of levels. The number of
combinations is bounded by the levels, not by the rows, so one short task holds all
these sums and grows the trees from them, without several jobs for each tree. Losses,
targets and step size are those of MLlib's estimators of the same names.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32  # levels of a feature between which the trees can split
JOINT_LEVELS = 4096  # combinations of levels whose sums fit a processor's cache for all nodes


def level_cuts(rows: DataFrame, features: tuple[str, ...]) -> list[list[float]]:
    """Where to cut each feature into at most ``BINS`` levels of like row counts; few distinct values keep a level each."""
    shares = [i / BINS for i in range(1, BINS)]
    found = []
    for feature, cuts in zip(features, rows.approxQuantile(list(features), shares, 0.001)):
        few = [float(r[0]) for r in rows.select(feature).distinct().limit(BINS + 1).collect()]
        found.append(sorted(few)[1:] if len(few) <= BINS else sorted(set(cuts)))
    return found


def level(feature: str) -> str:
    return f"{feature}_level"


def with_levels(rows: DataFrame, features: tuple[str, ...], cuts: list[list[float]]) -> DataFrame:
    """``rows`` with the level of each feature, counted from 0."""
    splits = [[-math.inf, *c, math.inf] for c in cuts]
    leveled = Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=[level(f) for f in features]).transform(rows)
    return leveled.withColumns({level(f): F.col(level(f)).cast("int") for f in features})


@dataclass
class BoostedTrees:
    """Trees as lists in heap order: the feature and last left level of each split, and what each leaf adds."""

    features: tuple[str, ...]
    cuts: list[list[float]]
    split_features: list[list[int]]
    split_levels: list[list[int]]
    leaves: list[list[float]]

    def margin(self) -> Column:
        """Sum over all trees, for rows that have levels."""
        split_features, split_levels, leaves = (np.array(x) for x in (self.split_features, self.split_levels, self.leaves))

        @F.pandas_udf("double")
        def add_up(levels: pd.DataFrame) -> pd.Series:
            values, row = levels.to_numpy(np.int64), np.arange(len(levels))
            total = np.zeros(len(levels))
            for feature, last_left, leaf in zip(split_features, split_levels, leaves):
                node = np.zeros(len(levels), np.int64)
                for _ in range(int(math.log2(len(leaf)))):
                    node = 2 * node + 1 + (values[row, feature[node]] > last_left[node])
                total += leaf[node - len(feature)]
            return pd.Series(total)

        return add_up(F.struct(*[level(f) for f in self.features]))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        fields = json.loads(text)
        return cls(**{**fields, "features": tuple(fields["features"])})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees with their features to the new folder ``path``."""
        spark.createDataFrame([(self.to_json(),)], "trees string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        return cls.from_json(spark.read.text(path).first()[0])


@dataclass
class Boosting:
    """Settings of a boosted model; the loss is that of the subclass.

    ``fit`` reads the levels of ``features``, ``label`` and ``rows``, the number of rows that a row stands for.
    """

    features: tuple[str, ...]
    cuts: list[list[float]]
    label: str
    rounds: int
    step: float
    depth: int
    seed: int
    row_sample: float = 1.0

    def target(self, label: np.ndarray, margin: np.ndarray) -> np.ndarray:
        """What the next tree learns: the downhill direction of the loss."""
        raise NotImplementedError

    def fit(self, cells: DataFrame) -> BoostedTrees:
        inputs = cells.select(*[level(f) for f in self.features], F.col(self.label).cast("double").alias("label"), "rows")
        trees = inputs.mapInPandas(self._grow, "tree int, features array<int>, levels array<int>, leaves array<double>").collect()
        if not trees:
            raise ValueError("there are no rows to learn from")
        return BoostedTrees(self.features, self.cuts, [t.features for t in trees], [t.levels for t in trees],
                            [t.leaves for t in trees])

    def _grow(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat([pd.DataFrame(), *batches])
        if table.empty:
            return
        # In order of the levels, so that neither sums nor samples depend on how the rows came.
        table = table.sort_values(list(table.columns[:-1]))
        groups = [(group, shape, np.ravel_multi_index([table.iloc[:, f].to_numpy(np.int64) for f in group], shape))
                  for group, shape in joined_features([len(c) + 1 for c in self.cuts])]
        label, rows = table["label"].to_numpy(), table["rows"].to_numpy(np.int64)
        random = np.random.default_rng(self.seed)
        margin = np.zeros(len(label))
        for tree in range(self.rounds):
            weight = (rows if self.row_sample == 1 else random.binomial(rows, self.row_sample)).astype(float)
            weighted = weight * (self.target(label, margin) if tree else label)
            node, features, levels = np.zeros(len(label), np.int64), [], []
            for depth in range(self.depth):
                sums, nodes = np.zeros((2, len(self.cuts), 1 << depth, BINS)), np.arange(1 << depth)
                places = [node * math.prod(shape) + code for _, shape, code in groups]
                for (group, shape, _), place in zip(groups, places):
                    for kind, w in enumerate((weight, weighted)):
                        joint = np.bincount(place, w, len(nodes) * math.prod(shape)).reshape(len(nodes), *shape)
                        for axis, f in enumerate(group, 1):
                            others = tuple(a for a in range(1, joint.ndim) if a != axis)
                            sums[kind, f, :, :joint.shape[axis]] = joint.sum(axis=others)
                feature, last_left, means = best_splits(sums)
                node = 2 * node
                for (group, shape, _), place in zip(groups, places):
                    right = np.zeros((len(nodes), *shape), np.int64)
                    for n in nodes[np.isin(feature, group)]:
                        np.moveaxis(right[n], group.index(feature[n]), 0)[last_left[n] + 1:] = 1
                    node += right.ravel()[place]
                features.extend(feature.tolist())
                levels.extend(last_left.tolist())
            leaves = means * (self.step if tree else 1.0)
            margin += leaves[node]
            yield pd.DataFrame({"tree": [tree], "features": [features], "levels": [levels], "leaves": [leaves.tolist()]})


class GBTRegressor(Boosting):
    """Boosted regression trees on squared error."""

    def target(self, label: np.ndarray, margin: np.ndarray) -> np.ndarray:
        return 2 * (label - margin)


class GBTClassifier(Boosting):
    """Boosted trees on log loss, for labels -1 and 1."""

    def target(self, label: np.ndarray, margin: np.ndarray) -> np.ndarray:
        return 4 * label / (1 + np.exp(2 * label * margin))


def joined_features(sizes: list[int]) -> list[tuple[list[int], list[int]]]:
    """Neighbouring features, with their numbers of levels, whose combinations are few enough to sum up in one pass."""
    groups: list[tuple[list[int], list[int]]] = []
    for feature, size in enumerate(sizes):
        if not groups or math.prod(groups[-1][1]) * size > JOINT_LEVELS:
            groups.append(([], []))
        groups[-1][0].append(feature)
        groups[-1][1].append(size)
    return groups


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's split with the least squared error, and the means on its two sides.

    ``sums`` holds the number of rows and the sum of targets by feature, node and level. A
    node that no split improves sends all rows to the left.
    """
    count, total = left = sums.cumsum(axis=-1)
    right_count, right_total = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = total ** 2 / count + right_total ** 2 / right_count - total[..., -1:] ** 2 / count[..., -1:]
    gain = np.where((count > 0) & (right_count > 0), gain, 0.0)
    nodes = np.arange(gain.shape[1])
    by_node = gain.transpose(1, 0, 2).reshape(len(nodes), -1)
    best = by_node.argmax(axis=1)
    feature, last_left = np.where(by_node[nodes, best] > 0, np.divmod(best, BINS), [[0], [BINS - 1]])
    sides = [(t[feature, nodes, last_left], c[feature, nodes, last_left]) for t, c in ((total, count), (right_total, right_count))]
    means = np.stack([np.divide(t, c, out=np.zeros_like(t), where=c > 0) for t, c in sides], axis=1)
    return feature, last_left, means.ravel()
