"""Merkle manifests against a plain tree built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfline.llm import merkle


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _levels(nodes, fanout):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


def _beside(levels, at, fanout):
    found = []
    for level in levels[:-1]:
        start = at - at % fanout
        found += [n for i, n in enumerate(level[start:start + fanout], start) if i != at]
        at //= fanout
    return found


def _plain_manifest(rows, fanout):
    """(id, leaf) -> (subroot, root, digest of the proof)."""
    groups = {}
    for doc, lang, leaf in rows:
        groups.setdefault("" if lang is None else "1" + lang, []).append((doc is not None, doc or 0, leaf))
    names = sorted(groups, key=str.encode)
    trees = {name: _levels([leaf for *_, leaf in sorted(groups[name])], fanout) for name in names}
    top = _levels([trees[name][-1][0] for name in names], fanout)
    return {(doc if known else None, leaf): (trees[name][-1][0], top[-1][0], _hash(
        *_beside(trees[name], at, fanout), *_beside(top, i, fanout)))
        for i, name in enumerate(names) for at, (known, doc, leaf) in enumerate(sorted(groups[name]))}


@pytest.mark.parametrize("fanout, block", [(2, 256), (2, 4), (3, 9)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    # A hot group, single rows, a null and an empty language, and one beyond the first plane.
    langs = ["en"] * 5 + [None, "de", "de"]
    rows = [(i, langs[i % 8], f"text {i}" * (i % 5)) for i in range(700)] + [
        (900, "", ""), (901, "\U0001f600", None), (902, "～", "x" * 200_000), (None, "de", "without an id")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("replaced"))
    given = docs.withColumn("leaf", merkle.record_digest("doc_id", "text"))
    got = merkle.merkle_manifest(given, fanout=fanout).withColumn("digest", merkle.proof_digest("proof")).withColumn(
        "folded", merkle.fold_proof("leaf", "proof")).collect()
    leaves = [(doc, lang, _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, text)))) for doc, lang, text in rows]
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.digest) for r in got} == _plain_manifest(leaves, fanout)
    assert len(got) == len(rows) and all(r.folded == r.root for r in got)


def test_repeated_lone_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y")], "doc_id long, lang string, leaf string")
    one, two = (merkle.merkle_manifest(docs.repartition(n)).collect() for n in (1, 3))
    assert len(one) == 3 and {r.root for r in one} == {r.root for r in two} == {_hash(_hash("x", "x"), _hash("y"))}
    lone = merkle.merkle_manifest(docs.limit(1)).first()
    assert (lone.subroot, lone.root, lone.proof) == ("x", "x", [])
    assert merkle.merkle_manifest(docs.limit(0)).count() == 0
