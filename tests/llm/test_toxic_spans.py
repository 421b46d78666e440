"""The toxicity tagger against all taggings of short sentences, and on held-out made-up documents."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfline.llm.text_batches import cut_batches
from shelfline.llm.toxic_spans import ToxicTagger, score_toxicity, tag_chances


def test_chances_equal_a_sum_over_all_taggings():
    chance = np.random.default_rng(4)
    lengths, moves = np.array([3, 1, 5, 2]), chance.normal(size=(2, 2))
    weights = chance.normal(size=lengths.sum())
    want, moved, start = [], np.zeros((2, 2)), 0
    for length in lengths:
        own, total, toxic, pairs = weights[start:start + length], 0.0, np.zeros(length), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=int(length)):
            steps = list(zip(tags, tags[1:]))
            weight = np.exp(np.dot(tags, own) + sum(moves[s] for s in steps))
            total += weight
            toxic += weight * np.array(tags)
            for s in steps:
                pairs[s] += weight
        want += list(toxic / total)
        moved += pairs / total
        start += length
    chances, expected = tag_chances(weights, lengths, moves)
    assert np.allclose(chances, want) and np.allclose(expected, moved)


def _documents(chance, n, first):
    """Made-up documents; the toxic ones hold forms of two made-up insults."""
    words = ["".join(chance.choice(list("abcdeilnorst"), size=chance.integers(2, 9))) for _ in range(300)]
    rows = []
    for i in range(first, first + n):
        text = list(chance.choice(words, size=40))
        if i % 4 == 0:
            text[7] = chance.choice(["zwurgel", "quaxor"]) + chance.choice(["", "en", "s", "ish", "ling"]) + ","
        rows.append((i, " ".join(text), int(i % 4 == 0), "clash"))
    return rows


def test_unseen_forms_are_found_and_clean_documents_left_alone(spark):
    rows = _documents(np.random.default_rng(5), 800, 0)
    labelled = spark.createDataFrame(rows + [(None, None, 1, ""), (-1, "x", None, ""), (-2, "", 0, "")],
                                     "doc_id long, text string, toxic int, score string")
    tagger = ToxicTagger.fit(labelled)
    new = [(1, "all is well. quaxoresque 😀! a zwurgelhaft, they said"), (2, "all is well. they said"), (3, None), (4, ""), (5, " \n"),
           (6, "ab " * 300_000 + "Zwurgels"), (2, "all is well. they said")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in new], "doc_id long, text string, spans_note string")
    got = score_toxicity(docs, tagger, carry=("doc_id", "text", "spans_note")).collect()
    found = {r.doc_id: [r.text[s.start:s.stop] for s in r.spans] for r in got}
    assert len(got) == 7 and {r.spans_note for r in got} == {"kept"}
    assert found == {1: ["quaxoresque", "zwurgelhaft,"], 2: [], 3: [], 4: [], 5: [], 6: ["Zwurgels"]}
    assert all((r.score > 0.7) == (r.doc_id in (1, 6)) and 0 <= r.score <= 1 for r in got)
    held_out = spark.createDataFrame(_documents(np.random.default_rng(6), 200, 0), "doc_id long, text string, toxic int, note string")
    wrong = score_toxicity(held_out, tagger, carry=("doc_id", "toxic")).where((F.col("score") >= 0.7) != (F.col("toxic") == 1))
    assert wrong.count() <= 2


def test_without_usable_labels_all_texts_score_alike(spark):
    rows = spark.createDataFrame([(1, "a b", 1), (2, "c", 1)], "doc_id long, text string, toxic int")
    for labelled, score in ((rows, 1.0), (rows.limit(0), 0.0)):
        assert {r.score for r in score_toxicity(rows, ToxicTagger.fit(labelled)).collect()} == {score}
    assert score_toxicity(rows.limit(0), ToxicTagger.fit(rows)).count() == 0


def test_batches_are_cut_by_bytes():
    texts = ["aaaa", None, "é", "b" * 50, "", "cc", "d" * 9, "e"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(texts)], ["id", "text"])
    parts = [b.column(1).to_pylist() for b in cut_batches(iter([batch]), 1, 10)]
    assert sum(parts, []) == texts and all(len(p) == 1 or sum(len((t or "").encode()) for t in p) <= 10 for p in parts)
