"""Every stage of the corpus pipeline on a small corpus with odd rows, and on an empty one."""

import random

import pytest

import corpus_pipeline
from shelfline.llm.piece_sampling import PieceVocabulary, join_pieces, model_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _corpus():
    """Made-up documents: every third one shouts; then near and exact copies, personal data and odd rows."""
    chance = random.Random(9)
    rows, labels = [], []
    for i in range(240):
        words = ["".join(chance.choices("aeiourstnl", k=chance.randrange(3, 9))) for _ in range(60)]
        bad = i % 3 == 0
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words) + ".", "en", f"s{i % 4}"))
        labels.append((i, int(not bad), 0))
    good = rows[1][1]
    rows += [(300, good, "en", "s1"), (301, good.replace(good.split()[30], "changed"), "en", "s2"),
             (302, rows[2][1] + " Write to jo.doe@mail.example.com today.", "en", "s1"),
             (303, None, None, None), (304, "", "", ""), (305, " ".join(f"{w}{n}" for n in range(3_000) for w in rows[4][1].split()[:20]), "en", "s1"),
             (None, rows[5][1].replace("a", "o"), "en", "s1"), (306, rows[7][1], "en", "s3"), (306, rows[7][1], "en", "s3")]
    return [(*r, None if r[1] is None else len(r[1])) for r in rows], labels


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows, labels = _corpus()
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_decisions_of_all_stages_take_effect(spark, corpus):
    docs, after = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus).checkpoint()
        after[name] = docs.collect()
    good, distinct, hidden, mixed, pieces = after.values()
    assert {r.doc_id for r in good} >= {1, 2, 300, 301, 302, 305} and not {r.doc_id for r in good} & set(range(0, 240, 3))
    ids = [r.doc_id for r in distinct]
    assert {1, 2, 305} <= set(ids) and not {300, 301, 306} & set(ids) and len(ids) == len(set(ids))
    assert len(hidden) == len(distinct) and not any("jo.doe@" in (r.text or "") for r in hidden)
    assert {r.doc_id for r in mixed} <= set(ids) and all(r.n_chars == len(r.text) for r in mixed if r.text is not None)
    assert len(pieces) == len(mixed) and all(r.exact for r in pieces if r.pieces is not None)
    vocabulary, texts = PieceVocabulary(model_path()), {r.doc_id: r.text for r in mixed}
    assert all(join_pieces(r.pieces, vocabulary) == texts[r.doc_id] for r in pieces if r.pieces is not None)


def test_stages_take_an_empty_table(spark, corpus):
    docs = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus)
        assert docs.count() == 0
