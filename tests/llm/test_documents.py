"""Similarity join, fingerprints, quality and link trust on small hand-made tables."""

import hashlib
import random

from pyspark.sql import functions as F

from shelfline.llm import syncmers
from shelfline.llm.jaccard_join import choose_bands, jaccard_classes
from shelfline.llm.link_trust import judge_urls
from shelfline.llm.site_quality import TextClassifier, judge_quality
from shelfline.llm.syncmers import fingerprints


def _texts(seed, count, words=60):
    chance = random.Random(seed)
    return [[f"w{chance.randrange(5000)}" for _ in range(words)] for _ in range(count)]


def _brute_force(texts):
    """Class and number of other texts at 0.8 or more, from all pairs of five-word sets."""
    words = [tuple((t or "").split()) for t in texts]
    grams = [{w[i:i + 5] for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    near = lambda a, b: words[a] == words[b] or len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    links = [len({words[b] for b in range(len(texts)) if near(a, b)} - {words[a]}) for a in range(len(texts))]
    return {i: (root[i], links[i]) for i in range(len(texts))}


def test_join_equals_all_pairs(spark):
    chance = random.Random(1)
    texts = _texts(2, 40)
    for base in texts[:10]:  # copies with up to two changed words, which lie on both sides of the limit
        for changes in (0, 1, 1, 2):
            copy = list(base)
            for _ in range(changes):
                copy[chance.randrange(len(copy))] = "changed"
            texts.append(copy)
    plain = [" ".join(t) for t in texts] + ["", None, " ", "one two", "one two", "one three"]
    docs = spark.createDataFrame(list(enumerate(plain)), "doc_id long, text string").withColumn("words", F.lit("clash"))
    got = {r.doc_id: (r.class_id, r.links) for r in jaccard_classes(docs).collect()}
    assert got == _brute_force(plain)
    assert jaccard_classes(docs.limit(0)).count() == 0


def test_bands_reach_their_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert bands * rows <= 150 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_fingerprints_follow_the_text(spark):
    a, b = (" ".join(t) for t in _texts(3, 2, 400))
    docs = spark.createDataFrame([(4, a), (3, b), (2, a), (1, None), (0, "é")], "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints(docs).collect()}
    assert got[4].fingerprint == got[2].fingerprint != got[3].fingerprint
    assert 0.15 < got[4].near_edited < 0.6 and got[4].near_next < 0.05
    assert got[1].n_chars == 0 and got[1].near_edited == 1.0 and got[0].n_chars == 1
    assert fingerprints(docs.limit(0)).count() == 0


def test_edits_borrow_from_the_next_document_whatever_the_ids(spark, monkeypatch):
    monkeypatch.setattr(syncmers, "ROWS_PER_GROUP", 3)
    chance = random.Random(11)
    ids = [-2 ** 63, 2 ** 63 - 1, 0, -1, 1] + [chance.randrange(-2 ** 63, 2 ** 63) for _ in range(60)]
    for some in (ids, list(range(40)), list(range(-9, 9)) + [10 ** 12], [5]):
        texts = {i: " ".join(words) for i, words in zip(some, _texts(12, len(some), 9))}
        order = sorted(some, reverse=True)
        want = {}
        for i, following in zip(order, order[1:] + order[:1]):
            half = len(texts[i]) // 2
            want[i] = hashlib.sha256((texts[i][:len(texts[i]) - half] + texts[following][:half]).encode()).hexdigest()
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        assert {r.doc_id: r.edited_sha256 for r in fingerprints(docs).collect()} == want
    odd = spark.createDataFrame([(None, "a b"), (None, "c"), (-2 ** 63, "d e")], "doc_id long, text string")
    assert fingerprints(odd).count() == 3


def test_groups_of_neighbours_stay_small_however_ids_are_spread(spark, monkeypatch):
    monkeypatch.setattr(syncmers, "ROWS_PER_GROUP", 10)
    monkeypatch.setattr(syncmers, "BORDERS_TOGETHER", 8)
    far = spark.range(3000).union(spark.createDataFrame([(2 ** 62,)], "id long"))
    for ids in (far, spark.range(3000).selectExpr("xxhash64(id) AS id"), spark.range(3000).selectExpr("id * id * id AS id")):
        placed = ids.withColumn("place", syncmers._places(ids, "id"))
        sizes = placed.groupBy("place").agg(F.count("id").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"))
        found = sizes.orderBy("place").collect()
        assert len(found) > 200 and max(r.n for r in found) <= 30
        assert all(one.high < two.low for one, two in zip(found, found[1:]))


def test_fingerprints_place_a_short_passage_of_long_texts(spark):
    a, b, passage = _texts(6, 1, 20_000)[0], _texts(7, 1, 20_000)[0], _texts(8, 1, 50)[0]
    a[3000:3000], b[15_000:15_000] = passage, passage
    docs = spark.createDataFrame([(1, " ".join(a)), (2, " ".join(b))], "doc_id long, text string")
    one, two = ({r.fingerprint[8 * i:8 * i + 8]: at for i, at in enumerate(r.positions)}
                for r in fingerprints(docs).orderBy("doc_id").collect())
    shared = [(one[mark], two[mark]) for mark in one.keys() & two.keys() if 3000 <= one[mark] <= 3045]
    assert len(shared) >= 8 and {y - x for x, y in shared} == {12_000}


def test_quality_on_held_out_documents(spark):
    # Made-up texts: bad ones shout or hold one of two invented insults.
    chance = random.Random(4)
    rows = []
    for i, words in enumerate(_texts(5, 600, 50)):
        good = i % 3 > 0
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 2 else words + [chance.choice(["zonk", "blarg"])] * 3
        rows.append((i, " ".join(words), int(good), f"s{i % 4}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int, site string")
    classifier = TextClassifier.fit(docs.where("doc_id < 400"))
    judged = judge_quality(docs.where("doc_id >= 400"), classifier, F.col("site"), F.lit(None).cast("string"), carry=("doc_id", "good"))
    assert judged.where("judged.keep = (good = 1)").count() >= 195
    odd = spark.createDataFrame([(1, None), (1, None), (None, "  ")], "doc_id long, text string")
    assert judge_quality(odd, classifier, F.lit("s"), F.lit("t"), carry=("doc_id", "text")).count() == 3
    assert judge_quality(odd.limit(0), TextClassifier.fit(docs.limit(0)), F.lit("s"), F.lit("t")).count() == 0


def test_trust_runs_along_links_and_distrust_against_them(spark):
    page = lambda i, url, *links: (i, url, "".join(f'<a href="{link}">x</a>' for link in links))
    pages = spark.createDataFrame([
        page(1, "http://good.org/fr/1", "https://friend.info/"), page(2, "http://friend.info/a"),
        page(3, "HTTP://Fan.info/?q", "//bad.net/x"), page(4, "http://bad.net/x"), page(5, "http://lone.info"),
        (6, None, None), (7, "no scheme", ""), page(8, "http://sub.example.net/en/a")], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == {
        1: ("good.org", "/fr/1", "org/fr/", "allow"), 2: ("friend.info", "/a", None, "allow"),
        3: ("fan.info", "/", None, "block"), 4: ("bad.net", "/x", "net/", "block"), 5: ("lone.info", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("sub.example.net", "/en/a", "example.net/en/", "allow")}
    assert judge_urls(pages.limit(0)).count() == 0
