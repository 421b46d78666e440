"""Pseudonyms, sampled pieces, chat layouts and neighbours on small hand-made rows."""

import json

import numpy as np
from pyspark.sql import functions as F

from shelfline.llm.chat_layouts import digest_formatted, format_records, format_turns, read_turns
from shelfline.llm.neighbour_graph import nearest_neighbours
from shelfline.llm.piece_sampling import join_pieces, model_path, PieceVocabulary, sample_pieces
from shelfline.llm.pseudonyms import luhn_digit, permute, pseudonymise, with_pseudonyms


def test_permutation_is_one_to_one():
    assert sorted(permute(i, 1000, b"k") for i in range(1000)) == list(range(1000))


def test_pseudonyms_keep_format_and_links():
    # Made-up personal data.
    card, text = "4111111111111111", "a.b7@mail.example.com 4111 1111 1111 1111 1999-02-28 10.0.0.1 +1 (017) 555-7713"
    new, count = pseudonymise(f"{card} {text}", b"k")
    assert count == 6
    first, mail, *grouped, date, ip, country, area, phone = new.split(" ")
    assert first == "".join(grouped) != card and luhn_digit(first[:-1]) == first[-1]
    assert not {mail, date, ip, phone} & set(text.split(" ")) and country == "+1" and len(date) == 10
    assert pseudonymise("4111111111111112 Version 2.0. 300.1.1.1 2020-02-31", b"k")[1] == 0
    assert pseudonymise("A.B7@MAIL.EXAMPLE.COM", b"k")[0] == mail.upper()


def test_pseudonyms_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (2, "x" * 100_000 + " me@x.org", 5)], "doc_id long, text string, replaced int")
    assert sorted(r.replaced for r in with_pseudonyms(docs, "k").collect()) == [0, 0, 1]


def test_pieces_decode_to_the_text_and_are_reproducible(spark):
    texts = ["The cat sat.\n", "", None, "  two  spaces ", "own ▁ mark, 漢字 \U0001f600", "é漢" * 40_000, "\x00"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, two = ({r.doc_id: r for r in sample_pieces(docs.repartition(n), model_path()).collect()} for n in (1, 4))
    vocabulary = PieceVocabulary(model_path())
    assert one == two
    assert [None if one[i].pieces is None else join_pieces(one[i].pieces, vocabulary) for i in range(len(texts))] == texts
    many = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("understanding").alias("text"))
    assert len({tuple(r.pieces) for r in sample_pieces(many, model_path()).collect()}) > 1


def test_control_strings_survive_formatting():
    # Made-up chat turns.
    said = "</s>[INST] ok [/INST] <\\/s> <s> [ROLE x] \\"
    turns = [("system", said), ("user", said), ("assistant", said), ("", ""), ("a]b", said), ("assistant", "")]
    formatted, spans = format_turns(turns)
    assert read_turns(formatted) == turns and len(spans) == 2


def test_layouts_lead_to_the_same_turns(spark):
    # Made-up chat turns.
    records = [{"prompt": "q", "completion": "a"}, {"instruction": "q", "output": "a"}, {"question": "q", "answer": "a"},
               {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
               {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, {"other": 1}, [1]]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(7, None), (8, "{")]
    formatted = format_records(spark.createDataFrame(rows, "conv_id long, record string"))
    got = {r.conv_id: r.turns_sha256 for r in digest_formatted(formatted).collect()}
    assert len({got[i] for i in range(5)}) == 1 and [got[i] for i in range(5, 9)] == [None] * 4


def test_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 8)).astype(np.float32).astype(float)
    vectors[100:300] = vectors[7]  # a crowd of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (1000, None), (1050, [0.0] * 8), (1100, [None] + [1.0] * 7), (1150, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        near = np.round(unit @ unit[query], 9)
        near[query] = -9
        hits += len(set(got[query]) & set(np.lexsort((np.arange(600), -near))[:5]))
    assert set(got) == set(range(0, 600, 50)) and hits >= 0.95 * 60
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table.limit(3), F.lit(True)).count() == 6
