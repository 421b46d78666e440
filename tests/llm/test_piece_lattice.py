"""Sampled segmentations against an enumeration of all ways to spell a word."""

from collections import Counter

import numpy as np
import pytest

from shelfline.llm import piece_sampling as module


@pytest.fixture(scope="module")
def vocabulary():
    return module.PieceVocabulary(module.model_path())


def _all_ways(vocabulary, text):
    """Every spelling of a text in vocabulary pieces, with its probability."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=module.model_path())
    chance = {model.id_to_piece(i): (i, (module.RANK_OFFSET - model.get_score(i)) ** -module.SHARPNESS)
              for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    ways = {(): 1.0}
    whole, found = "▁" + text.replace(" ", "▁"), {0: ways}
    for end in range(1, len(whole) + 1):
        found[end] = {ids + (chance[whole[start:end]][0],): p * chance[whole[start:end]][1]
                      for start in range(end) if whole[start:end] in chance for ids, p in found[start].items()}
    total = sum(found[len(whole)].values())
    return {ids: p / total for ids, p in found[len(whole)].items()}


@pytest.mark.parametrize("text", ["token", "   ab", "the"])
def test_drawn_shares_equal_the_enumeration(vocabulary, text):
    n = 40_000
    keys = np.random.default_rng(7).integers(0, 2 ** 62, n)
    ids, counts = module.segment([text] * n, keys, vocabulary)
    ends = np.cumsum(counts)
    drawn = Counter(tuple(ids[end - count:end].tolist()) for end, count in zip(ends, counts))
    want = _all_ways(vocabulary, text)
    assert set(drawn) <= set(want) and len(want) > 2
    assert all(abs(drawn[way] / n - p) < 5 * (p / n) ** 0.5 + 1e-4 for way, p in want.items())


def test_pieces_may_cross_any_place_in_a_long_word(vocabulary):
    n = 30
    ids, counts = module.segment(["ing" * 5_000] * n, np.arange(n), vocabulary)
    ends = [set(np.cumsum([len(vocabulary.texts[i]) for i in part]).tolist()) for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert all(max(e) == 15_001 for e in ends)
    assert all(any(cut not in e for e in ends) for cut in range(48, 15_001, 48))


def test_portions_do_not_change_the_draw(vocabulary, monkeypatch):
    texts = ["The quick  brown fox, ", " jumps\n    over", "", "x" * 500, "日本語 テキスト ▁"]
    whole = module.segment(texts, np.arange(5), vocabulary)
    monkeypatch.setattr(module, "LATTICE_CHARACTERS", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, module.segment(texts, np.arange(5), vocabulary)))
    ends = np.cumsum(whole[1])
    assert [module.join_pieces(whole[0][e - n:e], vocabulary) for e, n in zip(ends, whole[1])] == texts
