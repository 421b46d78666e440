"""Sampled SentencePiece segmentations that decode to the exact text.

A text is cut before each run of spaces. For each distinct word, with the spaces
before it, the lattice of all ways to spell it in vocabulary pieces is filtered
forward: every position gets the total probability of the ways that lead to it. Going backward from the end, pieces are
then drawn in proportion to the ways through them, which samples whole
segmentations exactly. The random numbers come from a hash of the row's key and
of the place in the text, so a row is always segmented alike.

The vocabulary ranks its pieces by merge order; a piece's probability falls with
its rank. Characters that are no piece are spelled in bytes.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text_batches import cut_batches
from shelfline.sources.tables import read_source

MODEL_FILE = "piece_bpe_32k.model"
#: Below 1 the sample spreads over more segmentations, above 1 over fewer.
SHARPNESS = 1.0
RANK_OFFSET = 10.0
#: Texts that are segmented together, and the characters of distinct words whose lattices are held at once.
#: Only a single longer text, or word, takes more.
TEXT_BYTES = 3_000_000
LATTICE_CHARACTERS = 250_000
SPACE = "▁"
#: A code point for the text's own U+2581, which stands for a space in pieces.
OWN_MARK = 0x110000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _extend(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of strings that have grown by one character each."""
    mixed = (hashes ^ characters.astype(np.uint64)) * _MIX + np.uint64(1)
    return mixed ^ (mixed >> np.uint64(32))


class PieceVocabulary:
    """Pieces of a SentencePiece model with probabilities, small enough to send to every task."""

    def __init__(self, path: str, sharpness: float = SHARPNESS):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.texts: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int64)
        pieces: dict[str, tuple[int, float]] = {}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                self.texts.append(bytes([value]))
                continue
            self.texts.append(piece.replace(SPACE, " ").encode())
            if not (model.is_control(i) or model.is_unknown(i) or SPACE in piece.lstrip(SPACE)):
                pieces[piece] = (i, -sharpness * np.log(RANK_OFFSET - model.get_score(i)))
        self.longest = max(map(len, pieces))
        self.rarest = min(p for _, p in pieces.values())
        # All beginnings of pieces, so that a search stops where no piece goes on.
        beginnings = sorted({piece[:n] for piece in pieces for n in range(1, len(piece) + 1)})
        hashes = np.zeros(len(beginnings), np.uint64)
        for n in range(self.longest):
            longer = np.array([i for i, t in enumerate(beginnings) if len(t) > n])
            hashes[longer] = _extend(hashes[longer], np.array([ord(beginnings[i][n]) for i in longer]))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        found = [pieces.get(beginnings[i], (-1, -np.inf)) for i in order]
        self.ids, self.chances = np.array([i for i, _ in found]), np.array([p for _, p in found])


class _Numbering(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _edges(characters: np.ndarray, room: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, ...]:
    """Every piece that fits: its start, end, id and log probability."""
    at, hashes, found = np.arange(len(characters)), np.zeros(len(characters), np.uint64), []
    for length in range(1, vocabulary.longest + 1):
        hashes = _extend(hashes, characters[at + length - 1])
        entry = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
        known = vocabulary.hashes[entry] == hashes
        piece = known & (vocabulary.ids[entry] >= 0)
        found.append((at[piece], at[piece] + length, vocabulary.ids[entry[piece]], vocabulary.chances[entry[piece]]))
        if length == 1:  # a character that is no piece is spelled in bytes
            other = at[~piece]
            found.append((other, other + 1, len(vocabulary.texts) + characters[other].astype(np.int64),
                          np.full(len(other), vocabulary.rarest)))
        going = known & (room[at] > length)
        at, hashes = at[going], hashes[going]
    return tuple(map(np.concatenate, zip(*found)))


def _filter_forward(words: list[str], vocabulary: PieceVocabulary) -> tuple[np.ndarray, ...]:
    """The lattices of all words in one row of characters, each word after a space.

    Node ``i`` lies before character ``i``. Returns for every edge, by end node,
    where it starts, its piece, and its end node less 1 plus the share of the ways
    into that node up to and with this edge; and where each word starts and ends.
    """
    characters = np.frombuffer((" " + " ".join(words)).encode("utf-32-le"), np.uint32).copy()
    characters[characters == ord(SPACE)] = OWN_MARK
    characters[characters == ord(" ")] = ord(SPACE)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    place = np.arange(len(characters)) - np.repeat(starts, lengths)
    source, end, piece, chance = _edges(characters, np.repeat(lengths, lengths) - place, vocabulary)

    # All nodes at one distance from the start of their word are reached at once. Logarithms bear words of any length.
    depth = place[end - 1]
    order = np.lexsort((end, depth))
    ways, into = np.zeros(len(characters) + 1), np.empty(len(end))
    fresh = place[source] == 0
    bounds = np.searchsorted(depth[order], np.arange(lengths.max() + 1))
    for start, stop in zip(bounds, bounds[1:]):
        edges = order[start:stop]
        sums = np.where(fresh[edges], 0.0, ways[source[edges]]) + chance[edges]
        first = np.flatnonzero(np.diff(end[edges], prepend=-1))
        most = np.maximum.reduceat(sums, first)
        beyond = np.exp(sums - np.repeat(most, np.diff(np.append(first, len(edges)))))
        ways[end[edges[first]]] = most + np.log(np.add.reduceat(beyond, first))
        into[edges] = sums
    order = np.argsort(end, kind="stable")
    source, end, piece = source[order], end[order], piece[order]
    parts = np.exp(into[order] - ways[end])
    share = np.cumsum(parts)
    first = np.flatnonzero(np.diff(end, prepend=-1))
    share -= np.repeat(share[first] - parts[first], np.diff(np.append(first, len(end))))
    share = np.minimum(share, 1.0)
    share[np.append(first[1:], len(end)) - 1] = 1.0
    return source, piece, end - 1 + share, starts, ends


def _uniform(key: np.ndarray, place: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 to below 1 from the row's key, the word's place and the step."""
    x = key + place * _MIX + np.uint64(step * 0xD1B54A32D192ED03 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(34)).astype(np.float64) / 2.0 ** 30


def _words(text: str) -> list[str]:
    """The text in parts that each follow a space; further spaces stay before their word."""
    return [part[1:] for part in re.findall(" +[^ ]*", f" {text}")] if "  " in text or text[:1] == " " else text.split(" ")


def _portions(words: list[str]) -> Iterator[tuple[int, int]]:
    """Cut the list where its words reach the characters that a lattice may hold."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    start = 0
    while start < len(words):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + LATTICE_CHARACTERS, side="right")))
        yield start, stop
        start = stop


def segment(texts: list[str], keys: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and the number of ids of each text."""
    numbers = _Numbering()
    given = [list(map(numbers.__getitem__, _words(text))) for text in texts]
    words = np.fromiter(map(len, given), np.int64, len(given))
    word = np.fromiter(itertools.chain.from_iterable(given), np.int64, int(words.sum()))
    rows = np.repeat(keys.astype(np.uint64), words)
    place = (np.arange(len(word)) - np.repeat(np.cumsum(words) - words, words)).astype(np.uint64)
    steps, drawn, distinct = np.zeros(len(word), np.int64), [], list(numbers)
    del given, numbers
    by_word = np.argsort(word, kind="stable")
    for first, stop in _portions(distinct):
        source, piece, reach, starts, ends = _filter_forward(distinct[first:stop], vocabulary)
        at = by_word[slice(*np.searchsorted(word, (first, stop), sorter=by_word))]
        start, node = starts[word[at] - first], ends[word[at] - first]
        # Sample backward, a piece of every unfinished word at a time.
        for step in itertools.count():
            edge = np.searchsorted(reach, node - 1 + _uniform(rows[at], place[at], step), side="right")
            drawn.append((at, step, piece[edge].astype(np.int32)))
            steps[at] += 1
            node = source[edge]
            going = node > start
            if not going.any():
                break
            at, start, node = at[going], start[going], node[going]
    last = np.cumsum(steps) - 1
    ids = np.empty(int(steps.sum()), np.int64)
    for at, step, pieces in drawn:
        ids[last[at] - step] = pieces
    return _spell(ids, np.add.reduceat(steps, np.cumsum(words) - words), vocabulary)


def _spell(ids: np.ndarray, per_text: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Write characters that are no piece as their bytes."""
    size = len(vocabulary.texts)
    other = np.flatnonzero(ids >= size)
    if not len(other):
        return ids.astype(np.int32), per_text
    points, which = np.unique(ids[other] - size, return_inverse=True)
    coded = [(SPACE if p == OWN_MARK else chr(p)).encode() for p in points]
    lengths = np.ones(len(ids), np.int64)
    lengths[other] = np.array([len(c) for c in coded])[which]
    out, start = np.repeat(ids, lengths), np.cumsum(lengths) - lengths
    for n in range(4):
        more = lengths[other] > n
        values = np.array([c[n] if len(c) > n else 0 for c in coded])
        out[start[other[more]] + n] = vocabulary.byte_ids[values[which[more]]]
    return out.astype(np.int32), np.add.reduceat(lengths, np.cumsum(per_text) - per_text)


def join_pieces(ids, vocabulary: PieceVocabulary) -> str:
    """The text that piece ids stand for, without the space before its first word."""
    return b"".join(map(vocabulary.texts.__getitem__, ids)).decode()[1:]


def sample_pieces(docs: DataFrame, model_path: str, *, key: str = "doc_id", text: str = "text", seed: int = 5,
                  sharpness: float = SHARPNESS) -> DataFrame:
    """Sampled piece ids of each text.

    Returns ``key``, ``pieces``, ``n_pieces`` and ``exact``: whether the ids,
    decoded again, give the very text. A null text has null pieces, none of them
    and a null ``exact``; an empty one has the piece of the leading space. Rows with
    equal keys and texts get equal pieces. Other columns are left out.
    """
    vocabulary = PieceVocabulary(model_path, sharpness)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in cut_batches(batches, 2, TEXT_BYTES):
            given = batch.column(2).to_pylist()
            missing = np.array([t is None for t in given])
            ids, counts = segment([t or "" for t in given], batch.column(1).to_numpy(), pieces)
            ends = np.concatenate([[0], np.cumsum(counts)])
            exact = [None if t is None else join_pieces(ids[a:b].tolist(), pieces) == t for t, a, b in zip(given, ends, ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids), mask=pa.array(missing))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists, pa.array(np.where(missing, 0, counts), pa.int32()), pa.array(exact, pa.bool_())],
                [key, "pieces", "n_pieces", "exact"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.xxhash64(F.lit(seed), F.col(key)), text).mapInArrow(
        encode, f"`{key}` {kind}, pieces array<int>, n_pieces int, exact boolean")


def model_path() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of all documents."""
    return sample_pieces(read_source(spark, folder, "documents"), model_path())
