"""Toxic spans of a text, found by a linear-chain conditional random field.

Every word of a sentence is tagged as toxic or not. The field weighs how a word
begins, so that it knows forms it has never seen, and the tag before; forward and
backward passes give the chance of each tag, given the whole sentence. A document
scores as high as its most surely toxic word, and words above even odds form the spans.

Training needs tagged words, but labels are given for whole documents. In a toxic
document, those words are tagged whose beginnings are common in toxic documents and
rare in others. Words that merely keep company with them, as in a crowd of near
copies, occur in fewer toxic documents; they are less surely toxic and stay untagged.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfline.llm.text_batches import cut_batches
from shelfline.llm.workspace import Workspace
from shelfline.sources.tables import read_source

#: Training uses at most about this many labelled documents, and this many sentences with and without toxic words.
MAX_LABELLED = 20_000
MAX_SENTENCES = 10_000
#: Sentences are cut after so many words for training only.
TRAINING_WORDS = 100
#: Words are told apart by their first so many letters.
BEGINNINGS = range(3, 9)
#: A toxic beginning is at least so many times more common in toxic documents, even if chance, at so many
#: standard errors, favoured it.
MIN_TIMES = 4.0
MARGIN = 3.0
#: Of a toxic document's candidates, those are tagged that are surely at least so toxic, relative to the most toxic one.
SHARE_OF_MOST = 0.3
STEPS = 150
#: Pull toward 0 that makes common beginnings carry more than rare ones, and the weights too small to keep.
SHRINKAGE = 0.1
NEGLIGIBLE = 0.01
TEXT_BYTES = 4_000_000
STRONGEST = 30.0
RESULT = "score double, spans array<struct<start: int, stop: int>>"


def plain_word(word: str) -> str:
    """A word in lower case without anything but letters and digits."""
    return word.lower() if word.isalnum() else "".join(filter(str.isalnum, word.lower()))


def beginnings(word: str) -> list[str]:
    """How a plain word begins, from short to long; shorter words stand for themselves."""
    return [word[:n] for n in BEGINNINGS if n <= len(word)] or [word]


def _ends_sentence(word: str) -> bool:
    return word[-1] in ".!?"


def tag_chances(weights: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each word is toxic, and the expected number of moves between tags.

    ``weights`` are the words' log odds in a row, ``lengths`` the words per sentence, and
    ``moves[i, j]`` the log weight of tag ``j`` after tag ``i``. All sentences advance a word at a time.
    """
    odds, move = np.exp(np.clip(weights, -STRONGEST, STRONGEST)), np.exp(moves)
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    going = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    chances, expected, forward = np.empty(len(weights)), np.zeros((2, 2)), []
    for step, n in enumerate(going):
        toxic = odds[first[:n] + step]
        other = 1.0
        if step:
            before = forward[-1][:n]
            toxic = toxic * (before * move[1, 1] + (1 - before) * move[0, 1])
            other = before * move[1, 0] + (1 - before) * move[0, 0]
        forward.append(toxic / (toxic + other))
    backward = np.empty(0)
    for step in range(len(going) - 1, -1, -1):
        here, ahead = forward[step], len(backward)
        back = np.full(len(here), 0.5)
        if ahead:
            follows = np.stack([1 - backward, odds[first[:ahead] + step + 1] * backward])
            other, toxic = move @ follows
            back[:ahead] = toxic / (toxic + other)
            pairs = np.stack([1 - here[:ahead], here[:ahead]])[:, None] * move[:, :, None] * follows
            expected += (pairs / pairs.sum((0, 1))).sum(2)
        both = here * back
        chances[first[:len(here)] + step] = both / (both + (1 - here) * (1 - back))
        backward = back
    return chances, expected


class ToxicTagger:
    """Weights of the field, small enough to send to every task."""

    def __init__(self, weights: dict[str, float], base: float, moves: np.ndarray, default: float | None = None):
        self.weights, self.base, self.moves, self.default = weights, base, moves, default

    @classmethod
    def fit(cls, labelled: DataFrame, max_labelled: int = MAX_LABELLED, max_sentences: int = MAX_SENTENCES) -> ToxicTagger:
        """Train on ``doc_id``, ``text`` and ``toxic`` (1 or 0); other rows are left out.

        Above ``max_labelled`` rows, a sample by the hash of the id is used. If nothing tells
        toxic documents from others, every text scores their share (0 without any rows).
        """
        work = Workspace(labelled.sparkSession)
        known = labelled.where("toxic IN (0, 1) AND text IS NOT NULL")
        rows = known.select("doc_id").count()
        if rows > max_labelled:
            known = known.where(F.pmod(F.xxhash64(F.lit(21), "doc_id"), F.lit(1_000_000)) < 1_000_000 * max_labelled // rows)
        sample = work.keep(known.select("text", F.col("toxic").cast("int").alias("toxic")), "sample")
        candidates = toxic_beginnings(sample)
        sentences = work.keep(tagged_sentences(sample, candidates), "sentences")
        # Toxic ones, those that only look like it, and others.
        found = [(r.words, r.tags) for kind in (2, 1, 0) if candidates for r in
                 sentences.where(F.col("kind") == kind).orderBy("place", "words").limit(max_sentences).collect()]
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        work.drop("sample", "sentences")
        return cls._learn(found, candidates) if found else cls({}, 0.0, np.zeros((2, 2)), share)

    @classmethod
    def _learn(cls, sentences: list[tuple[list[str], list[int]]], candidates: dict[str, float]) -> ToxicTagger:
        """Climb the likelihood of the tagged sentences, each candidate's weight at a pace of its own."""
        lengths = np.array([len(tags) for _, tags in sentences])
        tags = np.fromiter((t for _, ts in sentences for t in ts), np.int64, int(lengths.sum()))
        distinct = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in sentences for w in words))}
        word = np.fromiter((distinct[w] for words, _ in sentences for w in words), np.int64, len(tags))
        parts = [[p for p in beginnings(w) if p in candidates] for w in distinct]
        numbers = {p: i for i, p in enumerate(dict.fromkeys(itertools.chain.from_iterable(parts)))}
        owner = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
        part = np.fromiter((numbers[p] for ps in parts for p in ps), np.int64, len(owner))
        sentence = np.repeat(np.arange(len(lengths)), lengths)
        inside = sentence[1:] == sentence[:-1]
        moved = np.bincount(2 * tags[:-1][inside] + tags[1:][inside], minlength=4).reshape(2, 2)
        values = before = np.zeros(len(numbers) + 5)  # of beginnings, of any word, and of the four moves
        pace = np.full(len(values), 0.1)
        for _ in range(STEPS):
            weights = np.bincount(owner, values[part], len(parts)) + values[-5]
            chances, expected = tag_chances(weights[word], lengths, values[-4:].reshape(2, 2))
            missing = np.bincount(word, tags - chances, len(parts))
            slope = np.concatenate([np.bincount(part, missing[owner], len(numbers)), [missing.sum()], (moved - expected).ravel()])
            slope -= SHRINKAGE * values
            # Longer strides while the slope keeps its direction, shorter ones once it turns.
            pace = np.clip(pace * np.choose(np.sign(slope * before).astype(int) + 1, (0.5, 1.0, 1.2)), 1e-6, 1.0)
            values, before = values + np.sign(slope) * pace, slope
        kept = {p: float(values[i]) for p, i in numbers.items() if abs(values[i]) > NEGLIGIBLE}
        return cls(kept, float(values[-5]), values[-4:].reshape(2, 2))

    def _log_odds(self, word: str) -> float:
        weights = self.weights
        return self.base + sum([weights.get(p, 0.0) for p in beginnings(plain_word(word))])

    def tag(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
        """The score of each text and its toxic spans, from one code point up to before another."""
        given = [text.split() for text in texts]
        counts = np.fromiter(map(len, given), np.int64, len(given))
        scores, spans = np.zeros(len(texts)), [[] for _ in texts]
        if self.default is not None:
            return scores + self.default, spans
        if not counts.any():
            return scores, spans
        distinct = {w: i for i, w in enumerate(dict.fromkeys(itertools.chain.from_iterable(given)))}
        number = np.fromiter(map(distinct.__getitem__, itertools.chain.from_iterable(given)), np.int64, int(counts.sum()))
        weights = np.fromiter(map(self._log_odds, distinct), np.float64, len(distinct))
        last = np.fromiter(map(_ends_sentence, distinct), bool, len(distinct))[number]
        ends = np.cumsum(counts)
        last[ends[counts > 0] - 1] = True
        lengths = np.diff(np.flatnonzero(last), prepend=-1)
        chances, _ = tag_chances(weights[number], lengths, self.moves)
        scores[counts > 0] = np.maximum.reduceat(chances, (ends - counts)[counts > 0])
        for i in np.flatnonzero(scores > 0.5):
            toxic = chances[ends[i] - counts[i]:ends[i]] > 0.5
            places = [m.span() for m in re.finditer(r"\S+", texts[i])]
            for is_toxic, run in itertools.groupby(zip(toxic, places), key=lambda t: t[0]):
                if is_toxic:
                    run = list(run)
                    spans[i].append({"start": run[0][1][0], "stop": run[-1][1][1]})
        return scores, spans


def toxic_beginnings(sample: DataFrame) -> dict[str, float]:
    """Beginnings of words that are surely more common in toxic documents, with how many times more.

    ``sample`` is the bounded training sample, so few of them leave Spark. Each batch is counted by itself first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches, 0, TEXT_BYTES):
            found = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(map(plain_word, text.split())) - {""}
                found[toxic].update(set(itertools.chain.from_iterable(map(beginnings, words))))
            parts = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), *[pa.array([f[p] for p in parts], pa.int64()) for f in found]],
                                             ["part", "other", "toxic"])

    counts = (sample.dropDuplicates(["text"]).select("text", "toxic").mapInArrow(count, "part string, other long, toxic long")
              .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    toxic, other = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    # The least number of toxic documents and the most others that chance would readily explain.
    least, most = F.col("toxic") - MARGIN * F.sqrt("toxic"), F.col("other") + MARGIN
    times = least / most * (((other or 0) + 1) / ((toxic or 0) + 1))
    found = counts.select("part", times.alias("times")).where(F.col("times") > MIN_TIMES)
    return {r["part"]: r["times"] for r in found.collect()}


def tagged_sentences(sample: DataFrame, candidates: dict[str, float]) -> DataFrame:
    """All sentences of the sample with a tag per word.

    ``kind`` is 2 with toxic words, 1 with untagged ones that begin alike, else 0; ``place`` orders them at random.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches, 0, TEXT_BYTES):
            sentences, tags, kinds = [], [], []
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                given = text.split()
                plain = [plain_word(w) for w in given]
                support = [max(candidates.get(p, 0) for p in beginnings(w)) for w in plain]
                least = SHARE_OF_MOST * max(support, default=0) if toxic else float("inf")
                start = 0
                for i, word in enumerate(given):
                    if _ends_sentence(word) or i + 1 in (len(given), start + TRAINING_WORDS):
                        sentences.append(plain[start:i + 1])
                        tags.append([int(n > 0 and n >= least) for n in support[start:i + 1]])
                        kinds.append(2 if any(tags[-1]) else int(any(support[start:i + 1])))
                        start = i + 1
            yield pa.RecordBatch.from_arrays([pa.array(sentences, pa.list_(pa.string())), pa.array(tags, pa.list_(pa.int32())),
                                              pa.array(kinds, pa.int32())], ["words", "tags", "kind"])

    return sample.select("text", "toxic").mapInArrow(cut, "words array<string>, tags array<int>, kind int").withColumn(
        "place", F.xxhash64(F.lit(22), "words"))


def score_toxicity(docs: DataFrame, tagger: ToxicTagger, *, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns that ``carry`` names, ``score`` (0 to 1) and ``spans``, a row per row of ``docs``.

    A span gives the code points from ``start`` to before ``stop``. Null texts and those without words score 0,
    unless the tagger knows no toxic words. Repeated rows get equal results. No rows are shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    fields = [StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(carry)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches, len(carry), TEXT_BYTES):
            scores, spans = shared.value.tag([t or "" for t in batch.column(len(carry)).to_pylist()])
            places = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], pa.array(scores), places],
                                             [*[f.name for f in fields], "score", "spans"])

    kind = StructType([*fields, *StructType.fromDDL(RESULT).fields])
    scored = docs.select(*[F.col(f"`{c}`").alias(f.name) for c, f in zip(carry, fields)], F.col(text).alias("text")).mapInArrow(score, kind)
    return scored.select(*[F.col(f.name).alias(c) for c, f in zip(carry, fields)], "score", "spans")


def document_toxicity(spark: SparkSession, folder: str, least: float = 0.7) -> DataFrame:
    """Score all documents by a tagger that never sees a third of the labels, so that they can test it."""
    docs = read_source(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_source(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    tagger = ToxicTagger.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"), "spans")
