"""Toxicity scores from subword embeddings and a linear softmax.

A word is the bag of its hashed character n-grams; the mean of their vectors
goes through a two-class softmax.  A document is as toxic as its most toxic
word, so one insult counts in a long text.  Vectors and softmax are trained
together; a misspelling or an unseen ending shares most n-grams with the words
seen in training and so gets a similar vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm.batches import BUFFER_BYTES, groups, is_held_out

GRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 8
# At most about so many labelled documents of each class are learned from.
TRAINING_DOCUMENTS_PER_CLASS = 2500

_SPACE = 32
# Bytes that are no part of a word become spaces; upper case becomes lower case.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else _SPACE for b in bytes(range(256)).lower())


def normalised(text: str | None) -> bytes:
    """The text's words in lower case, each with a space before and after."""
    return b" " + (text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES) + b" "


def subword_grams(buffer: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket at every start, and whether the n-gram
    lies in one word (a bordering space marks the word's start or end)."""
    spaces = np.cumsum(buffer == _SPACE, dtype=np.int32)
    codes = buffer.astype(np.uint64) + np.uint64(1)
    rolling, size = codes.copy(), 1
    for n in GRAM_SIZES:
        while size < n:
            rolling = rolling[:-1] * np.uint64(0x100000001B3) + codes[size:]
            size += 1
        if not len(rolling):
            return
        mixed = (rolling ^ (rolling >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        count = len(rolling)
        yield ((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32),
               spaces[n - 2:n - 2 + count] == spaces[:count])


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: each n-gram bucket's share of a word's log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def word_odds(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and log odds of each word of a normalised text."""
        buffer = np.frombuffer(data, np.uint8)
        total = np.zeros(len(buffer), np.float32)
        count = np.zeros(len(buffer), np.float32)
        for buckets, inside in subword_grams(buffer):
            total[:len(buckets)] += self.weights[buckets] * inside
            count[:len(buckets)] += inside
        starts = np.flatnonzero(buffer == _SPACE)
        grams = np.add.reduceat(count, starts)
        odds = np.add.reduceat(total, starts) / np.maximum(grams, 1) + self.bias
        return starts, np.where(grams > 0, odds, self.bias).astype(np.float64)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability, from 0 to 1, that each text is toxic; a text without a
        word has the score of a word without n-grams."""
        found = [normalised(t) for t in texts]
        best = np.full(len(found), self.bias)
        for first, last in groups([len(x) for x in found]):
            if last - first == 1:
                best[first] = max(self.word_odds(piece)[1].max()
                                  for piece in _pieces(found[first]))
                continue
            starts, odds = self.word_odds(b"".join(found[first:last]))
            ends = np.cumsum([len(x) for x in found[first:last]])
            edges = np.searchsorted(starts, np.concatenate([[0], ends[:-1]]))
            best[first:last] = np.maximum.reduceat(odds, edges)
        return 1 / (1 + np.exp(-np.clip(self.slope * best + self.offset, -30, 30)))


def _pieces(data: bytes) -> Iterable[bytes]:
    """A long normalised text in parts cut at spaces; a single word longer than
    the buffer is scored in parts of that length."""
    at = 0
    while at < len(data) - 1:
        end = min(at + BUFFER_BYTES, len(data))
        if end < len(data):
            end = max(data.rfind(b" ", at + 1, end), at) + 1 if b" " in data[at + 1:end] else end
        piece = data[at:end]
        yield piece if piece[:1] == b" " else b" " + piece
        at = end - 1 if data[end - 1:end] == b" " and end < len(data) else end


class _Trainer:
    """Joint training of n-gram vectors and softmax on distinct words."""

    def __init__(self, texts: list[str], toxic: np.ndarray, seed: int = 7):
        words: dict[bytes, int] = {}
        members = [np.array(sorted({words.setdefault(w, len(words))
                                    for w in normalised(t).split()}), np.int64) for t in texts]
        self.words = np.concatenate(members) if members else np.zeros(0, np.int64)
        self.edges = np.cumsum([0, *map(len, members)])
        self.toxic = toxic.astype(np.float64)
        buffer = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
        owner = np.cumsum(buffer == _SPACE) - 1
        parts = [(buckets[inside], owner[:len(buckets)][inside])
                 for buckets, inside in subword_grams(buffer)]
        buckets = np.concatenate([b for b, _ in parts]) if parts else np.zeros(0, np.int32)
        owners = np.concatenate([o for _, o in parts]) if parts else np.zeros(0, np.int64)
        order = np.argsort(owners, kind="stable")
        self.buckets = buckets[order]
        self.grams = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(words)))])
        random = np.random.default_rng(seed)
        self.vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
        self.softmax = random.normal(0, 0.5, DIMENSIONS).astype(np.float32)
        self.bias = 0.0
        self.seen = np.full(1 << BUCKET_BITS, 1e-6, np.float32)

    def odds(self) -> np.ndarray:
        """Log odds of every distinct word."""
        weights = self.vectors @ self.softmax
        sums = np.concatenate([[0.0], np.cumsum(weights[self.buckets], dtype=np.float64)])
        sizes = np.diff(self.grams)
        return (sums[self.grams[1:]] - sums[self.grams[:-1]]) / np.maximum(sizes, 1) + self.bias

    def step(self, odds: np.ndarray, words: np.ndarray, target: np.ndarray, weight: np.ndarray,
             rate: float) -> None:
        """One update from chosen words and the labels of their documents."""
        chosen, at = np.unique(words, return_inverse=True)
        error = (1 / (1 + np.exp(-odds[words])) - target) * weight
        by_word = np.bincount(at, error)
        sizes = np.diff(self.grams)[chosen]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        buckets = self.buckets[np.repeat(self.grams[chosen], sizes) + within]
        share = np.repeat(by_word / np.maximum(sizes, 1), sizes)
        pull = np.bincount(buckets, share, 1 << BUCKET_BITS).astype(np.float32)
        softmax = self.softmax.copy()
        self.softmax -= np.float32(rate) * np.clip(pull @ self.vectors, -1, 1) * np.float32(0.1)
        self.seen += pull * pull
        self.vectors -= np.float32(rate) * (pull / np.sqrt(self.seen))[:, None] * softmax
        self.bias -= rate * 0.1 * float(np.clip(error.sum(), -1, 1))

    def strongest(self, odds: np.ndarray) -> np.ndarray:
        """The most toxic word of every document that has words."""
        values = odds[self.words]
        full = np.flatnonzero(np.diff(self.edges))
        top = np.maximum.reduceat(values, self.edges[full])
        document = np.repeat(np.arange(len(full)), np.diff(self.edges)[full])
        hits = np.flatnonzero(values == top[document])
        _, first = np.unique(document[hits], return_index=True)
        return self.words[hits[first]]

    def train(self, sizes: Mapping[int, int], broad: int = 15, narrow: int = 60) -> ToxicityModel:
        """First every word carries its document's label, then only the
        document's strongest word does.  ``sizes`` tells how many documents of each
        class there are in all, so that probabilities hold for them."""
        full = np.flatnonzero(np.diff(self.edges))
        if not len(full):
            return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, 1.0, -4.0)
        classes = np.bincount(self.toxic[full].astype(int), minlength=2)
        balance = np.where(self.toxic == 1, 1 / max(classes[1], 1), 1 / max(classes[0], 1))
        label = np.repeat(self.toxic, np.diff(self.edges))
        spread = np.repeat(balance / np.maximum(np.diff(self.edges), 1), np.diff(self.edges))
        for _ in range(broad):
            self.step(self.odds(), self.words, label, spread, 0.3)
        for _ in range(narrow):
            odds = self.odds()
            self.step(odds, self.strongest(odds), self.toxic[full], balance[full], 0.2)
        odds = self.odds()
        stands_for = np.array([sizes.get(c, 0) / max(classes[c], 1) for c in (0, 1)])
        slope, offset = _calibrated(odds[self.strongest(odds)], self.toxic[full],
                                    stands_for[self.toxic[full].astype(int)])
        return ToxicityModel(self.vectors @ self.softmax, self.bias, slope, offset)


def _calibrated(odds: np.ndarray, toxic: np.ndarray, weight: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope (positive) and offset that turn word odds into document probabilities.
    ``weight`` is how many documents each one stands for."""
    weight = weight / weight.mean()
    centre, width = odds.mean(), odds.std() + 1e-6
    x = (odds - centre) / width
    a, b = 1.0, 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        curve = weight * (p * (1 - p) + 1e-3)
        error = weight * (p - toxic)
        g = np.array([(error * x).mean() + 1e-3 * a, error.mean()])
        h = np.array([[(curve * x * x).mean() + 1e-3, (curve * x).mean()],
                      [(curve * x).mean(), curve.mean() + 1e-6]])
        a, b = np.array([a, b]) - 0.5 * np.linalg.solve(h, g)
    a = max(float(a), 0.05)
    return a / width, float(b) - a * centre / width


def train_toxicity(documents: DataFrame, labels: DataFrame,
                   per_class: int = TRAINING_DOCUMENTS_PER_CLASS) -> ToxicityModel:
    """Learn from labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic``; NULL labels are ignored.  Only
    about ``per_class`` documents of each class, chosen by a hash of their id,
    are read to the driver, whatever the size of the tables.  Without any
    labelled text the model scores every document low.
    """
    known = labels.select("doc_id", "toxic").where(
        F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, per_class / max(sizes.get(1, 0), 1)).otherwise(
        per_class / max(sizes.get(0, 0), 1))
    chosen = known.where(draw < share)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .where("text IS NOT NULL").orderBy("doc_id", "toxic").select("text", "toxic").toPandas())
    return _Trainer(list(rows["text"]), rows["toxic"].to_numpy(np.int64)).train(sizes)


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable:
    """Column function: the toxicity of a text, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(text))

    return score


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the held-out mark of those never learned from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    score = toxicity_score(spark, model)
    return (documents
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                    score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
