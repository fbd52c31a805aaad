"""Scores the quality of texts with word vectors learned by random indexing.

Every word has a random index vector; a word's own vector adds up the index vectors of the words that
stand beside it in the training texts. A text is the mean of its words' vectors, which a network of two
layers turns into a chance of good quality. A temperature, fitted on texts kept aside, calibrates it.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from creditlab.llm.batches import map_texts

# Bounds of the training data: labelled rows, and characters of a text that may be among them.
TRAINING_ROWS, TRAINING_CHARS, TRAINING_TOTAL = 4_000, 50_000, 60_000_000

WORDS, DIMENSIONS, HIDDEN, NEIGHBOURS = 20_000, 64, 32, 2
TOKEN = re.compile(r"\w+|[^\w\s]+")
SAME = "<same>"  # stands for a word that repeats the one before


def tokens(text: str) -> list[str]:
    """Words and runs of marks; case counts."""
    found = TOKEN.findall(text)
    return [SAME if token == last else token for token, last in zip(found, chain([None], found))]


class WordVectors:
    """Vectors of the most frequent words of some texts; other words have none."""

    def __init__(self, texts: list[str], seed: int):
        lists = [tokens(text) for text in texts]
        counts = Counter(chain.from_iterable(lists))
        words = sorted(sorted(counts), key=counts.__getitem__, reverse=True)[:WORDS]
        self.numbers = {word: i + 1 for i, word in enumerate(words)}
        draw = np.random.default_rng(seed)
        index = draw.choice(np.array([-1, 0, 0, 0, 0, 1], np.float32), (len(words) + 1, DIMENSIONS))
        index[0] = 0
        ids = np.concatenate([np.r_[self.ids(each), np.zeros(NEIGHBOURS, np.int64)] for each in lists] or [np.zeros(3, np.int64)])
        total = np.zeros((len(index), DIMENSIONS))
        for step in range(1, NEIGHBOURS + 1):
            for word, other in ((ids[:-step], ids[step:]), (ids[step:], ids[:-step])):
                for column in range(DIMENSIONS):
                    total[:, column] += np.bincount(word, index[other, column], len(index))
        total /= np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)
        self.vectors = (index / np.maximum(np.linalg.norm(index, axis=1, keepdims=True), 1e-9) + total).astype(np.float32)
        self.vectors[0] = 0

    def ids(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))

    def pooled(self, texts: list[str]) -> np.ndarray:
        """The mean vector of each text's words; zeros without any."""
        means = np.zeros((len(texts), DIMENSIONS), np.float32)
        for i, text in enumerate(texts):
            ids = self.ids(tokens(text))
            if len(ids):
                counts = np.bincount(ids)
                some = np.flatnonzero(counts)
                means[i] = counts[some].astype(np.float32) @ self.vectors[some] / len(ids)
        return means


class Network:
    """Two layers of weights, trained by Adam on the log loss."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, seed: int, rounds: int = 600, rate: float = 0.02):
        draw = np.random.default_rng(seed)
        self.centre, self.scale, self.temperature = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, 1.0
        self.weights = [
            draw.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN),
            draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
        ]
        ready = (inputs - self.centre) / self.scale
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for turn in range(1, rounds + 1):
            hidden = np.tanh(ready @ self.weights[0] + self.weights[1])
            error = (1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3]))) - labels) / len(labels)
            back = np.outer(error, self.weights[2]) * (1 - hidden**2)
            slopes = [ready.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                slope = slope + 1e-4 * self.weights[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                self.weights[i] -= rate * (first[i] / (1 - 0.9**turn)) / (np.sqrt(second[i] / (1 - 0.999**turn)) + 1e-8)

    def odds(self, inputs: np.ndarray) -> np.ndarray:
        hidden = np.tanh((inputs - self.centre) / self.scale @ self.weights[0] + self.weights[1])
        return (hidden @ self.weights[2] + self.weights[3]) / self.temperature

    def calibrate(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Divide the log odds by the temperature with the least log loss on texts not trained on."""
        odds = self.odds(inputs)
        sign = np.where(labels > 0, -1, 1)
        choices = np.geomspace(0.25, 8, 41)
        self.temperature = float(min(choices, key=lambda t: np.logaddexp(0, sign * odds / t).sum()))

    def chances(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(inputs), -500, 500)))


def train(texts: list[str], labels: list[int], seed: int = 7) -> tuple[WordVectors, Network]:
    """Vectors from all texts; every fifth text is kept aside to calibrate the network."""
    vectors = WordVectors(texts, seed)
    inputs, wanted = vectors.pooled(texts), np.array(labels, float)
    aside = np.arange(len(texts)) % 5 == 4
    network = Network(inputs[~aside], wanted[~aside], seed)
    if aside.any():
        network.calibrate(inputs[aside], wanted[aside])
    return vectors, network


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> tuple[list[str], list[int]]:
    """At most TRAINING_ROWS labelled texts of TRAINING_TOTAL characters, chosen by a hash of their key."""
    chosen = labels.where(F.col(label).isNotNull()).select(key, label).distinct()
    chosen = chosen.orderBy(F.xxhash64(key), label).limit(TRAINING_ROWS)
    short = docs.where(F.length(text) <= TRAINING_CHARS).select(key, text)
    found = short.join(F.broadcast(chosen), key).select(key, text, label).limit(2 * TRAINING_ROWS)
    so_far = Window.orderBy(F.xxhash64(key), text).rowsBetween(Window.unboundedPreceding, 0)  # of few rows
    found = found.withColumn("so far", F.sum(F.length(text)).over(so_far)).where(F.col("so far") <= TRAINING_TOTAL)
    rows = found.select(key, text, label).collect()
    rows.sort(key=lambda row: tuple(map(str, row)))
    return [row[1] for row in rows], [row[2] for row in rows]


def score_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """Per document: its key and `score`, the chance that its label is 1.

    Only the text is an input of the score. Null and empty texts are scored as one without known words.
    Without labelled texts to learn from, every document scores 0.5.
    """
    texts, wanted = labelled_texts(docs, labels, key, text, label)
    if not texts:
        return docs.select(key, F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(train(texts, wanted))

    def work(texts: list[str]) -> list:
        vectors, network = shared.value
        return [network.chances(vectors.pooled(texts)).tolist()]

    return map_texts(docs, key, text, {"score": ("double", pa.float64())}, work)
