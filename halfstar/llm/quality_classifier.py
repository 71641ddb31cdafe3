"""Document quality by logistic regression on hashed word n-grams.

Features are single words and pairs of neighbours, hashed into a fixed table.
Rare words say little, so each word also counts by its shape: the kind of its
first and last character, whether it is all capitals, and whether it repeats
the word before it. A document's features are scaled by the square root of
their number, so length alone moves no score.

The model is trained in one task, on at most ``sample_size`` labelled
documents chosen by a hash of their ids, with follow-the-regularised-leader
updates that keep unhelpful weights at exactly zero. Scoring is a sparse dot
product over every word of every document; only the fixed-size weight table is
sent to the tasks.

A null or empty text has no features and gets the model's intercept as its
score. Labels that are null or name no document are ignored; without any
labelled document every score is 0.5. Repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import id_and_text
from halfstar.llm.words import Words, hash_words, mix, slices

BITS = 20
SAMPLE_SIZE = 10_000
ALPHA, BETA, L1, L2, EPOCHS = 0.3, 1.0, 0.3, 1.0, 3

# The kind of a byte: other, small letter, capital, digit, or one kind for each ASCII sign.
KINDS = np.zeros(256, np.uint64)
KINDS[33:127] = np.arange(33, 127)
KINDS[ord("a"):ord("z") + 1] = 1
KINDS[ord("A"):ord("Z") + 1] = 2
KINDS[ord("0"):ord("9") + 1] = 3


def _shapes(words: Words) -> np.ndarray:
    first, last = words.data[words.starts], words.data[words.ends - 1]
    second = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    repeats = np.zeros(len(words.hashes), np.uint64)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    code = (KINDS[first] << np.uint64(17)) | (KINDS[second] << np.uint64(9)) | (KINDS[last] << np.uint64(1)) | repeats
    return mix(code + np.uint64(1))


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table places of all features, document by document, and each document's number of features.

    Every word gives four: itself and its shape, each alone and paired with the
    one before it (a document's first word is paired with nothing).
    """
    inner = np.ones(len(words.hashes), bool)
    inner[words.offsets[:-1][np.diff(words.offsets) > 0]] = False
    columns = []
    for seed, codes in enumerate((words.hashes, _shapes(words))):
        before = np.where(inner, np.roll(codes, 1), np.uint64(0))
        columns += [mix(codes + np.uint64(2 * seed + 1)), mix(codes * np.uint64(3) + before + np.uint64(2 * seed + 2))]
    places = (np.stack(columns, axis=1).ravel() >> np.uint64(64 - BITS)).astype(np.int64)
    return places, 4 * np.diff(words.offsets)


class FollowTheLeader:
    """Follow-the-regularised-leader weights: each is zero until its gradients outweigh ``l1``."""

    def __init__(self, size: int, alpha: float, l1: float):
        self.z, self.n, self.alpha, self.l1 = np.zeros(size), np.zeros(size), alpha, l1

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / ((BETA + np.sqrt(n)) / self.alpha + L2))

    def update(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """Take in one example's gradient; ``at`` has no place twice."""
        total = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(total) - np.sqrt(self.n[at])) / self.alpha * self.weights(at)
        self.n[at] = total


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all rows of ``doc_id, text, label``; the last weight is the intercept."""
    examples = []
    for batch in batches:
        for part in slices(batch):
            places, counts = features(hash_words(part.column("text")))
            ends = np.cumsum(counts)
            for key, label, end, n in zip(part.column("doc_id").to_pylist(), part.column("label").to_pylist(), ends, counts):
                at, times = np.unique(places[end - n:end], return_counts=True)
                examples.append((key, np.append(at, 1 << BITS).astype(np.int32),
                                 np.append(times / np.sqrt(max(n, 1)), 1.0).astype(np.float32), label))
    examples.sort(key=lambda e: e[0])
    model = FollowTheLeader((1 << BITS) + 1, ALPHA, L1)
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            _, at, x, label = examples[i]
            margin = np.clip(model.weights(at) @ x, -30, 30)
            model.update(at, (1 / (1 + np.exp(-margin)) - label) * x)
    weights = model.weights(slice(None)).astype("<f4")
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used], pa.float32())],
                                     ["place", "weight"])


def fit(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> np.ndarray:
    """Weights learned from ``labels`` (``doc_id``, ``label`` 0 or 1), at most ``sample_size`` of them."""
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("double").alias("label"))
              .filter("doc_id is not null and label is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_size))
    # The sample's size is fixed, so it can be sent to every task and trained on in one.
    sample = id_and_text(docs).join(F.broadcast(chosen), "doc_id").repartition(1)
    found = sample.mapInArrow(_fit, "place int, weight float").toArrow()
    weights = np.zeros((1 << BITS) + 1, np.float32)
    weights[found.column("place").to_numpy()] = found.column("weight").to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` of every document, from 0 (poor) to 1 (good)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                places, counts = features(hash_words(part.column("text")))
                totals = np.concatenate([[0.0], np.cumsum(model[places], dtype=np.float64)])
                ends = np.cumsum(counts)
                margin = (totals[ends] - totals[ends - counts]) / np.sqrt(np.maximum(counts, 1)) + model[-1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(1 / (1 + np.exp(-margin)), pa.float64())], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, score double")
