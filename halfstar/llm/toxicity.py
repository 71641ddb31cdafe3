"""Severity of toxic language by cumulative-link ordinal regression.

Every document gets a grade from 0 (harmless) to 3 through one latent score: a
weighted sum of the text features it contains. Ordered thresholds cut the
score into grades, and all of them share the same weights, so evidence that
makes a text worse moves it up the whole scale. The result is the expected
grade. Features are the beginnings of words, which also catch inflected forms
that training never saw.

Labels only say whether a text is toxic. Grades above 1 are derived from how
often a toxic text uses beginnings that toxic texts have and harmless ones do
not (``GRADE_STEPS``). The model is trained in one task, on at most
``sample_size`` labelled documents of each kind chosen by a hash of their ids.

A null or empty text has no features and so the lowest score. Labels that are
null or name no document are ignored; without labels of both kinds every
severity is 0. Repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.quality_classifier import FollowTheLeader
from halfstar.llm.tables import id_and_text
from halfstar.llm.words import Words, hash_words, mix, slices

BITS = 20
SAMPLE_SIZE = 6_000
BEGINNINGS = (4, 5)  # bytes
# A feature must occur in so many toxic texts, and so many times as often as in harmless ones.
LEAST_SEEN, LEAST_RATIO = 5, 20.0
# Uses of marked word beginnings from which a toxic text has grade 2 and 3.
GRADE_STEPS = (6, 15)
FIRST_CUT = 3.0
GRADES = 1 + len(GRADE_STEPS)
EPOCHS, ALPHA, L1, CUT_RATE = 10, 0.3, 1.0, 0.1
# From this probability of reaching it a grade is given; short texts have little room for evidence.
GIVEN_FROM = 0.15


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table places of each document's distinct features, and their number by document."""
    small = words.data | np.where((words.data >= 65) & (words.data <= 90), np.uint8(32), np.uint8(0))
    small = np.concatenate([small, np.zeros(max(BEGINNINGS), np.uint8)])
    codes = []
    for size in BEGINNINGS:
        code = np.full(len(words.starts), size, np.uint64)
        for k in range(size):
            inside = words.starts + k < words.ends
            code = (code << np.uint64(8)) | np.where(inside, small[words.starts + k], 0).astype(np.uint64)
        codes.append(mix(code))
    places = np.stack(codes, axis=1) >> np.uint64(64 - BITS)
    owner = np.repeat(np.arange(len(words.offsets) - 1, dtype=np.uint64), np.diff(words.offsets))
    both = (owner[:, None] << np.uint64(BITS)) | places
    return both.ravel().astype(np.int64), np.diff(words.offsets) * both.shape[1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_features(features_of: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which places are far more frequent in toxic texts than in harmless ones, and which occur in toxic ones only."""
    seen = np.zeros((2, 1 << BITS))
    for at, label in zip(features_of, toxic):
        seen[int(label), at] += 1
    rates = seen / np.maximum(np.bincount(toxic, minlength=2), 1)[:, None]
    enough = seen[1] >= LEAST_SEEN
    return enough & (rates[1] >= LEAST_RATIO * rates[0]), enough & (seen[0] == 0)


def grade_examples(uses: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from labels and from how often each text uses beginnings that only toxic texts have."""
    return np.where(toxic > 0, 1 + np.searchsorted(GRADE_STEPS, uses, side="right"), 0)


def _train(features_of: list[np.ndarray], grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by gradient steps on the cumulative log-likelihood."""
    model = FollowTheLeader(1 << BITS, ALPHA, L1)
    cuts, cut_slopes = np.arange(GRADES, dtype=float) + FIRST_CUT, np.full(GRADES, 1e-8)
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(grades)):
            at, grade = features_of[i], grades[i]
            above = _sigmoid(model.weights(at).sum() - np.concatenate([[-np.inf], cuts, [np.inf]]).clip(-60, 60))
            # P(grade) = above[grade] - above[grade + 1]; its log's slope is 1 - above[grade] - above[grade + 1].
            slope = 1 - above[grade] - above[grade + 1]
            model.update(at, np.full(len(at), -slope))
            density = above * (1 - above)
            share = max(above[grade] - above[grade + 1], 1e-9)
            for k, sign in ((grade - 1, -1), (grade, 1)):
                if 0 <= k < GRADES:
                    g = sign * density[k + 1] / share
                    cut_slopes[k] += g**2
                    cuts[k] += CUT_RATE * g / np.sqrt(cut_slopes[k])
            cuts = np.maximum.accumulate(cuts)
    return model.weights(slice(None)), cuts


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for part in slices(batch):
            places, counts = features(hash_words(part.column("text")))
            ends = np.cumsum(counts)
            for key, label, end, n in zip(part.column("doc_id").to_pylist(), part.column("label").to_pylist(), ends, counts):
                at, times = np.unique(places[end - n:end] & ((1 << BITS) - 1), return_counts=True)
                rows.append((key, label, at.astype(np.int32), times.astype(np.int32)))
    rows.sort(key=lambda r: r[:2])
    toxic = np.array([r[1] for r in rows])
    weights, cuts = np.zeros(1 << BITS), np.full(GRADES, np.inf)
    if 0 < toxic.sum() < len(toxic):
        telling, marked = telling_features([r[2] for r in rows], toxic)
        # All beginnings of one word count as one use.
        uses = np.array([times[marked[at]].sum() for _, _, at, times in rows]) / len(BEGINNINGS)
        weights, cuts = _train([at[telling[at]] for _, _, at, _ in rows], grade_examples(uses, toxic))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([used, (1 << BITS) + np.arange(GRADES)]), pa.int32()),
         pa.array(np.concatenate([weights[used], cuts]), pa.float64())], ["place", "weight"])


def fit(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> np.ndarray:
    """Weights, then thresholds, learned from ``labels`` (``doc_id``, ``label`` 0 or 1)."""
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
             .filter("doc_id is not null and label in (0, 1)"))
    kinds = [known.filter(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
             for kind in (0, 1)]
    # The sample's size is fixed, so it can be sent to every task and trained on in one.
    sample = id_and_text(docs).join(F.broadcast(kinds[0].union(kinds[1])), "doc_id").repartition(1)
    found = sample.mapInArrow(_fit, "place int, weight double").toArrow()
    model = np.zeros((1 << BITS) + GRADES, np.float32)
    model[found.column("place").to_numpy()] = found.column("weight").to_numpy()
    return model


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``doc_id, severity, grade, toxic``: the expected and the given grade of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, cuts = shared.value[:1 << BITS], shared.value[1 << BITS:].astype(float)
        for batch in batches:
            for part in slices(batch):
                places, _ = features(hash_words(part.column("text")))
                # Most places weigh nothing; only the others need to be made distinct.
                places = np.unique(places[weights[places & ((1 << BITS) - 1)] != 0])
                total = np.bincount(places >> BITS, weights[places & ((1 << BITS) - 1)], part.num_rows)
                above = _sigmoid(total[:, None] - cuts)
                grade = (above >= GIVEN_FROM).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(above.sum(axis=1), pa.float64()), pa.array(grade, pa.int32()),
                     pa.array(grade > 0, pa.bool_())], ["doc_id", "severity", "grade", "toxic"])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, severity double, grade int, toxic boolean")
