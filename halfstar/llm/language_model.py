"""How predictable each document is, by a stupid-backoff model of word pairs.

The model is counted over all documents: words and pairs of neighbours are
hashed, counted by task first, and added up in a table partitioned by hash. A
word scores the share of its predecessor's occurrences that it follows; a
document's first word, which follows none, its own share of all words times
``BACKOFF``. As every pair was counted, a document's score is a sum of
logarithms of counts, each taken as often as the document needs it.

Counts of at least ``FREQUENT_SHARE`` of all words are sent to all tasks, which
are eight millions at most; so no word, however common, gathers rows in one
place. All others meet the documents in an ordinary join. A count of one adds
nothing, its logarithm being 0, and is not stored.

A null or empty text has no words, a total of 0 and no mean. Rows that repeat
an id are scored as one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import id_and_text
from halfstar.llm.words import Words, hash_words, mix, slices
from halfstar.session import cut_lineage

BACKOFF = 0.4
FREQUENT_SHARE = 2.5e-7
COUNTED_AT_ONCE = 4_000_000
START = np.uint64(1)


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the word before each word (``START`` for a document's first), and of both together."""
    before = np.roll(words.hashes, 1)
    before[words.offsets[:-1][np.diff(words.offsets) > 0]] = START
    return before, mix(before * np.uint64(0x9E3779B97F4A7C15) + words.hashes)


def _counted(texts: DataFrame) -> DataFrame:
    """``gram, n``: every word and pair that occurs more than once."""
    def counts(held: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part.column("text"))
                before, pairs = _pairs(words)
                held += [words.hashes, pairs[before != START]]
                if sum(map(len, held)) >= COUNTED_AT_ONCE:
                    yield counts(held)
                    held = []
        if held:
            yield counts(held)

    return texts.select("text").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).filter("n > 1")


def _needed(texts: DataFrame, frequent: pa.Table, first_word: float) -> DataFrame:
    """``doc_id, gram, times, known, n_words``: how often a document's score takes each rarer count.

    One row of each document has its words and what the ``frequent`` counts add.
    """
    order = np.argsort(frequent.column("gram").to_numpy())
    shared = texts.sparkSession.sparkContext.broadcast(
        (frequent.column("gram").to_numpy()[order], np.log(frequent.column("n").to_numpy()[order])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, logs = shared.value
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part.column("text"))
                size = np.diff(words.offsets)
                owner = np.repeat(np.arange(part.num_rows), size)
                before, pairs = _pairs(words)
                later = before != START
                # A pair's count is divided by that of its first word; a document's first word has its own.
                gram = np.concatenate([pairs[later], before[later], words.hashes[~later]]).view(np.int64)
                owner = np.concatenate([owner[later], owner[later], owner[~later]])
                times = np.repeat([1, -1, 1], [later.sum(), later.sum(), (~later).sum()])
                known = np.where(size > 0, first_word, 0.0)
                if len(common):
                    at = np.minimum(np.searchsorted(common, gram), len(common) - 1)
                    is_common = common[at] == gram
                    known += np.bincount(owner[is_common], times[is_common] * logs[at[is_common]], part.num_rows)
                    gram, owner, times = gram[~is_common], owner[~is_common], times[~is_common]
                order = np.lexsort((gram, owner))
                gram, owner, times = gram[order], owner[order], times[order]
                if len(gram):
                    first = np.flatnonzero(np.append(True, (np.diff(owner) > 0) | (gram[1:] != gram[:-1])))
                    gram, owner, times = gram[first], owner[first], np.add.reduceat(times, first)
                    gram, owner, times = gram[times != 0], owner[times != 0], times[times != 0]
                ids, none = part.column("doc_id"), np.zeros(len(gram))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([ids, ids.take(pa.array(owner))]),
                     pa.array(np.concatenate([mix(np.arange(part.num_rows, dtype=np.uint64)).view(np.int64), gram])),
                     pa.array(np.concatenate([np.zeros(part.num_rows, np.int64), times])),
                     pa.array(np.concatenate([known, none])), pa.array(np.concatenate([size, none.astype(np.int64)]))],
                    ["doc_id", "gram", "times", "known", "n_words"])

    return texts.mapInArrow(run, "doc_id bigint, gram bigint, times bigint, known double, n_words bigint")


def score(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` of every document, by the model of all of them."""
    texts = id_and_text(docs)
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    total = texts.agg(F.sum(F.when(trimmed != "", F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).otherwise(0))).first()[0] or 1
    counts = cut_lineage(_counted(texts), "gram-counts")
    is_frequent = F.col("n") >= total * FREQUENT_SHARE
    needed = _needed(texts, counts.filter(is_frequent).toArrow(), float(np.log(BACKOFF / total)))
    scored = needed.join(counts.filter(~is_frequent), "gram", "left")
    value = F.col("known") + F.col("times") * F.coalesce(F.log("n"), F.lit(0.0))
    return (scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum(value).alias("log_score"))
            .withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))))
