"""Documents that hold test items, whole or edited.

Words are compared in lower case and without punctuation. Every test item has
its pairs of neighbouring words counted over all documents, and the rarest are
its seeds. A copy that scores enough shares at least a third of the item's
pairs, less one, as long as words were added at no more than two thirds of its
places. So it holds one of the rarest two thirds, and the others aren't needed.

Where a document has a seed, the passage around it is first held against a bound
that no alignment can pass, from which of the item's words occur there at all;
everyday phrases end here. What is left is aligned word by word
(Smith-Waterman). The score is the alignment's share of a perfect one, so
changed, missing and added words lower it little.

Each document is read twice for a block of items, to count and to search, and
only counts and findings leave the tasks. Test items are taken in blocks of about ``BLOCK_WORDS`` words, which
bounds what is sent to the tasks however many items there are.

Null documents and items, and those without a letter or digit, match nothing;
an item of one word is one seed. Items that repeat are each reported; rows that repeat a
document are searched each; empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import id_and_text
from halfstar.llm.words import hash_words, ngrams, slices

SEED_WORDS = 2
BLOCK_WORDS = 500_000
BOUNDED_AT_ONCE = 1_000_000
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
FILTER_BITS = 20


class Items(NamedTuple):
    """A block of test items: ids, hashed words, and their seeds sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    runs: np.ndarray
    owner: np.ndarray
    place: np.ndarray


def _prepare(items: pa.Table) -> Items:
    items = items.combine_chunks()
    text = items.column("text").combine_chunks()
    hashed = hash_words(text)
    runs, ends = ngrams(hashed, SEED_WORDS)
    owner = np.repeat(np.arange(len(text)), np.diff(ends))
    place = np.arange(len(runs)) - ends[owner]
    order = np.argsort(runs, kind="stable")
    return Items(items.column("item_id").to_numpy(), hashed.hashes, hashed.offsets, runs[order], owner[order], place[order])


def _plain(text: Column | str) -> Column:
    """Only letters and digits, in lower case, with white space for all else."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\s]+", " "))


def _filter(runs: np.ndarray) -> np.ndarray:
    """A small table that says for most other hashes at once that they are not among ``runs``."""
    table = np.zeros(1 << FILTER_BITS, bool)
    table[runs >> np.uint64(64 - FILTER_BITS)] = True
    return table


def _hits(codes: np.ndarray, runs: np.ndarray, table: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(table[codes >> np.uint64(64 - FILTER_BITS)])
    found = np.minimum(np.searchsorted(runs, codes[at]), max(len(runs) - 1, 0))
    return at[runs[found] == codes[at]] if len(runs) else at[:0]


def _occurrences(texts: DataFrame, runs: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``runs`` occurs in all documents."""
    shared = texts.sparkSession.sparkContext.broadcast(runs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table, times = _filter(known), np.zeros(len(known), np.int64)
        for batch in batches:
            for part in slices(batch):
                codes, _ = ngrams(hash_words(part.column("text")), SEED_WORDS)
                times += np.bincount(np.searchsorted(known, codes[_hits(codes, known, table)]), minlength=len(known))
        there = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(times[there])], ["run", "n"])

    counted = texts.select("text").mapInArrow(run, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    times = np.zeros(len(runs), np.int64)
    times[counted.column("run").to_numpy()] = counted.column("n").to_numpy()
    return times


def _with_rare_seeds(items: Items, texts: DataFrame) -> Items:
    """Keep of each item's runs the rarest, as many as a copy can't do without."""
    runs, number = np.unique(items.runs, return_inverse=True)
    order = np.lexsort((items.place, _occurrences(texts, runs)[number], items.owner))
    owner = items.owner[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    words = np.diff(items.offsets)[owner]
    kept = np.sort(order[rank < words - np.maximum(words // 3 - 1, 1) + 1])
    return items._replace(runs=items.runs[kept], owner=items.owner[kept], place=items.place[kept])


def best_possible(items: Items, chosen: np.ndarray, words: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """What the alignments of the ``chosen`` items with ``words[start:stop]`` can score at most.

    An item's word that does not occur in the passage costs as much as a gap,
    and one that does gains a match at most.
    """
    sizes = items.offsets[chosen + 1] - items.offsets[chosen]
    first = np.cumsum(sizes) - sizes
    each = np.repeat(np.arange(len(chosen)), sizes)
    target = items.words[np.arange(len(each)) - first[each] + items.offsets[chosen][each]]
    known, number = np.unique(words, return_inverse=True)
    places = np.sort(number * (len(words) + 1) + np.arange(len(words)))
    at = np.minimum(np.searchsorted(known, target), len(known) - 1)
    following = np.append(places, np.iinfo(np.int64).max)[np.searchsorted(places, at * (len(words) + 1) + start[each])]
    there = (known[at] == target) & (following < at * (len(words) + 1) + stop[each])
    # Each item's running sum begins at a 0 of its own, far below those of the items before.
    begins = first + np.arange(len(chosen))
    total = np.cumsum(np.insert(np.where(there, MATCH, max(MISMATCH, GAP)), first, 0.0))
    below = np.repeat(np.arange(len(chosen)), sizes + 1) * (2.0 * MATCH * len(total))
    return np.maximum.reduceat(total - below - np.minimum.accumulate(total - below), begins)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment's score, and the passage's word where it ends."""
    column = np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1)
    best, end = 0.0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # A gap in the item carries a score to the right at a constant loss.
        row = np.maximum.accumulate(row - GAP * column) + GAP * column
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at - 1
        above = row
    return best, end


def _search(texts: DataFrame, items: Items) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def matches(words: np.ndarray, codes: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """Items in one document: number, score, and the word where the best alignment ends."""
        known = shared.value
        at = _hits(codes, known.runs, table)
        low, high = np.searchsorted(known.runs, codes[at]), np.searchsorted(known.runs, codes[at], side="right")
        each = np.repeat(np.arange(len(at)), high - low)
        entry = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[each]
        owner, begin = known.owner[entry], at[each] - known.place[entry]
        order = np.lexsort((begin, owner))
        owner, begin = owner[order], begin[order]
        size = np.diff(known.offsets)[owner]
        slack = size // 2 + 2
        # Seeds that place the item's first word near each other speak for one passage.
        cuts = np.flatnonzero((np.diff(owner) > 0) | (np.diff(begin) > slack[1:])) + 1
        first, last = np.append(0, cuts), np.append(cuts, len(owner)) - 1
        item, size, slack = owner[first], size[first], slack[first]
        start = np.maximum(begin[first] - slack, 0)
        stop = np.minimum(begin[last] + size + slack, len(words))
        parts = np.split(np.arange(len(item)), np.flatnonzero(np.diff(np.cumsum(size) // BOUNDED_AT_ONCE)) + 1)
        bound = np.concatenate([best_possible(known, item[p], words, start[p], stop[p]) for p in parts])
        found: dict[int, tuple[float, int]] = {}
        for k in np.flatnonzero(bound >= LEAST_SCORE * MATCH * size).tolist():
            i = int(item[k])
            score, end = align(known.words[known.offsets[i]:known.offsets[i + 1]], words[start[k]:stop[k]])
            found[i] = max(found.get(i, (0.0, 0)), (score / (MATCH * int(size[k])), int(start[k]) + end))
        for i, (score, end) in found.items():
            if score >= LEAST_SCORE:
                yield i, score, end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _filter(shared.value.runs)
        for batch in batches:
            for part in slices(batch):
                hashed = hash_words(part.column("text"))
                codes, ends = ngrams(hashed, SEED_WORDS)
                hit = np.unique(np.searchsorted(ends, _hits(codes, shared.value.runs, table), side="right") - 1)
                rows = [(part.column("doc_id")[d].as_py(), int(shared.value.ids[i]), score, end) for d in hit.tolist()
                        for i, score, end in matches(hashed.hashes[hashed.offsets[d]:hashed.offsets[d + 1]],
                                                     codes[ends[d]:ends[d + 1]], table)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in
                     enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                    ["doc_id", "item_id", "score", "last_word"])

    return texts.mapInArrow(run, "doc_id bigint, item_id bigint, score double, last_word bigint")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, last_word``: every document and test item that it holds.

    ``score`` is from ``LEAST_SCORE`` to 1 (word for word); ``last_word`` is the
    place of the passage's last aligned word among the document's, without punctuation.
    """
    texts = id_and_text(docs).withColumn("text", _plain("text"))
    items = id_and_text(benchmark, "item_id").withColumn("text", _plain("text")).filter(
        "item_id is not null and text rlike '[^ \\\\t-\\\\r]'")
    size = items.agg(F.sum(F.size(F.split("text", "\\s+")))).first()[0] or 0
    blocks = size // BLOCK_WORDS + 1
    found = []
    for block in range(blocks):
        table = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if not table.num_rows:
            continue
        found.append(_search(texts, _with_rare_seeds(_prepare(table), texts)))
    if not found:
        return texts.limit(0).selectExpr("doc_id", "doc_id item_id", "0D score", "0L last_word")
    return reduce(DataFrame.union, found)
