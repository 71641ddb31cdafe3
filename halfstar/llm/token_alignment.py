"""How two tokenizers' tokens correspond, counted over a whole corpus.

Both tokenizers spell the same bytes. Where tokens of both end at the same
byte, the text falls into groups; inside a group every two tokens that share a
byte are linked. Most groups are a single token of each side with the same
bytes, and which one that is on the other side is known beforehand from the
vocabularies. Those are counted in arrays as long as the vocabulary; only the
links of all other groups are shuffled as pairs.

1. Every text is encoded by its distinct words (``word_units``) and its links
   are written once.
2. Pairs are counted: in an array for the plain groups and in a table of pairs
   for the rest, added up by Spark.
3. Counts of plain pairs, at most one for each id, and of pairs with at least
   ``FREQUENT_SHARE`` of all links, at most the inverse of that share, are sent
   to all tasks. The few links whose pair is rarer meet their counts in a join.

A text that is null or empty, or that a tokenizer changes so that its bytes no
longer agree, has no tokens and no links. Rows that repeat an id are each
reported; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tables import id_and_text
from halfstar.llm.word_units import Tokenizer, cut, encode_units, is_uneven, plain_byte_level, sentence_pieces
from halfstar.llm.words import slices
from halfstar.session import cut_lineage

FREQUENT_SHARE = 4e-6
REMEMBERED = 150_000
ALIGNED_AT_ONCE = 1_000_000
LINK_BYTES = 1_000_000
COUNTED_AT_ONCE = 1_000_000
SUMMARY = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
SUMMARY_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def _spells(tokenizer: Tokenizer, ids: np.ndarray, counts: np.ndarray, wanted: list[bytes]) -> np.ndarray:
    """For each unit whether its tokens' bytes are the ``wanted`` ones."""
    tokens = [tokenizer.tokens[i] for i in ids.tolist()]
    ends = np.cumsum(counts).tolist()
    return np.array([b"".join(tokens[e - n:e]) == w for e, n, w in zip(ends, counts.tolist(), wanted)], dtype=bool)


class Ragged:
    """Rows of different lengths, one after the other."""

    def __init__(self) -> None:
        self.values, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        self.values = np.append(self.values, values)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``rows`` in a row, and how many each has."""
        sizes = self.ends[rows + 1] - self.ends[rows]
        shift = np.repeat(self.ends[rows] - (np.cumsum(sizes) - sizes), sizes)
        return self.values[np.arange(len(shift)) + shift], sizes


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Numbers in rows of the given sizes, as bytes."""
    ends = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _unpack(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows, and how many each has."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).astype(np.int64), pc.binary_length(column).to_numpy() // kind.itemsize


def _few_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again in batches of a few megabytes of links; a longer document stands alone."""
    for batch in batches:
        for part in slices(batch, "plain", LINK_BYTES):
            yield from slices(part, "pairs", LINK_BYTES)


class Aligner:
    """Aligns texts and remembers how it aligned their words."""

    def __init__(self, first: str, second: str):
        self.first, self.second = plain_byte_level(first), sentence_pieces(second)
        # An id takes two bytes if the vocabularies allow it, and a pair of ids twice that.
        self.bits = 16 if max(len(self.first.tokens), len(self.second.tokens)) <= 1 << 16 else 32
        self.id_type, self.pair_type = np.dtype(f"<u{self.bits // 8}"), np.dtype(f"<u{self.bits // 4}")
        # Of ids with the same bytes the last is the one in use; the others stand for single bytes.
        ids = {token: i for i, token in enumerate(self.second.tokens)}
        self.same = np.array([ids.get(token, -1) for token in self.first.tokens], dtype=np.int64)
        longest = max(len(self.first.tokens), len(self.second.tokens))
        self.written = {mark: np.array([f"{i}{mark}" for i in range(longest)], dtype=object) for mark in ",|;"}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Tokens of either side, groups, links, and 1 for what cannot be aligned.
        self.counts = np.zeros((0, 5), np.int64)
        self.plain, self.pairs = Ragged(), Ragged()

    def _write(self, ids: np.ndarray, group: np.ndarray, end: str) -> np.ndarray:
        return np.where(np.diff(group, append=-1) == 0, self.written[","][ids], self.written[end][ids])

    def learn(self, units: list[str]) -> None:
        a, n_a = encode_units(self.first, units)
        b, n_b = encode_units(self.second, units)
        wanted = [b" " + u.encode("utf-8") for u in units]
        good = _spells(self.first, a, n_a, wanted) & _spells(self.second, b, n_b, wanted) & (n_b > 0)
        a, b, n_a, n_b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)], n_a * good, n_b * good

        ends_a, ends_b = np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b])
        # Each stretch between two neighbouring ends is one link.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        closes = (ends_a[at_a] == ends) & (ends_b[at_b] == ends)
        opens = np.append(True, closes)[:len(closes)]
        link_a, link_b = a[at_a], b[at_b]
        plain = opens & closes & (self.same[link_a] == link_b)
        unit = np.searchsorted(np.cumsum(np.array([len(w) for w in wanted]) * good), ends)

        def by_unit(chosen: np.ndarray) -> np.ndarray:
            return np.bincount(unit[chosen], minlength=len(units))

        # The ids of each group, the first side's before the second's.
        group_a, group_b = np.searchsorted(ends[closes], ends_a), np.searchsorted(ends[closes], ends_b)
        ids = np.empty(len(a) + len(b), dtype=object)
        ids[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = self._write(a, group_a, "|")
        ids[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = self._write(b, group_b, ";")
        ids, stops = ids.tolist(), np.cumsum(n_a + n_b).tolist()

        self.known.update(zip(units, range(len(self.groups), len(self.groups) + len(units))))
        self.groups += ["".join(ids[i:j])[:-1] for i, j in zip([0, *stops], stops)]
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, by_unit(closes), by_unit(slice(None)), ~good], axis=1)])
        self.plain.extend(link_a[plain], by_unit(plain))
        self.pairs.extend((link_a[~plain] << self.bits) | link_b[~plain], by_unit(~plain))

    def align(self, texts: list[str]) -> list[pa.Array]:
        """For each text its counts, the digest of its groups, the ids in plain groups, and the other links' pairs."""
        parts = [cut(t) for t in texts]
        new = {u for some in parts for u in some if u not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.forget()
            new = set(chain.from_iterable(parts))
        if new:
            self.learn(sorted(new, key=is_uneven))
        sizes = np.array([len(p) for p in parts])
        units = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
        ends = np.cumsum(sizes)
        counts = np.add.reduceat(self.counts[units], ends - sizes, axis=0)
        good = counts[:, 4] == 0
        counts *= good[:, None]
        digests = [hashlib.sha256(";".join(map(self.groups.__getitem__, units[e - n:e].tolist())).encode()).hexdigest() if g else ""
                   for e, n, g in zip(ends.tolist(), sizes.tolist(), good.tolist())]
        text = np.repeat(np.arange(len(texts)), sizes)[np.repeat(good, sizes)]
        units = units[np.repeat(good, sizes)]
        packed = []
        for links, kind in ((self.plain, self.id_type), (self.pairs, self.pair_type)):
            values, n = links.take(units)
            packed.append(_pack(values.astype(kind), np.bincount(text, n, len(texts)).astype(np.int64)))
        return [*(pa.array(c) for c in counts[:, :4].T), pa.array(digests), *packed]


@cache
def aligner(first: str, second: str) -> Aligner:
    """The task's aligner for two vocabularies, read once."""
    return Aligner(first, second)


def link(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Each document's counts, and its links as packed numbers.

    ``plain`` has the first side's ids of plain groups, ``pairs`` both ids of
    every other link in one number.

    ``first`` is the path of a byte-level ``tokenizers`` file, ``second`` that
    of a ``sentencepiece`` model; every executor must be able to open both.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=ALIGNED_AT_ONCE):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *aligner(first, second).align(part.column("text").to_pylist())], [*SUMMARY, "plain", "pairs"])

    return id_and_text(docs).mapInArrow(run, f"{SUMMARY_SCHEMA}, plain binary, pairs binary")


def count_pairs(links: DataFrame, first: str, second: str) -> DataFrame:
    """``pair, n, is_plain, is_best`` of every linked pair of ids.

    ``n`` counts its links, ``is_plain`` says whether it ever was a plain group,
    and ``is_best`` whether none of its second id's pairs has more links.
    """
    def rows(pairs: np.ndarray, n: np.ndarray, is_plain: bool = False) -> pa.RecordBatch:
        other = pairs & ((1 << aligner(first, second).bits) - 1)
        return pa.RecordBatch.from_arrays(list(map(pa.array, (pairs, other, n, np.full(len(n), is_plain)))),
                                          ["pair", "other", "n", "is_plain"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:

        known = aligner(first, second)
        plain, held = np.zeros(len(known.same), np.int64), []
        for batch in _few_links(batches):
            plain += np.bincount(_unpack(batch.column("plain"), known.id_type)[0], minlength=len(plain))
            held.append(_unpack(batch.column("pairs"), known.pair_type)[0])
            if sum(map(len, held)) >= COUNTED_AT_ONCE:
                yield rows(*np.unique(np.concatenate(held), return_counts=True))
                held = []
        if held:
            yield rows(*np.unique(np.concatenate(held), return_counts=True))
        ids = np.flatnonzero(plain)
        yield rows((ids << known.bits) | known.same[ids], plain[ids], True)

    counts = cut_lineage(links.select("plain", "pairs").mapInArrow(run, "pair bigint, other bigint, n bigint, is_plain boolean")
                         .groupBy("pair", "other").agg(F.sum("n").alias("n"), F.max("is_plain").alias("is_plain")), "pair-counts")
    # One row for each id of the vocabulary.
    best = counts.groupBy("other").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(best), "other").select("pair", "n", "is_plain", (F.col("n") == F.col("most")).alias("is_best"))


def _score(links: DataFrame, known: pa.Table, first: str, second: str) -> DataFrame:
    """``links`` with the sums that the ``known`` counts give, and each document's other pairs in ``rare``."""
    order = np.argsort(known.column("pair").to_numpy())
    shared = links.sparkSession.sparkContext.broadcast(tuple(known.column(c).to_numpy()[order] for c in ("pair", "n", "is_best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, is_best = shared.value
        words = aligner(first, second)
        for batch in _few_links(batches):
            plain, n_plain = _unpack(batch.column("plain"), words.id_type)
            others, n_others = _unpack(batch.column("pairs"), words.pair_type)
            owner = np.concatenate([np.repeat(np.arange(batch.num_rows), sizes) for sizes in (n_plain, n_others)])
            codes = np.append((plain << words.bits) | words.same[plain], others)
            at = np.minimum(np.searchsorted(pairs, codes), max(len(pairs) - 1, 0))
            found = pairs[at] == codes if len(pairs) else np.zeros(len(codes), bool)
            sums = [np.bincount(owner[found], v[at[found]], batch.num_rows).astype(np.int64) for v in (is_best, n)]
            rare = np.append(0, np.cumsum(np.bincount(owner[~found], minlength=batch.num_rows))).astype(np.int32)
            order = np.argsort(owner[~found], kind="stable")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ["row", *SUMMARY]), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(codes[~found][order]))],
                ["row", *SUMMARY, "n_best", "count_sum", "rare"])

    return links.mapInArrow(run, f"row bigint, {SUMMARY_SCHEMA}, n_best bigint, count_sum bigint, rare array<bigint>")


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Each document's tokens, groups and links, and how common its links are.

    ``n_best`` counts the links whose pair is the most common one of its second
    id; ``count_sum`` adds up how many links of the corpus each link's pair has.
    """
    links = cut_lineage(link(docs, first, second).withColumn("row", F.monotonically_increasing_id()), "token-links")
    counts = cut_lineage(count_pairs(links, first, second), "pair-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = counts.filter(F.col("is_plain") | (F.col("n") >= total * FREQUENT_SHARE))
    scored = cut_lineage(_score(links, known.toArrow(), first, second), "scored-links")
    rare = (scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
            .join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("is_best").cast("int")).alias("more_best"),
                 F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    return scored.join(rare, "row", "left").select(
        *SUMMARY[:5], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
