"""Training sequences packed from whole documents, with a proof of how few could do.

Pieces of documents go to partitions by hash, and each partition packs its own
by best fit decreasing: longest first, each into the fullest sequence that
still takes it. A dual feasible function then gives every piece a weight such
that no sequence, however packed, can hold more than 1. So the weights of all
pieces add up to a number of sequences that no packing can go below, and each
sequence's missing weight is what it may waste. A partition whose sequences
all weigh 1 is certified as it stands. The others exchange the pieces of their
wasteful sequences, dealt anew to fewer partitions, and pack them again; first
all of those, then the emptier ones only. This ends early once the whole
packing needs no more sequences than the bound.

The function is the best of a known family for the lengths at hand, which are
counted in one small table of a row for each length.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.llm.tables import id_and_text
from halfstar.llm.word_units import byte_level, cut, encode_units, is_uneven, tokenizer
from halfstar.llm.words import slices
from halfstar.session import cut_lineage

CAPACITY = 2048
END_OF_DOCUMENT = 0
ID_BYTES = 4
REMEMBERED = 400_000
PARTITION_ROWS = 16_384
# Share of a sequence that it must waste for its pieces to be exchanged, round by round.
WASTE = [0.0, 0.01, 0.1, 0.5]
# Steps in which the second family of dual feasible functions rounds.
MOST_STEPS = 100


class WordEncoder:
    """Packed ids of texts under a byte-level vocabulary; special tokens inside a text are recognised."""

    def __init__(self, vocabulary: str):
        encoding, tokens = byte_level(vocabulary)
        self.read = lambda text: encoding.encode(text, allowed_special="all")
        self.tokenizer = tokenizer(lambda text: self.read(" " + text), tokens)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [cut(t) for t in texts]
        new = {u for some in parts for u in some[1:] if u not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = {u for some in parts for u in some[1:]}
        units = sorted(new, key=is_uneven)
        ids, counts = encode_units(self.tokenizer, units)
        packed, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * ID_BYTES).tolist()
        self.known.update((u, packed[i:j]) for u, i, j in zip(units, [0, *ends], ends))
        # No space stands before a text's first word.
        return [np.array(self.read(first), "<u4").tobytes() + b"".join(map(self.known.__getitem__, rest)) for first, *rest in parts]


@cache
def word_encoder(vocabulary: str) -> WordEncoder:
    """The task's encoder for a vocabulary, read once."""
    return WordEncoder(vocabulary)


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, token_ids``: each document's ids and an end mark, cut only where they pass ``capacity``.

    Ids are packed as little-endian unsigned 32-bit integers. All pieces of a
    longer document are full but the first, which takes what is left over. A
    null text counts as empty and is an end mark alone; repeated rows are each
    cut.
    """
    end = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, pieces, starts, found = [], [], [], []
                for row, ids in enumerate(word_encoder(vocabulary).encode(part.column("text").to_pylist())):
                    ids += end
                    size = len(ids) // ID_BYTES
                    cuts = [0, *range(size % capacity or capacity, size, capacity), size]
                    for piece, (i, j) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(i)
                        found.append(ids[i * ID_BYTES:j * ID_BYTES])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "piece", "start", "token_ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, piece int, start bigint, token_ids binary")


def dual_feasible(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Whole-number weights of the lengths 0, 1, ... and the most that a sequence can weigh.

    ``counts`` has the number of pieces of each length up to the capacity. Of
    the functions tried, the one that asks for the most sequences is returned.
    """
    capacity = len(counts) - 1
    length = np.arange(capacity + 1)
    # The length itself; or with short pieces left out and, in return, long ones counted as full.
    tried = [(np.where(length > capacity - short, capacity, np.where(length < short, 0, length)), capacity)
             for short in range(capacity // 2 + 1)]
    # Or rounded down to whole steps, where a length of whole steps and one more keeps its own share.
    for steps in range(1, MOST_STEPS + 1):
        scaled = (steps + 1) * length
        tried.append((np.where(scaled % capacity == 0, steps * length, scaled // capacity * capacity), steps * capacity))
    return max(tried, key=lambda t: Fraction(int(counts @ t[0]), t[1]))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece, longest first, each into the fullest one that takes it."""
    # Sequences by free room; a bit is set for every room that some sequence has.
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0
    chosen = np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            sequence = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, sequence, n = capacity, n, n + 1
        chosen[i] = sequence
        if room > size:
            free[room - size].append(sequence)
            rooms |= 1 << (room - size)
    return chosen


def _packed(pieces: DataFrame, number: int, weights: np.ndarray, most: int) -> DataFrame:
    """``pieces`` with their places and the ``waste`` of their sequences, packed partition by partition."""
    capacity = len(weights) - 1
    parts = pieces.count() // PARTITION_ROWS + 1

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy().astype(np.int64)
        sequence = best_fit(lengths, capacity)
        order = np.argsort(sequence, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.searchsorted(sequence[order], sequence[order])
        offset = ends - lengths[order] - (ends - lengths[order])[first]
        waste = 1 - np.bincount(sequence, weights[lengths]) / most
        part = table.column("_part")[0].as_py()
        table = table.drop_columns(["_part"]).take(pa.array(order))
        for name, values in (("sequence_id", (number << 56) + (part << 32) + sequence[order]), ("offset", offset),
                             ("waste", waste[sequence[order]])):
            table = table.append_column(name, pa.array(values))
        return table

    schema = T.StructType([*pieces.schema.fields, *T._parse_datatype_string("sequence_id bigint, offset bigint, waste double").fields])
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(F.lit(number), "_row"), F.lit(parts)))
    return cut_lineage(dealt.groupBy("_part").applyInArrow(pack, schema), "packed")


def _sequences(packed: DataFrame) -> int:
    """How many sequences there are: each has one piece at its beginning."""
    return packed.filter("offset = 0").count()


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``capacity`` as can be found.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and any other columns,
    which are kept. Offsets run from 0 without gaps. An empty table gives an
    empty result; a length out of range is an error.
    """
    # A number of its own deals out each piece, however many are equal.
    pieces = cut_lineage(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        if row["length"] is None or not 1 <= row["length"] <= capacity:
            raise ValueError(f"a piece of length {row['length']} does not fit into {capacity}")
        counts[row["length"]] = row["count"]
    weights, most = dual_feasible(counts)
    fewest = -(-int(counts @ weights) // most)

    settled: list[DataFrame] = []
    moving = _packed(pieces, 0, weights, most)
    n, total = _sequences(moving), 0
    for number, waste in enumerate(WASTE, start=1):
        if total + n <= fewest:
            break
        wasteful = moving.filter(F.col("waste") > waste + 1e-9)
        before = _sequences(wasteful)
        again = _packed(wasteful.select(pieces.columns), number, weights, most)
        after = _sequences(again)
        if after < before:
            settled.append(moving.filter(F.col("waste") <= waste + 1e-9))
            total, n, moving = total + n - before, after, again
    return reduce(DataFrame.unionByName, [*settled, moving]).drop("_row", "waste")


def join_tokens(packed: DataFrame) -> DataFrame:
    """``sequence_id, token_ids`` of packed pieces that carry their ``token_ids``."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(in_order, F.lit(b""), lambda ids, piece: F.concat(ids, piece["token_ids"])).alias("token_ids"))
