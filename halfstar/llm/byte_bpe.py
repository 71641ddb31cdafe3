"""Byte-level BPE encoding and decoding by tree reduction.

A piece of text is encoded by halves, down to leaves of a few bytes. Two neighbouring encodings are joined by
looking at their boundary only: the tokens next to it are encoded again as one
window, and the window grows until the tokens outside cannot change. That is
certain when the window's first and last tokens are stable beside their outer
neighbours, because a sequence is the encoding of its bytes exactly if every
two neighbours are the encoding of theirs. Boundaries and pieces that recur
are remembered, up to a fixed number for each task.

The ranks are read by every task from a ``.tiktoken`` file. Special tokens are
not known: their strings are ordinary text. A null text counts as empty and has
no ids; repeated rows are encoded each; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from halfstar.llm.tables import id_and_text
from halfstar.llm.words import slices

# How these vocabularies split a text; each match is encoded by itself.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 600_000
LEAF_BYTES = 16
ID_BYTES = 4
JOINED_AT_ONCE = 4096

Ids = tuple[int, ...]


class TreeEncoder:
    def __init__(self, ranks: str):
        with open(ranks, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.piece = regex.compile(PIECE)
        self.stable: dict[tuple[int, int], bool] = {}
        self.packed: dict[str, bytes] = {}

    def merge(self, data: bytes) -> Ids:
        """Encode a leaf or a window: join the lowest-ranked neighbours, one by one, until none can be."""
        rank, none = self.ranks.get, len(self.ranks)
        cuts = list(range(len(data) + 1))
        pairs = [rank(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs:
            lowest = min(pairs)
            if lowest == none:
                break
            i = pairs.index(lowest)
            del cuts[i + 1], pairs[i]
            if i:
                pairs[i - 1] = rank(data[cuts[i - 1]:cuts[i + 1]], none)
            if i < len(pairs):
                pairs[i] = rank(data[cuts[i]:cuts[i + 2]], none)
        return tuple(self.ranks[data[a:b]] for a, b in zip(cuts, cuts[1:]))

    def is_stable(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are what their bytes encode to."""
        known = self.stable.get((left, right))
        if known is None:
            known = self.stable[left, right] = self.merge(self.tokens[left] + self.tokens[right]) == (left, right)
        return known

    def join(self, left: Ids, right: Ids) -> Ids:
        if self.is_stable(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            window = self.merge(self.decode(left[-i:] + right[:j]))
            left_holds = i >= len(left) or self.is_stable(left[-i - 1], window[0])
            right_holds = j >= len(right) or self.is_stable(window[-1], right[j])
            if left_holds and right_holds:
                return left[:-i] + window + right[j:]
            i, j = i if left_holds else 2 * i, j if right_holds else 2 * j

    def encode_piece(self, data: bytes) -> Ids:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.encode_piece(data[:half]), self.encode_piece(data[half:]))

    def pack(self, piece: str) -> bytes:
        """A piece's ids as little-endian unsigned 32-bit integers. A piece that is a token is that token."""
        data = piece.encode("utf-8")
        whole = self.ranks.get(data)
        ids = (whole,) if whole is not None else self.encode_piece(data)
        return b"".join(i.to_bytes(ID_BYTES, "little") for i in ids)

    def encode(self, text: str) -> bytes:
        """All ids of a text, packed."""
        for memory in (self.stable, self.packed):
            if len(memory) > REMEMBERED:
                memory.clear()
        pieces = self.piece.findall(text)
        for piece in pieces:
            if piece not in self.packed:
                self.packed[piece] = self.pack(piece)
        return b"".join(map(self.packed.__getitem__, pieces))

    def decode(self, ids: Ids | list[int]) -> bytes:
        """The bytes of ids, concatenated up the same kind of tree."""
        if len(ids) <= JOINED_AT_ONCE:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@cache
def encoder(ranks: str) -> TreeEncoder:
    """The task's encoder for a rank file, read once."""
    return TreeEncoder(ranks)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, token_ids`` of every document; ids are packed as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = [encoder(ranks).encode(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())],
                                                 ["doc_id", "token_ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, token_ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, token_ids, decoded``: the bytes that packed ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "token_ids"):
                packed = part.column("token_ids").to_pylist()
                decoded = [encoder(ranks).decode(memoryview(p).cast("I").tolist()) for p in packed]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id bigint, token_ids binary, decoded binary")
