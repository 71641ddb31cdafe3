"""Token counts of whole texts under a word-level BPE tokenizer, without encoding them.

Counting needs only how many symbols survive the merges, not which. The
distinct pre-tokens that a slice of documents adds are held as one ragged NumPy
array of symbols. In each round every pre-token applies its lowest-ranked pair,
all of them at once, until no pair is left; the surviving symbols are its
count. Counts of pre-tokens are remembered for the task, up to a fixed number.

The vocabulary is read by every task from a file of the ``tokenizers`` library
(BPE with byte-level symbols and an end-of-word suffix), whose counts these
match: special tokens inside a text count one and split it, and nothing is
added, cut or padded. A null text counts as empty and has no tokens; repeated
rows are counted each; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from halfstar.llm.tables import id_and_text
from halfstar.llm.words import slices

# Pre-tokens of the lower-cased text; white space between them is dropped.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
REMEMBERED = 400_000
NO_PAIR = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in plain)
    shown = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return [shown[b] for b in range(256)]


class PairCounter:
    """Counts the symbols that BPE leaves of pre-tokens."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            loaded = json.load(f)
        model = loaded["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], dtype=np.int64)
        self.last = np.array([ids[s + suffix] for s in symbols], dtype=np.int64)
        special = [t["content"] for t in loaded["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pre_token = regex.compile(PRE_TOKEN)
        self.known: dict[str, int] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_PAIR)

    def count_symbols(self, pieces: list[str]) -> np.ndarray:
        """How many symbols are left of each (non-empty) pre-token."""
        raw = [p.encode("utf-8") for p in pieces]
        sizes = np.array([len(b) for b in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes)
        symbols[ends - 1] = self.last[data[ends - 1]]
        counts = np.zeros(len(pieces), dtype=np.int64)
        names = np.arange(len(pieces))
        while len(names):
            starts = np.cumsum(sizes) - sizes
            ranks = np.full(len(symbols), NO_PAIR)
            ranks[:-1] = self._ranks(symbols[:-1], symbols[1:])
            ranks[starts + sizes - 1] = NO_PAIR
            lowest = np.minimum.reduceat(ranks, starts)
            chosen = (ranks == np.repeat(lowest, sizes)) & (ranks != NO_PAIR)
            # In a run such as a a a a the pairs overlap: take every other one, from the left.
            places = np.flatnonzero(chosen)
            fresh = np.flatnonzero(np.diff(places, prepend=-2) > 1)
            step = np.arange(len(places)) - np.repeat(fresh, np.diff(fresh, append=len(places)))
            places = places[step % 2 == 0]
            symbols[places] = self.merged[ranks[places]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[places + 1] = False
            sizes = np.add.reduceat(keep, starts, dtype=np.int64)
            done = lowest == NO_PAIR
            counts[names[done]] = sizes[done]
            keep &= np.repeat(~done, np.diff(starts, append=len(symbols)))
            symbols, names, sizes = symbols[keep], names[~done], sizes[~done]
        return counts

    def pre_tokens(self, text: str) -> tuple[list[str], int]:
        """The text's pre-tokens, and how many special tokens stood between them."""
        parts = self.special.split(text) if self.special and "<" in text else [text]
        found: list[str] = []
        for part in parts:
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            found += self.pre_token.findall(part.lower())
        return found, len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        split = [self.pre_tokens(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({p for pieces, _ in split for p in pieces if p not in self.known})
        if new:
            self.known.update(zip(new, self.count_symbols(new).tolist()))
        return [sum(map(self.known.__getitem__, pieces)) + special for pieces, special in split]


@cache
def counter(vocabulary: str) -> PairCounter:
    """The task's counter for a vocabulary, read once."""
    return PairCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document; ``vocabulary`` is a path each executor can open."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(t.encode("utf-8")) for t in texts], pa.int64()),
                     pa.array(counter(vocabulary).count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
