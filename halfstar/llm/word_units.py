"""Encoding texts by their words, each distinct one only once.

Neither a byte-level BPE tokenizer nor a sentence-piece one joins a character
to a space after it. A text can therefore be cut before the single spaces
between its words, and its tokens are those of the parts, each read with the
space before it. Corpora repeat their words, so the parts are encoded once and
remembered.

Distinct parts are encoded many at a time, as one text, and told apart by the
bytes their tokens stand for.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken

from halfstar.llm.byte_bpe import PIECE
from halfstar.llm.token_counts import byte_symbols

# White space that keeps a space from being a place to cut: beside it, or at either end of the text.
UNEVEN = re.compile(r" \s|\A\s|\s\Z")
BETWEEN_WORDS = re.compile(r"(?<=[^ ]) (?=\S)")
ENCODED_AT_ONCE = 4096


class Tokenizer(NamedTuple):
    """``encode`` reads a text as if a space stood before it; ``tokens`` has the bytes of every id."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]
    sizes: np.ndarray


def tokenizer(encode: Callable[[str], list[int]], tokens: list[bytes]) -> Tokenizer:
    return Tokenizer(encode, tokens, np.array([len(t) for t in tokens], dtype=np.int64))


def byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The byte-level vocabulary of a ``tokenizers`` file, and the bytes of every id."""
    with open(path, encoding="utf-8") as f:
        loaded = json.load(f)
    special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
    values = {symbol: i for i, symbol in enumerate(byte_symbols())}
    ranks = {bytes(values[c] for c in token): i for token, i in loaded["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (max([*ranks.values(), *special.values()]) + 1)
    for token, i in [*ranks.items(), *((s.encode("utf-8"), i) for s, i in special.items())]:
        tokens[i] = token
    return tiktoken.Encoding("words", pat_str=PIECE, mergeable_ranks=ranks, special_tokens=special), tokens


def plain_byte_level(path: str) -> Tokenizer:
    """Special tokens' strings in a text are ordinary text."""
    encoding, tokens = byte_level(path)
    return tokenizer(lambda text: encoding.encode_ordinary(" " + text), tokens)


def sentence_pieces(path: str) -> Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode("utf-8")
              for i, n in enumerate(names)]
    return tokenizer(model.encode, tokens)


def cut(text: str) -> list[str]:
    """The parts of a text that encode on their own, without the spaces they are cut at; at least one."""
    return BETWEEN_WORDS.split(text) if UNEVEN.search(text) else text.split(" ")


def is_uneven(unit: str) -> bool:
    """Whether white space beside the unit could change how it is read."""
    return not unit or unit != unit.strip()


def _one_by_one(tokenizer: Tokenizer, units: list[str]) -> tuple[list[int], list[int]]:
    found = [tokenizer.encode(u) for u in units]
    return list(chain.from_iterable(found)), [len(ids) for ids in found]


def encode_units(tokenizer: Tokenizer, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all units in a row, and how many each has; quickest with uneven units at one end."""
    all_ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(units), ENCODED_AT_ONCE):
        some = units[start:start + ENCODED_AT_ONCE]
        ids = sizes = None
        if not (is_uneven(some[0]) or is_uneven(some[-1])):
            ids = np.array(tokenizer.encode(" ".join(some)), dtype=np.int64)
            ends = np.append(np.cumsum(tokenizer.sizes[ids]), np.iinfo(np.int64).max)
            wanted = np.cumsum([len(u.encode("utf-8")) + 1 for u in some])
            last = np.searchsorted(ends, wanted)
            # Otherwise some token does not stand for the bytes that it was read from.
            if ends[-2:-1] == wanted[-1:] and (ends[last] == wanted).all():
                sizes = np.diff(last, prepend=-1)
        if sizes is None:
            ids, sizes = _one_by_one(tokenizer, some)
        all_ids.append(np.asarray(ids, dtype=np.int64))
        counts.append(np.asarray(sizes, dtype=np.int64))
    return np.concatenate(all_ids), np.concatenate(counts)
