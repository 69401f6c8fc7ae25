"""Words of many texts at once as arrays of 64-bit hashes, without a Python object for each word."""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ROOT = 0x9E3779B97F4A7C15
SPANS_AT_ONCE = 1 << 17


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the bytes in any of the ranges, both ends included."""
    found = np.zeros(256, bool)
    for first, last in ranges:
        found[first : last + 1] = True
    return found


LETTERS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ROOT))
    if fold:
        values[0x41:0x5B] = values[0x61:0x7B]  # A-Z count as a-z
    return values


BYTE_VALUES = _byte_values(fold=True)
CASED_BYTE_VALUES = _byte_values(fold=False)


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ROOT and of its inverse modulo 2**64, from exponent 0 to 2**bits."""
    out = []
    for base in (ROOT, pow(ROOT, -1, 2**64)):
        factors = np.full((1 << bits) + 1, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


class Spans(NamedTuple):
    """All words in text order as places in ``data``. ``first[i]`` to ``first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins in them, with their end last; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def word_spans(texts: pa.Array, letters: np.ndarray) -> Spans:
    """Runs of bytes for which ``letters`` is true; a null text has none."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Spans(data, np.zeros(0, np.int64), np.zeros(0, np.int64), offsets)
    letter = letters[data]
    opens, closes = letter.copy(), letter.copy()
    opens[1:] &= ~letter[:-1]
    closes[:-1] &= ~letter[1:]
    # Texts touch each other in the buffer, so a word also opens and closes at their ends.
    inside = offsets[:-1][offsets[:-1] < len(data)]
    opens[inside] = letter[inside]
    ends = offsets[1:][offsets[1:] > 0] - 1
    closes[ends] = letter[ends]
    starts = np.flatnonzero(opens)
    return Spans(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A hash for each stretch of ``data``; by default A-Z count as a-z. Stretches are in order and don't overlap."""
    hashes = np.zeros(len(starts), np.uint64)
    for at in range(0, len(starts), SPANS_AT_ONCE):  # the sums take many times the room of the bytes
        opens, closes = starts[at : at + SPANS_AT_ONCE], stops[at : at + SPANS_AT_ONCE]
        part = data[opens[0] : closes[-1]]
        powers, inverses = _powers(max(20, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * powers[: len(part)], out=sums[1:])
        hashes[at : at + SPANS_AT_ONCE] = (sums[closes - opens[0]] - sums[opens - opens[0]]) * inverses[opens - opens[0]]
    return mix(hashes)


class Words(NamedTuple):
    """All words in text order. ``first[i]`` to ``first[i + 1]`` are the words of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray


def hashed_words(texts: pa.Array, letters: np.ndarray = LETTERS) -> Words:
    """Words of ASCII letters, digits and all characters beyond ASCII, A-Z lower-cased; null has none."""
    data, starts, stops, first = word_spans(texts, letters)
    return Words(hash_spans(data, starts, stops), first)
