"""Token ids of whole texts, with the ids of each word kept for its next use."""

from __future__ import annotations

import functools
import gc
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wolens.llm.words import BYTE_VALUES, CASED_BYTE_VALUES, byte_class, hash_spans, text_bytes

STOPS = byte_class(*((ord(c), ord(c)) for c in ".,;:!?"))
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
BREAKS = byte_class((0x20, 0x20), (0x0A, 0x0A))
SPACES = byte_class((0x20, 0x20), (0x09, 0x0D), (0x1C, 0x1F))
# White space beyond ASCII, as the numbers that its UTF-8 bytes form.
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
SLOT_BITS = 21
KEPT_IDS = 1 << 23
WORDS_AT_ONCE = 64


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names).

    The text travels with the tasks, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where texts can be cut so that their parts, encoded alone, give the ids of the whole.

    Both tokenizer kinds end a piece before a stop that follows a letter or digit, and before a single space
    or line break that another character follows: it joins the word after it, stands alone, or is dropped.
    """
    opens = np.zeros(len(data) + 1, bool)
    opens[1:-1] = STOPS[data[1:]] & ALPHANUMERIC[data[:-1]]
    breaks = BREAKS[data]
    breaks[:-1] &= ~SPACES[data[1:]]
    breaks[offsets[1:][offsets[1:] > 0] - 1] = False  # what follows belongs to the next text
    wide = np.flatnonzero(breaks[:-1] & (data[1:] >= 0xC2))
    two = data[wide + 1].astype(np.int64) << 8 | data[np.minimum(wide + 2, len(data) - 1)]
    three = two << 8 | data[np.minimum(wide + 3, len(data) - 1)]
    breaks[wide[np.isin(two, WIDE_SPACES) | np.isin(three, WIDE_SPACES)]] = False
    opens[:-1] |= breaks
    opens[offsets] = True
    return np.flatnonzero(opens[:-1])


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does without adding special tokens.

    A special token's name inside a text gives that token's id, or with ``plain_names`` the ids of ordinary text.

    Words repeat far more than texts do, so a worker keeps the ids of words over all its tasks, in a table
    of 2 ** ``slot_bits`` places by the words' 64-bit hashes. A new word takes its place from an older one, and
    the table starts anew once it has taken in ``kept`` ids.
    """

    def __init__(self, tokenizer: str, plain_names: bool = False, slot_bits: int = SLOT_BITS, kept: int = KEPT_IDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(tokenizer)
        self.names = [] if plain_names else [t["content"] for t in parts["added_tokens"]]
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        self.values = BYTE_VALUES if any(s["type"] == "Lowercase" for s in steps) else CASED_BYTE_VALUES
        # Byte-level tokens write a space as "Ġ"; where a word's only space is its first character, it marks the word's first id.
        kind = parts["pre_tokenizer"] or {}
        self.opens_word = None
        if kind["type"] == "ByteLevel" and kind["use_regex"] and not kind["add_prefix_space"] and not parts["normalizer"]:
            vocabulary = self.tokenizer.get_vocab()
            self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.shift, self.kept = np.uint64(64 - slot_bits), kept
        self.hashes = np.zeros(1 << slot_bits, np.uint64)
        self.places = np.zeros((1 << slot_bits, 2), np.int32)  # where a word's ids begin and end in self.ids
        self.ids, self.used = np.zeros(1 << 16, "<u4"), 0

    @staticmethod
    @functools.lru_cache(maxsize=2)
    def of(tokenizer: str) -> TextEncoder:
        """This process's encoder for a tokenizer file's text."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        gc.disable()  # nothing here has cycles, and each collection would walk all lists of words
        return TextEncoder(tokenizer)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids, one word after the other, and how many each has."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter((i for ids in encoded for i in ids), "<u4", int(sizes.sum())), sizes

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that each begin with their only space: many in one text take about half the time."""
        ids, _ = self._encode_words(["".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)])
        return ids, np.diff(np.append(np.flatnonzero(self.opens_word[ids]), len(ids)))

    def _learn(self, words: list[str]) -> np.ndarray:
        """Add the words' ids to the kept ones; returns where each word's begin and end."""
        together = np.zeros(len(words), bool)
        if self.opens_word is not None:
            together[:] = [w.rfind(" ") == 0 and len(w) > 1 and not w[1].isspace() and not w[-1].isspace() for w in words]
        places = np.zeros((len(words), 2), np.int32)
        for chosen, encode in ((together, self._encode_together), (~together, self._encode_words)):
            at = np.flatnonzero(chosen)
            if not len(at):
                continue
            ids, sizes = encode([words[i] for i in at.tolist()])
            ends = self.used + np.cumsum(sizes)
            places[at, 0], places[at, 1] = ends - sizes, ends
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(ids), "<u4")])
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
        return places

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        data, offsets = text_bytes(texts)
        if not len(data):
            yield from [b""] * len(texts)
            return
        if self.used > self.kept:
            self.hashes[:], self.used = 0, 0
        starts = part_starts(data, offsets)
        stops = np.append(starts[1:], len(data))
        hashes = hash_spans(data, starts, stops, self.values)
        slots = hashes >> self.shift
        places = self.places[slots]
        new = np.flatnonzero(self.hashes[slots] != hashes)
        if len(new):
            found, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            at, raw = new[first], data.tobytes()
            learned = self._learn([raw[a:b].decode() for a, b in zip(starts[at].tolist(), stops[at].tolist())])
            places[new] = learned[which]
            # Of words that share a slot the last one stays, in both tables.
            taken, last = np.unique((found >> self.shift)[::-1], return_index=True)
            self.hashes[taken], self.places[taken] = found[::-1][last], learned[::-1][last]
        sizes = (places[:, 1] - places[:, 0]).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(places[:, 0] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[np.searchsorted(starts, offsets)]).tolist()
        named = set()
        for name in self.names:
            named.update(np.flatnonzero(pc.fill_null(pc.match_substring(texts, name), False)).tolist())
        for i in range(len(texts)):
            yield self._encode_named(texts[i].as_py()) if i in named else ids[cuts[i] : cuts[i + 1]]

    def _encode_named(self, text: str) -> bytes:
        """The ids of a text that holds a special token's name."""
        self.tokenizer.encode_special_tokens = False
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.tokenizer.encode_special_tokens = True
        return np.array(ids, "<u4").tobytes()
