"""Cached encoding gives the ids of the whole text, for odd white space too."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wolens.llm.tokens import TextEncoder, tokenizer_json

# Made up for the test: white space of many kinds, punctuation, contractions, special tokens' names.
PARTS = st.sampled_from([" ", "  ", "\n", "\t", "\r\n", "\xa0", "\x85", "\0", "word", "Word.", "don't", "'s,", "3.5", "²!", "É", "é", "***", "_.", "<|endoftext|>", "<|EndOfText|>", "\u2003", "“", "\x1c", "😀", "ñ?!"])


@pytest.mark.parametrize("plain_names", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_the_whole_text(name, plain_names):
    text = tokenizer_json(name)
    plain = Tokenizer.from_str(text)
    plain.encode_special_tokens = plain_names
    encoder = TextEncoder(text, plain_names, slot_bits=4, kept=60)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.lists(PARTS, max_size=12).map("".join), min_size=1, max_size=4))
    def check(texts):
        expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(pa.array(texts))] == expected

    check()


def test_null_and_empty_texts_have_no_ids():
    assert list(TextEncoder.of(tokenizer_json("byte_bpe_50k.json")).encode(pa.array([None, ""], pa.string()))) == [b"", b""]
