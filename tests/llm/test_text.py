"""Tests for the word tokenizers, checked against reference regular expressions."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from ridecast.llm.text import (
    iter_chunks,
    split_normalized_words,
    split_words,
    window_hashes,
)

TEXTS = st.lists(st.text("aBé1 \t\n\x0b\x1c\xa0.’-", max_size=12), max_size=5)


def decode_words(words):
    tokens = words.vocabulary.take(words.codes).to_pylist()
    return [
        [token for token, text_index in zip(tokens, words.owners) if text_index == n]
        for n in range(words.n_texts)
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_splits_on_ascii_whitespace_only(texts):
    expected = [regex.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]
    assert decode_words(split_words(pa.array(texts, pa.string()))) == expected


@given(TEXTS)
@settings(deadline=None, database=None)
def test_normalized_words_are_lowercase_alphanumeric(texts):
    expected = [regex.findall(r"[\pL\pM\pN]+", text.lower()) for text in texts]
    assert (
        decode_words(split_normalized_words(pa.array(texts, pa.string()))) == expected
    )


def test_window_hash_depends_only_on_selected_words_and_their_order():
    hashes = window_hashes(
        split_words(pa.array(["a x b a y b b x a"])).hashes(), [0, 2]
    )
    assert hashes[0] == hashes[3] != hashes[6]
    assert len(window_hashes(np.array([1]), [0, 2])) == 0


def test_iter_chunks_preserves_rows_and_splits_after_long_text():
    batch = pa.record_batch({"text": ["a", "b" * 5_000_000, "", "c"]})
    assert [len(chunk) for chunk in iter_chunks([batch, batch.slice(0, 0)])] == [2, 2]
