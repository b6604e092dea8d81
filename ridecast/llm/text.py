"""Cutting the texts of an Arrow batch into words, and hashing runs of words. All of this runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The arrays made from a text take about twenty times its size, so texts are worked on in pieces of this size.
_CHUNK_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts in one run: word ``i`` is ``vocabulary[codes[i]]`` and lies in text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def spaced(
        self, values: np.ndarray, gap: int, filler: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """One value per word with ``gap`` fillers around each text, and the place of each word among them.

        A window of up to ``gap + 1`` places then never holds words of two texts.
        """
        places = np.arange(len(values)) + (self.owners + 1) * gap
        run = np.full(len(values) + (self.n_texts + 1) * gap, filler, values.dtype)
        run[places] = values
        return run, places


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in pieces that hold a bounded amount of ``text``, apart from their last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, length in zip(*runs((np.cumsum(sizes) - sizes) // _CHUNK_BYTES)):
            yield batch.slice(start, length)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The runs of characters between ASCII white space, as they are written."""
    pieces = pc.ascii_split_whitespace(texts)
    owners = np.repeat(np.arange(len(texts)), pc.list_value_length(pieces).to_numpy())
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    return TokenizedTexts(
        encoded.dictionary, codes[is_word], owners[is_word], len(texts)
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """The runs of letters and digits of valid UTF-8 texts, in lower case. Each distinct spelling is cleaned once."""
    written = split_words(texts)
    spellings = pc.utf8_lower(written.vocabulary)
    unclean = pc.invert(pc.utf8_is_alnum(spellings))
    cleaned = pc.replace_substring_regex(spellings.filter(unclean), _PUNCTUATION, " ")
    parts = split_words(pc.replace_with_mask(spellings, unclean, cleaned))
    n_parts = parts.lengths()
    places = concat_ranges(
        (np.cumsum(n_parts) - n_parts)[written.codes], n_parts[written.codes]
    )
    return TokenizedTexts(
        parts.vocabulary,
        parts.codes[places],
        np.repeat(written.owners, n_parts[written.codes]),
        len(texts),
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Each string's bytes."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, signed like a bigint."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    ).view(np.int64)


def window_hashes(run: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each place in a run of word hashes, a hash of the words at these rising offsets from it."""
    n_windows = max(len(run) - offsets[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined += run[offset : offset + n_windows].view(np.uint64)
        combined *= _HASH_MULTIPLIER
    return combined.view(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit integer, by the SplitMix64 finaliser."""
    mixed = values.view(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return (mixed ^ mixed >> np.uint64(31)).view(np.int64)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal rows starts, and how long it is."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in rising order, and how often each occurs."""
    return np.unique(values, return_counts=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value among sorted keys, or -1."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    places = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[places] == values, places, -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
