"""Weights of a language model that is too large for one task, split into common and rare terms.

A *term* is an n-gram of any length, or an n-gram's context. A word's log-likelihood is a sum over the terms that end
at it, so each term can be looked up independently. A few terms account for most occurrences in any text, so a bounded
number of them are broadcast and only the remaining terms need to be shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ridecast.llm.text import TokenizedTexts, find

# Maximum number of terms to broadcast (16 bytes each), regardless of model size.
_COMMON_TERMS = 1_000_000

WEIGHED_SCHEMA = "doc_id bigint, term bigint, n bigint, total double"


@dataclass(frozen=True)
class TermWeights:
    """A broadcast of sorted ``common`` term keys and weights, and a table of ``rare`` terms (``term``, ``weight``)."""

    common: Broadcast
    rare: DataFrame

    @classmethod
    def split(cls, terms: DataFrame) -> Self:
        """Split ``terms`` (``term``, ``weight``, count ``n``) at a count threshold that fits the broadcast limit."""
        histogram = terms.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        is_rare = np.cumsum(histogram["count"].to_numpy()) > _COMMON_TERMS
        is_common = col("n") > int(histogram["n"].to_numpy()[is_rare].max(initial=0))
        common = (
            terms.filter(is_common).select("term", "weight").toArrow().sort_by("term")
        )
        common_broadcast = terms.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in common.columns]
        )
        return cls(common_broadcast, terms.filter(~is_common).select("term", "weight"))


def term_keys_fit_bigint(n_symbols: int, order: int) -> bool:
    """Return whether every ``term_key`` fits in a bigint."""
    return (n_symbols + 1) ** order < 2**63


def term_key(
    symbols: list[np.ndarray] | list[Column], n_symbols: int
) -> np.ndarray | Column:
    """Encode each term as one integer, from the predicted symbol and those before it. Unused positions hold -1."""
    return sum(
        (symbol + 1) * (n_symbols + 1) ** lag for lag, symbol in enumerate(symbols)
    )


def iter_term_keys(symbols: list[np.ndarray], n_symbols: int) -> Iterator[np.ndarray]:
    """For each length, yield the keys of the n-gram suffixes of that length, then the keys of their contexts."""
    for length in range(1, len(symbols) + 1):
        yield term_key(symbols[:length], n_symbols)
        yield term_key([np.full_like(symbols[0], -1), *symbols[1:length]], n_symbols)


def weigh_common_terms(
    doc_ids: pa.Array,
    words: TokenizedTexts,
    terms: Iterator[np.ndarray],
    common_keys: np.ndarray,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Sum the weights of each text's common terms and count its other terms.

    Yields one row per text and non-common term, with its occurrence count in ``n``. An extra summary row per text
    holds the word count and the ``total`` weight of its common terms. That row's ``term`` is negative so it never
    matches a real term, and varies by text to avoid join skew.
    """
    names = ["doc_id", "term", "n", "total"]
    totals = np.zeros(words.n_texts)
    for keys in terms:
        encoded = pa.array(keys).dictionary_encode()
        indices = find(common_keys, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        is_common = indices >= 0
        totals += np.bincount(
            words.owners[is_common], weights[indices[is_common]], words.n_texts
        )
        rare_terms = pa.table(
            {"doc_id": doc_ids.take(words.owners[~is_common]), "term": keys[~is_common]}
        )
        for counts in (
            rare_terms.group_by(names[:2], use_threads=False)
            .aggregate([([], "count_all")])
            .to_batches()
        ):
            yield pa.record_batch(
                [*counts.columns, pa.nulls(len(counts), pa.float64())], names
            )
    yield pa.record_batch(
        [doc_ids, -1 - np.arange(words.n_texts), words.lengths(), totals], names
    )
