"""Interpolated Kneser-Ney language models, one per class, over a shared backoff distribution.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998. In memory, an
n-gram is encoded as one base-``n_symbols`` integer, with the predicted symbol as the last digit. In a DataFrame it has
one column per symbol.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from ridecast.llm.frames import MaterializedTable, attach, materialize_with_stats
from ridecast.llm.text import find


@dataclass(frozen=True)
class _ClassCounts:
    """Lookup table from sorted keys to per-class counts. Missing keys map to a trailing row of zeros."""

    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, counts: np.ndarray) -> Self:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        rows = np.zeros((len(unique_keys) + 1, counts.shape[1]))
        np.add.at(rows, inverse, counts)
        return cls(unique_keys, rows)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.rows[find(self.keys, keys)]


class KneserNey:
    """In-memory per-class models that discount counts at each order and redistribute that mass to the next lower order.

    The highest order uses raw counts; lower orders use continuation counts (the number of distinct preceding symbols).
    Unigrams back off to one distribution built from the pooled continuation counts of all classes, so an n-gram that
    is rare or unseen in a class gets its probability from the shared counts.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        n_symbols: int,
        order: int,
        discount: float,
    ) -> None:
        """``counts`` has a row for each of the distinct ``ngrams`` of the highest order, and a column per class."""
        self.n_symbols = n_symbols
        self.order = order
        self._discount = discount
        bigrams = np.unique(ngrams % n_symbols**2)
        pooled_counts = np.bincount(bigrams % n_symbols, minlength=n_symbols) + 1
        self._shared = pooled_counts / pooled_counts.sum()
        self._levels: list[tuple[_ClassCounts, _ClassCounts, _ClassCounts]] = []
        for length in range(order, 0, -1):
            level = _ClassCounts.summed(ngrams % n_symbols**length, counts)
            ngrams = level.keys
            contexts = level.keys // n_symbols
            totals = level.rows[:-1]
            counts = totals > 0
            self._levels.insert(
                0,
                (
                    level,
                    _ClassCounts.summed(contexts, totals),
                    _ClassCounts.summed(contexts, counts),
                ),
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context, per class."""
        probability = self._shared[ngrams % self.n_symbols, None]
        for length, (counts, totals, type_counts) in enumerate(self._levels, 1):
            keys = ngrams % self.n_symbols**length
            total = totals.of(keys // self.n_symbols)
            backoff_mass = self._discount * type_counts.of(keys // self.n_symbols)
            smoothed_count = (
                np.maximum(counts.of(keys) - self._discount, 0)
                + backoff_mass * probability
            )
            probability = np.where(
                total > 0, smoothed_count / np.maximum(total, 1), probability
            )
        return probability


def symbol_columns(order: int) -> list[str]:
    """Return an n-gram's column names: the predicted symbol first, then its context from nearest to farthest."""
    return [f"symbol_{lag}" for lag in range(order)]


class JoinedKneserNey:
    """Distributed version of ``KneserNey`` that scales to any number of n-grams by looking up counts with joins."""

    def __init__(
        self,
        counts_df: DataFrame,
        classes: list[str],
        n_symbols: int,
        order: int,
        discount: float,
    ) -> None:
        """``counts_df`` has the ``symbol_columns`` of each distinct n-gram, and a count column per class."""
        self.n_symbols = n_symbols
        self.order = order
        self._discount = discount
        self._classes = classes
        symbol_cols = symbol_columns(order)
        pooled_df = (
            counts_df.select(symbol_cols[:2])
            .distinct()
            .groupBy(symbol_cols[0])
            .agg(F.count("*").alias("pooled"))
        )
        self._pooled = materialize_with_stats(
            pooled_df, total=zeroifnull(F.sum("pooled"))
        )
        self._levels: list[tuple[MaterializedTable, MaterializedTable]] = []
        counts_df = counts_df.select(
            *symbol_cols, *[col(name).alias(f"count_{name}") for name in classes]
        )
        totals = [F.sum(f"count_{name}").alias(f"total_{name}") for name in classes]
        type_counts = [
            expr(f"count_if(count_{name} > 0) AS kinds_{name}") for name in classes
        ]
        continuation_counts = [
            expr(f"count_if(count_{name} > 0) AS count_{name}") for name in classes
        ]
        for length in range(order, 0, -1):
            level = materialize_with_stats(counts_df)
            self._levels.insert(
                0,
                (
                    level,
                    materialize_with_stats(
                        level.rows.groupBy(symbol_cols[1:length]).agg(
                            *totals, *type_counts
                        )
                    ),
                ),
            )
            counts_df = level.rows.groupBy(symbol_cols[: length - 1]).agg(
                *continuation_counts
            )

    def probabilities(
        self, ngrams_df: DataFrame, order: int | None = None
    ) -> DataFrame:
        """Add a column per class to distinct n-grams, with the probability of the predicted symbol given its context.

        A lower ``order`` gives the backoff distribution at that order; order 0 is the shared distribution.
        """
        symbol_cols = symbol_columns(self.order)
        shared_prob = (zeroifnull("pooled") + 1) / (
            self._pooled.totals["total"] + self.n_symbols
        )
        df = attach(ngrams_df, self._pooled, symbol_cols[:1]).withColumns(
            dict.fromkeys(self._classes, shared_prob)
        )
        for length, (counts, _) in enumerate(self._levels[:order], 1):
            df = self._with_contexts(
                attach(df, counts, symbol_cols[:length], sample_from=ngrams_df),
                length,
                ngrams_df,
            )
            for name in self._classes:
                count, total, type_count = (
                    zeroifnull(f"{stat}_{name}") for stat in ("count", "total", "kinds")
                )
                smoothed_count = greatest(
                    count - self._discount, lit(0)
                ) + self._discount * type_count * col(name)
                df = df.withColumn(
                    name, when(total > 0, smoothed_count / total).otherwise(col(name))
                )
            df = df.select(*ngrams_df.columns, *self._classes)
        return df.drop("pooled")

    def log_factors(self) -> DataFrame:
        """Return the models in backoff form: per-class log factors for every observed context and n-gram of any length.

        An n-gram's probability is that of its last symbol in the shared distribution, times the factors of all its
        suffixes and their contexts. Unseen entries have no row and an implicit factor of 1. A row's unused
        ``symbol_columns`` are null, and ``n`` is its total count across classes.
        """
        symbol_cols = symbol_columns(self.order)
        factor_dfs = []
        for length, (_, contexts) in enumerate(self._levels, 1):
            log_backoff_weights = {
                name: zeroifnull(
                    log(
                        try_divide(
                            self._discount * col(f"kinds_{name}"), f"total_{name}"
                        )
                    )
                )
                for name in self._classes
            }
            n = sum(col(f"total_{name}") for name in self._classes).alias("n")
            factor_dfs.append(
                contexts.rows.withColumns(log_backoff_weights).select(
                    *symbol_cols[1:length], *self._classes, n
                )
            )
            factor_dfs.append(self._log_gains(length))
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), factor_dfs
        ).filter("n > 0")

    def _log_gains(self, length: int) -> DataFrame:
        """Return the log ratio of interpolated to backoff-only probability for each observed n-gram of this length."""
        symbol_cols = symbol_columns(length)
        counts_df = self._levels[length - 1][0].rows
        suffix_cols = symbol_columns(max(length - 1, 1))
        lower_order_probs = materialize_with_stats(
            self.probabilities(
                self._levels[len(suffix_cols) - 1][0].rows.select(suffix_cols),
                length - 1,
            )
        )
        df = attach(
            self._with_contexts(counts_df, length, counts_df),
            lower_order_probs,
            suffix_cols,
            "inner",
            counts_df,
        )
        for name in self._classes:
            count = col(f"count_{name}")
            backoff_term = self._discount * col(f"kinds_{name}") * col(name)
            df = df.withColumn(
                name,
                when(
                    count > 0, log1p((count - self._discount) / backoff_term)
                ).otherwise(0),
            )
        return df.select(
            *symbol_cols,
            *self._classes,
            sum(col(f"count_{name}") for name in self._classes).alias("n"),
        )

    def _with_contexts(
        self, df: DataFrame, length: int, sample_from: DataFrame
    ) -> DataFrame:
        """Add the total count and distinct successor count of each row's context, for n-grams of this length."""
        _, contexts = self._levels[length - 1]
        if length == 1:
            return df.withColumns(
                {
                    name: lit(n or 0)
                    for name, n in contexts.rows.first().asDict().items()
                }
            )
        return attach(df, contexts, symbol_columns(length)[1:], sample_from=sample_from)
