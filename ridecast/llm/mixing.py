"""Mix sources to target weights by allocating token budgets down a tree of domains, languages and sources.

A node's budget is split among its children by weight. A child that can't fill its share, even with all allowed
epochs, is capped at its capacity, and the shortfall is redistributed to its siblings. A shortfall moves up a level
only when the whole subtree is exhausted. Each leaf then fills its budget from the start of its stream: its documents
repeated once per epoch, with a new seeded shuffle each time.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ridecast.llm.frames import attach, materialize_with_stats, tidy
from ridecast.llm.ids import deduplicate_by_id, select_documents
from ridecast.llm.slices import hash_slice, with_exclusive_prefix_sum
from ridecast.llm.text import iter_chunks
from ridecast.skew.joins import join_lookup
from ridecast.skew.running import sum_before, sum_overall, with_running
from ridecast.sources.scratch import materialize

UNKNOWN = "unknown"
_HIERARCHY_LEVELS = ("corpus", "domain", "lang", "source")
# Weights are quantised to six decimal places so that budgets can be split with exact integer arithmetic.
_WEIGHT_SCALE = 1_000_000
_DOCUMENTS_PER_SLICE = 256


@dataclass(frozen=True)
class MixtureConfig:
    """Target size and composition of a data mixture.

    The size is ``total_tokens`` if set, otherwise ``corpus_share`` times the available tokens. ``domains`` maps each
    source to its domain. Null sources and languages, and the domains of unmapped sources, default to ``unknown``.
    Weights are relative to sibling nodes and default to 1. A weight of 0 excludes the subtree.
    """

    total_tokens: int | None = None
    corpus_share: float = 1.0
    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight
            for level_weights in self.weights().values()
            for weight in level_weights.values()
        ]
        values = [*weights, self.corpus_share, self.total_tokens or 0]
        if self.max_epochs < 1 or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "sizes and weights must be finite and not negative, and max_epochs at least 1"
            )

    def weights(self) -> dict[str, Mapping[str, float]]:
        """Return the weights for each level of the hierarchy, in top-down order."""
        return {
            "domain": self.domain_weights,
            "lang": self.language_weights,
            "source": self.source_weights,
        }


@tidy
def mix_sources(
    documents: DataFrame, recipe: MixtureConfig, token_column: str | None = None
) -> DataFrame:
    """Build the mixture, with one row for each time a document (``doc_id``, ``lang``, ``source``) is sampled.

    The output columns are ``doc_id``, ``domain``, ``lang``, ``source``, zero-based ``epoch``, ``token_offset`` in the
    leaf's stream, ``n_tokens`` and ``n_taken``. The last two differ only for a document truncated at the budget limit.
    Each leaf's ``n_taken`` sums to exactly its budget, and increasing the budget only extends the leaf's selection.

    Tokens are counted by splitting ``text`` on ASCII whitespace, unless ``token_column`` holds a tokenizer's counts.
    Documents with no tokens are never sampled.
    """
    token_counts_df = materialize(
        _count_tokens(documents, token_column).filter("n_tokens > 0")
    )
    source_stats_df = token_counts_df.groupBy("lang", "source").agg(
        F.sum("n_tokens").alias("available"), count("*").alias("n_docs")
    )
    leaf_budgets = materialize_with_stats(
        allocate_token_budgets(source_stats_df, recipe).filter("budget > 0")
    )

    n_slices = ceil(col("n_docs") / _DOCUMENTS_PER_SLICE)
    candidates_df = (
        attach(token_counts_df, leaf_budgets, ["lang", "source"], "inner")
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("int((budget - 1) DIV available)")))
        )
        .withColumn("draw", xxhash64(lit(recipe.seed), "epoch", "doc_id"))
        .withColumn(
            "slice", col("epoch") * n_slices + hash_slice(col("draw"), n_slices)
        )
        .select(
            struct(*_HIERARCHY_LEVELS[1:]).alias("leaf"),
            "slice",
            "draw",
            "doc_id",
            "epoch",
            "n_tokens",
            "budget",
        )
    )
    return (
        with_exclusive_prefix_sum(
            candidates_df, "leaf", ["draw", "doc_id"], col("n_tokens"), "token_offset"
        )
        .filter("token_offset < budget")
        .withColumn("n_taken", expr("least(n_tokens, budget - token_offset)"))
        .select("doc_id", "leaf.*", "epoch", "token_offset", "n_tokens", "n_taken")
    )


def filter_to_mixture(documents: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Keep the documents sampled into the mixture, without truncating or repeating them."""
    return select_documents(documents, mix_sources(documents, recipe))


def allocate_token_budgets(
    source_stats_df: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """Add ``domain`` and ``budget`` to a DataFrame of ``available`` token counts per ``lang`` and ``source``.

    The budgets sum to the configured size, capped at the total capacity over the allowed epochs. Nothing is collected
    to the driver, so ``source`` can have high cardinality, such as one value per host of a crawl.
    """
    weights = {
        level: _lookup_with_default(
            level, _quantise_weights(level_weights), _WEIGHT_SCALE
        )
        for level, level_weights in recipe.weights().items()
    }
    capacity = when(
        least(*weights.values()) > 0, col("available") * recipe.max_epochs
    ).otherwise(0)
    hierarchy_df = source_stats_df.withColumns(
        {
            "corpus": lit(0),
            "domain": _lookup_with_default("source", recipe.domains, UNKNOWN),
        }
    )
    leaves_df = materialize(hierarchy_df.withColumn("capacity", capacity))

    total_budget = coalesce(
        lit(recipe.total_tokens), floor(F.sum("available") * recipe.corpus_share)
    )
    budgets_df = leaves_df.groupBy("corpus").agg(
        total_budget.cast("bigint").alias("budget")
    )
    for depth, weight in enumerate(weights.values(), 1):
        parent_cols, level = list(_HIERARCHY_LEVELS[:depth]), _HIERARCHY_LEVELS[depth]
        children_df = (
            leaves_df.filter("capacity > 0")
            .groupBy(*parent_cols, level)
            .agg(F.sum("capacity").alias("capacity"))
        )
        weighted_df = join_lookup(
            children_df, budgets_df, parent_cols, "inner"
        ).withColumn("weight", weight.cast("bigint"))
        budgets_df = materialize(_split_budgets(weighted_df, parent_cols, level))
    return (
        leaves_df.join(budgets_df, list(_HIERARCHY_LEVELS), "left")
        .select("domain", *source_stats_df.columns, "budget")
        .fillna({"budget": 0})
    )


def _split_budgets(
    children_df: DataFrame, parent_cols: list[str], level: str
) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, capping each child at its ``capacity``.

    Uses water-filling: in order of capacity-to-weight ratio, a child is exhausted if its share of the remaining budget
    covers its capacity. The others split the remainder; rounding their running total keeps the sum exact.
    """
    order_cols = ["depth", level]
    weight = col("weight")
    capacity = col("capacity")
    sums = {
        "used": sum_before(capacity),
        "weight_before": sum_before(weight),
        "all_weight": sum_overall(weight),
    }
    remaining_budget = expr("CAST(budget - used AS DECIMAL(19))")
    flagged_df = with_running(
        children_df.withColumn("depth", capacity / weight),
        parent_cols,
        order_cols,
        sums,
    ).withColumn(
        "exhausted",
        capacity.cast("decimal(19)") * expr("all_weight - weight_before")
        <= remaining_budget * weight,
    )
    active_weight = expr("IF(exhausted, 0, weight)")
    sums = {
        "spent": sum_overall(expr("IF(exhausted, capacity, 0)")),
        "open_before": sum_before(active_weight),
    }
    totals_df = with_running(
        flagged_df,
        parent_cols,
        order_cols,
        {**sums, "all_open": sum_overall(active_weight)},
    )
    remainder_sql = "CAST(budget - spent AS DECIMAL(19))"
    share_sql = f"{remainder_sql} * (open_before + weight) DIV all_open - {remainder_sql} * open_before DIV all_open"
    return totals_df.select(
        *parent_cols,
        level,
        expr(f"IF(exhausted, capacity, least(capacity, {share_sql}))").alias("budget"),
    )


def _quantise_weights(weights: Mapping[str, float]) -> dict[str, int]:
    return {
        name: max(round(weight * _WEIGHT_SCALE), int(weight > 0))
        for name, weight in weights.items()
    }


def _lookup_with_default(
    column: str, mapping: Mapping[str, str | int], default: str | int
) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = map_from_arrays(lit([*mapping]), lit([*mapping.values()]))
    return coalesce(try_element_at(lookup_map, col(column)), lit(default))


def _count_tokens(documents: DataFrame, token_column: str | None) -> DataFrame:
    def prepare_documents(content_col: Column) -> DataFrame:
        df = deduplicate_by_id(
            documents.select(
                col("doc_id").cast("bigint"), "lang", "source", content_col
            ),
            "doc_id",
        )
        return df.withColumns(
            {name: coalesce(name, lit(UNKNOWN)) for name in ("lang", "source")}
        )

    if token_column:
        return prepare_documents(col(token_column).cast("bigint").alias("n_tokens"))
    texts_df = prepare_documents(coalesce("text", lit("")).alias("text"))
    return texts_df.mapInArrow(
        _count_words, "doc_id bigint, lang string, source string, n_tokens bigint"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        trimmed = pc.ascii_trim_whitespace(chunk["text"])
        n_parts = pc.list_value_length(pc.ascii_split_whitespace(trimmed)).to_numpy()
        n_words = np.where(pc.binary_length(trimmed).to_numpy() > 0, n_parts, 0).astype(
            np.int64
        )
        yield chunk.drop_columns("text").append_column("n_tokens", pa.array(n_words))
