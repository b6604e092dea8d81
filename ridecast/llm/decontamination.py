"""Detect benchmark passages in training documents using spaced seeds, tolerating word substitutions.

A mask such as ``11010111`` hashes the words at its 1 positions and skips those at its 0 positions. Both sides are
hashed at every position with every mask and joined on the hash, then the words around each hit are compared.
The masks form a lossless family: wherever the allowed substitutions fall in a window, at least one mask avoids them
(Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration", 2005).

A *site* is a position where a seed starts. Its *context* is the span of words covered by the windows containing it,
identified by a 64-bit hash. The seed join and verification run on deduplicated contexts, so their cost does not
depend on how many documents and items contain a passage.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, make_valid_utf8, struct

from ridecast.functions.columns import evaluate_once
from ridecast.llm.bloom import build_bloom_filter, probe_bloom_filter
from ridecast.llm.frames import MaterializedTable, attach, materialize_with_stats, tidy
from ridecast.llm.ids import select_texts_by_id, exclude_documents
from ridecast.llm.text import (
    iter_chunks,
    to_list_array,
    split_normalized_words,
    runs,
    splitmix64,
    window_hashes,
)
from ridecast.sources.scratch import materialize

# The Bloom filter has at least four 64-bit words per benchmark seed, capped at 2**23 words (64 MB). Beyond
# the cap, more false positives reach the join, but there are never false negatives.
_MAX_FILTER_WORDS_LOG2 = 23
_SITE_SCHEMA = "id bigint, position bigint, context bigint, around array<bigint>, seeds array<bigint>"
# Padding values for out-of-bounds positions. Each side uses a different value so that padding never matches.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1
# Maps each mask to the text lengths it applies to, capped at the window size. None means all lengths.
_Masks = dict[str, list[int] | None]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``max_substitutions`` mismatches.

    Positions past the end of either text count as mismatches. Items shorter than the window are compared in full, with
    the substitution limit scaled proportionally and rounded down. Items under ``exact_below`` words must match exactly.
    """

    window: int = 13
    max_substitutions: int = 3
    exact_below: int = 8
    masks: tuple[str, ...] = (
        "111111",
        "11010111",
        "111001011",
        "1101100011",
        "1110000000111",
    )

    def __post_init__(self) -> None:
        if not 0 <= self.max_substitutions < self.window <= 32:
            raise ValueError(
                "the window must be longer than the substitutions in it, and at most 32 words"
            )
        if not self.masks or any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError(
                "masks consist of zeros and ones, and begin and end with a one"
            )
        if max(map(len, self.masks)) > self.window:
            raise ValueError("a mask is longer than the window")
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.max_substitutions
            )
        ) is not None:
            raise ValueError(
                f"the masks miss a window with the words {uncovered} replaced"
            )

    def substitutions(self, length: int) -> int:
        """Return the number of substitutions allowed when comparing ``length`` words."""
        return (
            length * self.max_substitutions // self.window
            if length >= min(self.exact_below, self.window)
            else 0
        )

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return a lossless mask family for comparing ``length`` words.

        If ``masks`` is not lossless at this length, split the words into ``k + 2`` segments for ``k`` allowed
        substitutions and build one mask per pair of segments, since at least two segments must be unchanged.
        """
        n_allowed = self.substitutions(length)
        if _find_uncovered_substitutions(self.masks, length, n_allowed) is None:
            return self.masks
        segments = [position * (n_allowed + 2) // length for position in range(length)]
        masks = {
            "".join("01"[segment in pair] for segment in segments)
            for pair in combinations(range(n_allowed + 2), 2)
        }
        return tuple(sorted({mask.strip("0") for mask in masks}))


def _mask_offsets(mask: str) -> list[int]:
    """Return the word offsets hashed by a mask."""
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _find_uncovered_substitutions(
    masks: Sequence[str], length: int, n_substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions that intersect every mask placement in ``length`` words, or None if lossless."""
    placements = [
        {start + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for start in range(length - len(mask) + 1)
    ]
    edits = combinations(range(length), n_substitutions)
    return next(
        (
            edit
            for edit in edits
            if not any(placement.isdisjoint(edit) for placement in placements)
        ),
        None,
    )


@tidy
def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find overlaps between documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``).

    Returns one row per document, item and alignment: ``doc_id``, ``item_id``, ``doc_start`` and
    ``item_start`` (zero-based word offsets), and ``n_words`` from the first to the last matching word.
    Uncontaminated documents, null texts and texts without words produce no rows.

    Document seeds are prefiltered map-side with a Bloom filter, so only likely hits are shuffled. The
    benchmark can be any size.
    """
    doc_sites, item_sites, matches = _find_matching_contexts(documents, benchmark, rule)
    item_positions = item_sites.select(
        *[col(name).alias(f"item_{name}") for name in ("context", "id", "position")]
    )
    item_matches = materialize_with_stats(
        attach(
            materialize(matches.distinct()), item_positions, ["item_context"], "inner"
        )
    )
    return (
        attach(
            doc_sites.selectExpr("id AS doc_id", "position", "context"),
            item_matches,
            ["context"],
            "inner",
        )
        .groupBy("doc_id", "item_id", expr("position - item_position AS shift"))
        .agg(
            expr("min(position + first) AS doc_start"),
            expr("max(position + last) + 1 AS doc_end"),
        )
        .withColumns(
            {
                "item_start": expr("doc_start - shift"),
                "n_words": expr("doc_end - doc_start"),
            }
        )
        .drop("shift", "doc_end")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, without generating document-item pairs."""
    doc_sites, _, matches = _find_matching_contexts(documents, benchmark, rule)
    matched_contexts = materialize_with_stats(matches.select("context").distinct())
    contaminated = attach(
        doc_sites.selectExpr("id AS doc_id", "context"),
        matched_contexts,
        ["context"],
        "left_semi",
    )
    return exclude_documents(documents, contaminated)


def _find_matching_contexts(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, MaterializedTable, DataFrame]:
    """Return the document sites, the benchmark item sites and their overlapping context pairs."""
    lengths_by_mask: dict[str, list[int]] = {}
    for length in range(1, rule.window + 1):
        for mask in rule.masks_for(length):
            lengths_by_mask.setdefault(mask, []).append(length)
    length_bitset = expr(
        f"zeroifnull(bit_or(shiftleft(1L, {_compared_length_sql('around', rule)})))"
    )
    item_sites = materialize_with_stats(
        _extract_seed_sites(
            benchmark, "item_id", rule.window, _BEYOND_ITEM, lengths_by_mask
        ),
        lengths=length_bitset,
    )
    # Hash documents only with masks used by at least one benchmark item.
    masks = {
        mask: None
        for mask, lengths in lengths_by_mask.items()
        if any(item_sites.totals["lengths"] >> n & 1 for n in lengths)
    }
    item_seeds = materialize_with_stats(_distinct_seeds(item_sites.rows))
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        build_bloom_filter(item_seeds, "seed", _MAX_FILTER_WORDS_LOG2)
    )
    doc_sites = materialize(
        _extract_seed_sites(
            documents, "doc_id", rule.window, _BEYOND_DOCUMENT, masks, bloom_filter
        )
    )
    items = item_seeds.select("seed", struct("context", "around").alias("item"))
    return (
        doc_sites,
        item_sites,
        _matching_spans(
            attach(_distinct_seeds(doc_sites), items, ["seed"], "inner"), rule
        ),
    )


def _extract_seed_sites(
    rows: DataFrame,
    key: str,
    window: int,
    filler: int,
    masks: _Masks,
    likely: Broadcast | None = None,
) -> DataFrame:
    """Extract seed sites for the given masks, optionally prefiltered by the Bloom filter ``likely``.

    Within a chunk, ``around`` (the word hashes) and ``seeds`` are populated only for the first site of each context.
    """
    texts = select_texts_by_id(rows, key).select(
        col(key).alias("id"), make_valid_utf8("text").alias("text")
    )
    extract_sites = partial(
        _extract_seed_sites_from_batches,
        window=window,
        filler=filler,
        masks=masks,
        likely=likely,
    )
    return texts.mapInArrow(extract_sites, _SITE_SCHEMA)


def _extract_seed_sites_from_batches(
    batches: Iterator[pa.RecordBatch],
    window: int,
    filler: int,
    masks: _Masks,
    likely: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(1 - window, window)
    for chunk in iter_chunks(batches):
        words = split_normalized_words(chunk["text"])
        padded_hashes, positions = words.spaced(words.hashes(), window, filler)
        n_words = words.lengths()
        starts, seeds = _compute_seeds_at(
            padded_hashes,
            positions,
            n_words.clip(max=window)[words.owners],
            filler,
            masks,
            likely,
        )
        first_seed_indices, n_seeds = runs(starts)
        sites = starts[first_seed_indices]
        positions = positions[sites]
        row_indices = words.owners[sites]

        context_hashes = np.zeros(len(sites), np.int64)
        for offset in context_offsets:
            context_hashes = splitmix64(
                context_hashes ^ padded_hashes[positions + offset]
            )
        is_first = np.zeros(len(sites), bool)
        is_first[np.unique(context_hashes, return_index=True)[1]] = True
        yield pa.record_batch(
            {
                "id": chunk["id"].take(row_indices),
                "position": sites - (np.cumsum(n_words) - n_words)[row_indices],
                "context": context_hashes,
                "around": to_list_array(
                    padded_hashes[positions[is_first, None] + context_offsets].ravel(),
                    is_first * len(context_offsets),
                ),
                "seeds": to_list_array(
                    seeds[np.repeat(is_first, n_seeds)], is_first * n_seeds
                ),
            }
        )


def _compute_seeds_at(
    padded_hashes: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    filler: int,
    masks: _Masks,
    likely: Broadcast | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted indices into ``positions`` and the seeds starting there, skipping seeds that overrun their text."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for mask, applicable_lengths in masks.items():
        seeds = window_hashes(padded_hashes, _mask_offsets(mask))[positions] ^ int(
            mask, 2
        )
        starts = (
            probe_bloom_filter(likely.value, seeds) if likely else np.arange(len(seeds))
        )
        starts = starts[padded_hashes[positions[starts] + len(mask) - 1] != filler]
        if applicable_lengths:
            starts = starts[np.isin(lengths[starts], applicable_lengths)]
        results.append((starts, seeds[starts]))
    starts, seeds = map(np.concatenate, zip(*results))
    order = np.argsort(starts, kind="stable")
    return starts[order], seeds[order]


def _distinct_seeds(sites: DataFrame) -> DataFrame:
    """Deduplicate contexts and explode them to one row per context and seed."""
    contexts = (
        sites.filter("size(seeds) > 0").select("context", "around", "seeds").distinct()
    )
    return contexts.select("context", "around", explode("seeds").alias("seed"))


def _compared_length_sql(around: str, rule: OverlapRule) -> str:
    """Build a SQL expression for the length of a context's benchmark item, capped at the window size."""
    return f"least({rule.window}, size(array_remove({around}, {_BEYOND_ITEM}L)))"


def _matching_spans(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Verify seed hits and return the ``first`` and ``last`` matching word offsets across their qualifying windows.

    Offsets are relative to the site. Bit ``i`` of ``equal`` is set if both sides match at context position ``i``.
    An item shorter than the window is fully contained in each of its contexts.
    """
    equal_bits_sql = " | ".join(
        f"IF(around[{i}] = item.around[{i}], {1 << i}L, 0L)"
        for i in range(2 * rule.window - 1)
    )
    thresholds_sql = ", ".join(
        str(length - rule.substitutions(length)) for length in range(1, rule.window + 1)
    )
    min_matches_sql = f"element_at(array({thresholds_sql}), {_compared_length_sql('item.around', rule)})"
    windows = [
        f"equal & {((1 << rule.window) - 1) << start}L" for start in range(rule.window)
    ]
    matched_bits_sql = " | ".join(
        f"IF(bit_count({window}) >= needed, {window}, 0L)" for window in windows
    )
    return (
        aligned.select(
            "context",
            "item",
            evaluate_once(equal=expr(equal_bits_sql), needed=expr(min_matches_sql)),
        )
        .select("context", "item", evaluate_once(matched=expr(matched_bits_sql)))
        .filter("matched <> 0")
        .selectExpr(
            "context",
            "item.context AS item_context",
            f"length(bin(matched & -matched)) - {rule.window} AS first",
            f"length(bin(matched)) - {rule.window} AS last",
        )
    )
