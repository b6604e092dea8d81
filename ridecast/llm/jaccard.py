"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Given a global ordering of shingles, if two sets meet the threshold ``t``, at least a fraction ``t`` of each set lies
at or after their first common shingle, so that shingle is in both sets' *prefixes*. This holds for any ordering, so
candidates must share a prefix token under several: ascending frequency, which supplies the join key, and seeded
random orderings, which are checked before exact verification. Every ordering puts shingles unique to one document
first, so they are never shuffled for the join (Rong et al., "Efficient and Scalable Processing of String Similarity
Join", 2013; the positional filter is from Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008).

Computing shingle frequencies requires shuffling full sets, so a prefilter on hash-ordered prefixes first removes
most documents that have no near duplicate.

See ``shingles`` for the definition of a document's set. Documents with identical sets are represented by their
smallest id, and documents without words never match.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ridecast.functions.columns import all_of, evaluate_once, struct_of
from ridecast.llm.components import ConnectedComponents
from ridecast.llm.frames import (
    MaterializedTable,
    attach,
    join_lookup_by_id,
    materialize_with_stats,
    prune_if_broadcastable,
    tidy,
)
from ridecast.llm.ids import find_duplicates, select_texts_by_id, exclude_documents
from ridecast.llm.shingles import (
    compute_shingle_set_digests,
    count_shared_prefix_shingles,
    shared_tokens,
)
from ridecast.sources.scratch import materialize

# A token's postings are compared in tiles with about this many rows per side.
_TILE_SIDE = 512
# Compare against pivots first while the remaining comparisons per prefix entry exceed this threshold.
_COMPARISONS_PER_ENTRY = 16
# Extend prefilter prefixes by this percentage of the set size, so a boilerplate phrase alone isn't enough to pass.
_PREFIX_MARGIN = 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Two documents match if their Jaccard similarity is at least ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 80
    n_orders: int = 3

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1 and 0 < self.percent <= 100 and self.n_orders >= 1
        ):
            raise ValueError(
                f"{self} needs positive values, and a percentage of at most 100"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with ``overlap`` common shingles meet the similarity threshold."""
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to representatives.

    Pairs are between representatives: ``left_id`` < ``right_id``, ``n_common`` and ``jaccard``. The mapping
    has ``doc_id``, ``n_shingles`` and ``representative_id``. The pair count is quadratic in the size of a
    near-duplicate cluster, so use ``near_duplicate_groups`` if only the groups are needed.
    """
    members, profiles = _index(documents, similarity)
    prefixes = _prune_prefixes(profiles, similarity)
    entries = _explode_prefixes(
        prefixes.withColumn("component", col("doc_id")), similarity
    )
    postings = attach(entries, _find_unresolved_buckets(entries, 0), ["token"], "inner")
    return (
        _verified(
            _generate_remaining_pairs(postings, similarity), profiles, similarity
        ),
        members,
    )


@tidy
def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component of the similarity graph. The result is
    exact, although already connected pairs are skipped. While many comparisons remain, each document is first compared
    with two pivots, which connects a near-duplicate cluster at linear cost. All remaining cross-component candidates
    are then verified.
    """
    members, profiles = _index(documents, similarity)
    prefixes = _prune_prefixes(profiles, similarity)
    components = ConnectedComponents()
    previous_comparisons = float("inf")
    for iteration in count():
        entries = _explode_prefixes(
            components.label(prefixes, "doc_id", "component"), similarity
        )
        buckets = _find_unresolved_buckets(entries, iteration)
        if not buckets.count:
            break
        postings = attach(entries, buckets, ["token"], "inner")
        comparisons = buckets.totals["comparisons"]
        is_within_budget = (
            comparisons <= _COMPARISONS_PER_ENTRY * profiles.totals["n_entries"]
        )
        if is_within_budget or (
            iteration > 1 and comparisons > 0.75 * previous_comparisons
        ):
            edges = _verified(
                _generate_remaining_pairs(postings, similarity), profiles, similarity
            )
            components.connect(edges.select("left_id", "right_id"))
            break
        edges = _verified(
            _generate_pivot_pairs(postings, similarity), profiles, similarity
        )
        components.connect(edges.select("left_id", "right_id"))
        previous_comparisons = comparisons
    labelled = components.label(members, "representative_id", "component_id")
    return labelled.select("doc_id", "n_shingles", "component_id", "representative_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return exclude_documents(
        documents,
        near_duplicate_groups(documents, similarity).filter("doc_id <> component_id"),
    )


def _index(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, MaterializedTable]:
    """Map documents to representatives and build token profiles for the representatives that may have a match."""
    texts = select_texts_by_id(documents)
    digests = materialize_with_stats(
        compute_shingle_set_digests(texts, similarity.shingle_words),
        n_postings=F.sum("n_shingles"),
    )
    duplicates = find_duplicates(
        digests.rows.filter("n_shingles > 0"), "doc_id", ["digest"]
    )
    members = join_lookup_by_id(digests.rows, duplicates, ["doc_id"]).select(
        "doc_id",
        "n_shingles",
        coalesce("first_id", "doc_id").alias("representative_id"),
    )
    n_postings = digests.totals["n_postings"] or 0
    sizes = digests.rows.select("doc_id", col("n_shingles").alias("size"))
    pruned_texts = prune_if_broadcastable(texts, duplicates, "doc_id")
    candidate_ids = _find_candidate_ids(
        pruned_texts, sizes, similarity, digests.count, n_postings
    )
    representative_ids = materialize_with_stats(
        join_lookup_by_id(candidate_ids, duplicates, ["doc_id"], "left_anti")
    )
    representatives = join_lookup_by_id(
        texts, representative_ids, ["doc_id"], "left_semi"
    )
    tokens = shared_tokens(
        representatives,
        similarity.shingle_words,
        representative_ids.count,
        n_postings,
        pruned_texts,
    )
    return members, materialize_with_stats(
        _build_token_profiles(tokens.join(sizes, "doc_id"), similarity),
        n_entries=F.sum(F.size("prefix")),
    )


def _find_candidate_ids(
    texts: DataFrame,
    sizes: DataFrame,
    similarity: SimilarityConfig,
    n_texts: int,
    n_postings: int,
) -> DataFrame:
    """Return the ids of documents that may have a match, with possible false positives but no false negatives.

    Two matching sets share at least ``percent`` of the larger. Dropping the last ``percent - margin`` of each in the
    same ordering shrinks the overlap by at most that fraction of the larger, so ``margin`` of it stays in both prefixes.
    """
    margin = min(_PREFIX_MARGIN, similarity.percent)
    prefix_percent = 100 - similarity.percent + margin
    shared_counts = count_shared_prefix_shingles(
        texts, similarity.shingle_words, n_texts, n_postings, prefix_percent
    )
    return (
        shared_counts.join(sizes, "doc_id")
        .filter(col("n_shared") * 100 >= col("size") * margin)
        .select("doc_id")
    )


def _build_token_profiles(tokens: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build each document's weighted ``tokens``, rarest-first ``prefix`` and ``other_prefixes``.

    ``reach`` is the number of a document's shingles at or after a token. Documents with too few shared
    shingles to meet the threshold have an empty prefix and are dropped.
    """
    orders = [
        col("frequency"),
        *[xxhash64("token", lit(seed)) for seed in range(1, similarity.n_orders)],
    ]
    cumulative_window = Window.partitionBy("doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_sizes = [
        F.sum("weight").over(cumulative_window.orderBy(order.desc(), desc("token")))
        for order in orders
    ]

    def meets_min_overlap(max_overlap: Column) -> Column:
        return max_overlap * 100 >= col("size") * similarity.percent

    def collect_prefix(order: int, entry: Column) -> Column:
        return collect_list(when(meets_min_overlap(col("reach")[order]), entry))

    other_prefixes = array(
        *[
            collect_prefix(order, col("token"))
            for order in range(1, similarity.n_orders)
        ]
    )
    return (
        tokens.withColumn(
            "n_shared", F.sum("weight").over(Window.partitionBy("doc_id"))
        )
        .filter(meets_min_overlap(col("n_shared")))
        .withColumn("reach", array(*suffix_sizes))
        .groupBy("doc_id", "size")
        .agg(
            sort_array(collect_list(struct("token", "weight"))).alias("tokens"),
            collect_prefix(
                0, struct_of(token=col("token"), reach=col("reach")[0])
            ).alias("prefix"),
            other_prefixes.cast("array<array<bigint>>").alias("other_prefixes"),
        )
    )


def _prune_prefixes(
    profiles: MaterializedTable, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's ``size`` and the ``prefix`` tokens that could be the first common token of a match.

    That token must be ``early`` in the smaller set, so an entry is dropped if its ``reach`` is too low even for the
    smallest set in which the token is early. Otherwise, each copy too heavily edited to match would be compared with
    its entire cluster.
    """
    entries = _explode_prefixes(
        profiles.rows.select("doc_id", "size", "prefix"), similarity
    )
    min_sizes = materialize_with_stats(
        entries.filter("early").groupBy("token").agg(F.min("size").alias("smallest"))
    )
    return materialize(
        attach(entries, min_sizes, ["token"], "inner")
        .filter(similarity.is_reached(col("reach"), col("size"), col("smallest")))
        .groupBy("doc_id", "size")
        .agg(collect_list(struct("token", "reach")).alias("prefix"))
    )


def _explode_prefixes(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode the rarest-first ``prefix`` to one row per document and token, keeping the other columns.

    An entry is ``early`` if its ``reach`` is enough to match a set of the same size. The first common token of
    a matching pair is always early in the smaller set.
    """
    entries = prefixes.select("*", inline("prefix")).drop("prefix")
    return entries.withColumn(
        "early", similarity.is_reached(col("reach"), col("size"), col("size"))
    )


def _find_unresolved_buckets(entries: DataFrame, iteration: int) -> MaterializedTable:
    """Return the token buckets that may contain a cross-component match, with their pivots and entry counts.

    ``main`` is the component with the most entries in a bucket, and ``n_strays`` counts the entries outside it.
    In the first iteration, the ``pivot`` is the document with the fewest shingles rarer than the token, which in a
    cluster of edited copies is the original. Later iterations choose it at random.
    """
    random_key = xxhash64("doc_id", "token", lit(iteration))
    rank = random_key if iteration else col("size") - col("reach")
    pivot = struct(
        rank.alias("rank"),
        random_key.alias("draw"),
        "doc_id",
        "size",
        "reach",
        "component",
    )
    buckets = (
        entries.groupBy("token", "component")
        .agg(
            F.count("*").alias("n"),
            count_if("early").alias("n_early"),
            F.min(pivot).alias("pivot"),
        )
        .groupBy("token")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_early").alias("n_early"),
            F.max(struct("n", "component", "n_early")).alias("main"),
            F.min("pivot").alias("pivot"),
        )
        .selectExpr(
            "token",
            "pivot",
            "main.component AS main",
            "n_early",
            "n - n_early AS n_late",
            "n - main.n AS n_strays",
            "n_early - main.n_early AS n_early_strays",
        )
        .filter("n_strays > 0 AND n_early > 0")
    )
    return materialize_with_stats(
        buckets,
        comparisons=expr("sum(1D * n_strays * n_early + 1D * n_early_strays * n_late)"),
    )


def _generate_pivot_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each document with up to two pivots from other components, chosen by bucket size and by similarity bound."""
    max_overlap = least("reach", "pivot.reach")
    size = col("size")
    pivot_size = col("pivot.size")
    scores = (col("n_early") + col("n_late"), max_overlap / (size + pivot_size))
    pivot_ids = [
        max_by("pivot.doc_id", struct(score, "pivot.draw")) for score in scores
    ]
    return (
        postings.filter(
            similarity.is_reached(max_overlap, size, pivot_size)
            & expr("component <> pivot.component")
        )
        .groupBy("doc_id")
        .agg(explode(array_distinct(array(*pivot_ids))))
    )


def _generate_remaining_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate cross-component candidate pairs that share a token and pass the positional filter.

    Each pair needs an entry outside the main component and an early entry, which avoids self-joining
    the main component or the late entries.
    """
    is_outside_main = col("component") != col("main")
    is_early = col("early")
    postings = materialize_with_stats(
        postings.drop("pivot").withColumn("is_stray", is_outside_main)
    ).rows
    pairs = _tiled_join(
        postings.filter("is_stray"), "n_strays", postings.filter(is_early), "n_early"
    ).unionByName(
        _tiled_join(
            postings.filter("is_stray AND early"),
            "n_early_strays",
            postings.filter(~is_early),
            "n_late",
        )
    )
    return (
        pairs.filter("a.component <> b.component")
        .filter("a.doc_id < b.doc_id OR NOT (a.early AND b.early AND b.is_stray)")
        .filter(
            similarity.is_reached(
                least("a.reach", "b.reach"), col("a.size"), col("b.size")
            )
        )
        .select("a.doc_id", "b.doc_id")
    )


def _tiled_join(
    left: DataFrame, n_left: str, right: DataFrame, n_right: str
) -> DataFrame:
    """Join entries on token as structs ``a`` and ``b``, splitting each token's cross product into bounded tiles."""

    def assign_tiles(
        entries: DataFrame,
        side: str,
        count_col: str,
        other_side: str,
        other_count_col: str,
    ) -> DataFrame:
        return entries.filter(col(other_count_col) > 0).select(
            "token",
            pmod(xxhash64("doc_id"), ceil(col(count_col) / _TILE_SIDE)).alias(
                f"tile_{side}"
            ),
            explode(
                sequence(lit(0), ceil(col(other_count_col) / _TILE_SIDE) - 1)
            ).alias(f"tile_{other_side}"),
            struct("doc_id", "size", "reach", "component", "early", "is_stray").alias(
                side
            ),
        )

    sides = assign_tiles(left, "a", n_left, "b", n_right), assign_tiles(
        right, "b", n_right, "a", n_left
    ).hint("merge")
    return sides[0].join(sides[1], ["token", "tile_a", "tile_b"]).select("a", "b")


def _verified(
    candidates: DataFrame, profiles: MaterializedTable, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that share a prefix token under every ordering and meet the Jaccard threshold."""
    ordered_pairs = candidates.toDF("a", "b").selectExpr(
        "least(a, b) AS left_id", "greatest(a, b) AS right_id"
    )
    distinct_pairs = materialize_with_stats(ordered_pairs.distinct())
    pairs = distinct_pairs.rows
    for side in ("left", "right"):
        key = f"{side}_id"
        profile = struct("size", "tokens", "other_prefixes").alias(side)
        side_profiles = profiles.select(col("doc_id").alias(key), profile).among(
            distinct_pairs, key
        )
        pairs = attach(pairs, side_profiles, [key], "inner", distinct_pairs.rows)
    prefixes_overlap = all_of(
        arrays_overlap(
            col("left.other_prefixes")[order], col("right.other_prefixes")[order]
        )
        for order in range(similarity.n_orders - 1)
    )
    n_common = col("n_common")
    sizes = (col("left.size"), col("right.size"))
    return (
        pairs.filter(prefixes_overlap)
        .select(
            "*",
            evaluate_once(
                n_common=_intersection_weight(col("left.tokens"), col("right.tokens"))
            ),
        )
        .filter(similarity.is_reached(n_common, *sizes))
        .select(
            "left_id",
            "right_id",
            "n_common",
            (n_common / (sizes[0] + sizes[1] - n_common)).alias("jaccard"),
        )
    )


def _intersection_weight(tokens: Column, other_tokens: Column) -> Column:
    """Sum the weights of tokens common to both arrays, which are adjacent after concatenating and sorting."""

    def accumulate(acc: Column, entry: Column) -> Column:
        common_weight = when(acc.last == entry.token, entry.weight).otherwise(0)
        return struct_of(last=entry.token, total=acc.total + common_weight)

    initial = struct_of(last=lit(None).cast("bigint"), total=lit(0).cast("bigint"))
    return aggregate(
        sort_array(concat(tokens, other_tokens)),
        initial,
        accumulate,
        lambda acc: acc.total,
    )
