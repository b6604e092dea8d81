"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from ridecast.llm import jaccard
from ridecast.llm.components import ConnectedComponents
from ridecast.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from ridecast.llm.shingles import _build_shingle_sets
from tests.llm.support import documents, generate_text, words
from tests.support import collect_sorted_tuples


def shingles(text, width=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def links(texts, width=5, percent=80):
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def find_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def generate_near_duplicates(seed, n_copies, n_words=120, most_edits=3):
    """Generate copies of a text, each with a few words replaced by "the" or "of" and a footer common to all seeds."""
    rng, texts = random.Random(seed), []
    for _ in range(n_copies):
        edited = words(seed, n_words)
        for _ in range(rng.randint(0, most_edits)):
            edited[rng.randrange(n_words)] = rng.choice(["the", "of"])
        texts.append(" ".join(edited + words(-1, 12)))
    return texts


def generate_edited_copies(seed, n_copies, n_edits):
    """Generate copies of a 150-word text, each with ``n_edits`` copy-specific edits, at most one per shingle."""
    rng, texts = random.Random(seed), []
    for copy_index in range(n_copies):
        edited = words(seed, 150)
        for position in rng.sample(range(5, 145, 5), n_edits):
            edited[position] = f"edit-{n_edits}-{copy_index}"
        texts.append(" ".join(edited))
    return texts


EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " \n",
        None,
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a b c d e " * 9,
        "a b c d e " * 3,
    ],
    # A text with 100 shingles, a prefix with exactly 80 of them and a suffix with 79.
    *[generate_text(1, 104), generate_text(1, 84), " ".join(words(1, 104)[-83:])],
    # A chain in which only texts at adjacent offsets are similar.
    *[" ".join(words(2, 200)[start : start + 104]) for start in (40, 0, 30, 10, 20)],
    *[generate_text(3, 60_000), generate_text(3, 59_000)],
]


def test_near_duplicate_groups_match_brute_force(spark):
    texts = (
        EDGE_CASE_TEXTS
        + generate_near_duplicates(4, 25)
        + generate_near_duplicates(5, 25, most_edits=6)
    )
    expected = zip(
        range(len(texts)),
        map(len, map(shingles, texts)),
        find_connected_components(len(texts), links(texts)),
    )
    assert collect_sorted_tuples(
        near_duplicate_groups(documents(spark, texts)),
        "doc_id",
        "n_shingles",
        "component_id",
    ) == [*expected]


def test_similar_pairs_match_brute_force_with_skewed_shingles_and_buckets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 8)
    texts = list(
        dict.fromkeys(
            generate_near_duplicates(6, 30, 30, 5)
            + generate_near_duplicates(7, 20, 20, 4)
        )
    )
    pairs, members = find_similar_pairs(
        documents(spark, texts),
        SimilarityConfig(shingle_words=3, percent=60, n_orders=4),
    )
    assert (
        collect_sorted_tuples(pairs, "left_id", "right_id") == links(texts, 3, 60) != []
    )
    assert members.filter("doc_id = representative_id").count() == len(texts)


def test_connects_large_cluster_without_comparing_all_pairs(spark, monkeypatch):
    def spy_verified(pairs, *args, original=jaccard._verified):
        comparison_counts.append(pairs.distinct().count())
        return original(pairs, *args)

    comparison_counts = []
    monkeypatch.setattr(jaccard, "_verified", spy_verified)
    texts = generate_near_duplicates(8, 300)
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, texts)), "doc_id", "component_id"
    )
    assert actual == list(enumerate(find_connected_components(300, links(texts))))
    assert sum(comparison_counts) < 3 * len(texts)


def test_components_are_looked_up_per_document_and_not_per_token(spark, monkeypatch):
    def spy_label(self, df, *args, original=ConnectedComponents.label):
        labelled_counts.append(df.count())
        return original(self, df, *args)

    labelled_counts = []
    monkeypatch.setattr(ConnectedComponents, "label", spy_label)
    texts = generate_edited_copies(9, 100, 1)
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, texts)), "doc_id", "component_id"
    )
    assert actual == [(doc_id, 0) for doc_id in range(100)]
    assert max(labelled_counts) == len(texts)


def test_copies_below_threshold_are_not_joined_to_entire_cluster(spark, monkeypatch):
    def spy_tiled_join(*args, original=jaccard._tiled_join):
        joined_counts.append(original(*args).count())
        return original(*args)

    joined_counts = []
    monkeypatch.setattr(jaccard, "_tiled_join", spy_tiled_join)
    texts = generate_edited_copies(10, 100, 1) + generate_edited_copies(10, 100, 4)
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, texts)), "doc_id", "component_id"
    )
    assert actual == list(enumerate(find_connected_components(200, links(texts))))
    assert sum(joined_counts) < len(texts)


def test_shuffles_full_shingle_sets_only_for_candidate_documents(spark, monkeypatch):
    def spy_shared_tokens(df, *args, original=jaccard.shared_tokens):
        shuffled_ids.extend(doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id"))
        return original(df, *args)

    shuffled_ids = []
    monkeypatch.setattr(jaccard, "shared_tokens", spy_shared_tokens)
    with_footer = [
        f"{generate_text(100 + n, 200)} {generate_text(99, 15)}" for n in range(40)
    ]
    texts = [
        *generate_edited_copies(11, 3, 1),
        *with_footer,
        *with_footer[:5],
        None,
        "",
    ]
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, texts)), "doc_id", "component_id"
    )
    assert actual == list(
        enumerate(find_connected_components(len(texts), links(texts)))
    )
    assert shuffled_ids == [0, 1, 2]


@pytest.mark.parametrize("percent", [5, 50, 80])
def test_finds_pairs_at_threshold_when_unshared_shingles_sort_first(
    spark, as_if_large, percent
):
    texts = []
    for size in (2, 3, 5, 7, 10, 20, 33, 100):
        tokens = words(size, size)
        sorted_tokens = [
            word
            for _, word in sorted(
                zip(_build_shingle_sets(pa.array(tokens), 1)[0], tokens)
            )
        ]
        texts += [
            " ".join(sorted_tokens),
            " ".join(sorted_tokens[size * (100 - percent) // 100 :]),
        ]
    texts = list(dict.fromkeys(texts))
    pairs, _ = find_similar_pairs(
        documents(spark, [*texts, *texts, None]),
        SimilarityConfig(shingle_words=1, percent=percent),
    )
    assert (
        collect_sorted_tuples(pairs, "left_id", "right_id")
        == links(texts, 1, percent)
        != []
    )


def test_connected_components_of_random_path_added_in_two_batches(spark):
    nodes = random.Random(0).sample(range(24), 24)
    edges = [edge for edge in zip(nodes, nodes[1:]) if nodes[9] not in edge]
    components = ConnectedComponents()
    for edge_batch in (edges[::2], edges[1::2]):
        components.connect(spark.createDataFrame(edge_batch, "a bigint, b bigint"))
    assert collect_sorted_tuples(
        components.label(spark.range(24), "id", "component")
    ) == list(enumerate(find_connected_components(24, edges)))


def test_empty_input_returns_empty_result(spark):
    empty_df = documents(spark, [])
    result = drop_near_duplicates(empty_df)
    assert result.columns == empty_df.columns and result.count() == 0


def test_rejects_threshold_above_100_percent():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=101)
