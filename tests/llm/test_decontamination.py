"""Tests for decontamination, using synthetic documents that contain benchmark passages."""

from itertools import combinations

import duckdb
import pytest

from ridecast.llm import decontamination
from ridecast.llm.decontamination import (
    OverlapRule,
    benchmark_overlaps,
    drop_contaminated,
)
from ridecast.llm.jobs_sql import BENCHMARK_CONTAMINATION
from tests.llm.support import documents, generate_text, table, words
from tests.support import collect_sorted_tuples


def benchmark(spark, *texts):
    return table(spark, "item_id bigint, text string", list(enumerate(texts)) * 2)


def replaced(item_words, positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(item_words)
    )


def test_detects_all_windows_with_three_substitutions_and_none_with_four(spark):
    item_words = words(0, 13)
    edits = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = [
        f"{generate_text(n + 1, n % 3)} {replaced(item_words, positions)}"
        for n, positions in enumerate(edits)
    ]
    overlaps = benchmark_overlaps(
        documents(spark, texts), benchmark(spark, " ".join(item_words))
    )
    assert collect_sorted_tuples(overlaps, "doc_id") == [
        (n,) for n, positions in enumerate(edits) if len(positions) == 3
    ]


def test_substitution_limit_scales_with_length_for_short_items(spark):
    max_edits = {**dict.fromkeys(range(1, 8), 0), 8: 1, 9: 2, 10: 2, 11: 2, 12: 2}
    edits = [
        (n, positions)
        for n in max_edits
        for k in range(max_edits[n] + 2)
        for positions in combinations(range(n), k)
    ]
    texts = [
        f"{generate_text(99, i % 3)} {replaced(words(n, n), positions)} {generate_text(98, i % 2)}"
        for i, (n, positions) in enumerate(edits)
    ]
    corpus = documents(spark, texts)
    items = benchmark(spark, *[generate_text(n, n) for n in range(13)])
    overlaps = collect_sorted_tuples(benchmark_overlaps(corpus, items))
    assert [row[:2] for row in overlaps] == [
        (i, n)
        for i, (n, positions) in enumerate(edits)
        if len(positions) <= max_edits[n]
    ]
    with duckdb.connect() as connection:
        connection.register("documents", corpus.filter("doc_id IS NOT NULL").toArrow())
        connection.register("benchmark", items.toArrow())
        assert sorted(connection.sql(BENCHMARK_CONTAMINATION).fetchall()) == overlaps


@pytest.mark.parametrize("filter_words_log2", [23, 1])
def test_finds_spans_in_edge_case_texts_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words_log2
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS_LOG2", filter_words_log2)
    item_words = words(0, 40)
    texts = [
        f"{generate_text(1, 50_000)} {replaced(item_words, range(4, 36, 5))}",
        "“" + ",\n".join(item_words[20:35]).upper() + "”",
        f"{generate_text(2, 3)} {generate_text(3, 8)} {generate_text(2, 3)} {generate_text(3, 8)}",
        *[
            " ".join(item_words[:9]),
            generate_text(3, 7),
            generate_text(4, 7),
            " ".join(reversed(item_words)),
            "",
            None,
        ],
    ]
    items = benchmark(
        spark, " ".join(item_words), generate_text(3, 8), generate_text(4, 7), "", None
    )
    assert collect_sorted_tuples(
        benchmark_overlaps(documents(spark, texts), items)
    ) == [
        (0, 0, 50_000, 0, 40),
        (1, 0, 0, 20, 15),
        (2, 1, 3, 0, 8),
        (2, 1, 14, 0, 8),
        (4, 1, 0, 0, 7),
        (5, 2, 0, 0, 7),
    ]


def test_passage_shared_by_many_documents_and_items_is_verified_once(
    spark, monkeypatch, as_if_large
):
    def spy_matching_spans(aligned, rule, original=decontamination._matching_spans):
        verified_counts.append(aligned.count())
        return original(aligned, rule)

    verified_counts = []
    monkeypatch.setattr(decontamination, "_matching_spans", spy_matching_spans)
    passage = generate_text(0, 30)
    corpus = documents(spark, [generate_text(1, 30), *[f"a b {passage}"] * 200])
    items = benchmark(spark, *[passage] * 20)
    assert collect_sorted_tuples(drop_contaminated(corpus, items), "doc_id") == [(0,)]
    expected = [
        (doc_id, item_id, 2, 0, 30) for doc_id in range(1, 201) for item_id in range(20)
    ]
    assert collect_sorted_tuples(benchmark_overlaps(corpus, items)) == expected
    assert (
        verified_counts == [sum(30 - len(mask) + 1 for mask in OverlapRule().masks)] * 2
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    corpus = documents(spark, [generate_text(0, 20), None])
    result = drop_contaminated(corpus, benchmark(spark))
    assert result.columns == corpus.columns and collect_sorted_tuples(
        result, "doc_id", "seed"
    ) == [(0, "extra"), (1, "extra")]
    assert (
        benchmark_overlaps(
            documents(spark, []), benchmark(spark, generate_text(0, 20))
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "changes", [{"masks": ("111111",)}, {"masks": ("0111",)}, {"max_substitutions": 13}]
)
def test_rejects_masks_that_could_miss_an_overlap(changes):
    with pytest.raises(ValueError):
        OverlapRule(**changes)
