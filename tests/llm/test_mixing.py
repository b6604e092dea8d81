"""Tests for token budget allocation against hand-computed values, and for sampling documents to fill the budgets."""

from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest

from ridecast.llm.mixing import (
    MixtureConfig,
    filter_to_mixture,
    allocate_token_budgets,
    mix_sources,
)
from tests.llm.support import DOCUMENTS_SCHEMA, documents, table
from tests.support import collect_sorted_tuples


def test_reallocates_budget_shortfall_to_siblings_before_ancestors(spark):
    token_counts = [
        ("en", "a", 40),
        ("en", "b", 900),
        ("de", "a", 900),
        ("fr", "a", 900),
        ("en", "c", 70),
        ("de", "c", 30),
    ]
    config = MixtureConfig(
        total_tokens=1001,
        domains={"a": "web", "b": "web", "c": "books"},
        language_weights={"en": 3, "fr": 0},
        max_epochs=2,
    )
    budgets = allocate_token_budgets(
        spark.createDataFrame(
            token_counts, "lang string, source string, available bigint"
        ),
        config,
    )
    # Books can supply only 200 tokens of their 50% share, so web gets 801. English gets three quarters of that, and
    # source a's shortfall is reallocated to source b.
    assert collect_sorted_tuples(budgets, "domain", "lang", "source", "budget") == [
        ("books", "de", "c", 60),
        ("books", "en", "c", 140),
        ("web", "de", "a", 201),
        ("web", "en", "a", 80),
        ("web", "en", "b", 520),
        ("web", "fr", "a", 0),
    ]


def test_each_source_fills_budget_exactly_from_a_stable_prefix_of_its_epochs(spark):
    rows = [(n, " word\n" * (1 + n % 7), "en", "large") for n in range(700)]
    rows += [(700 + n, "two words", None, None) for n in range(200)]
    rows += [(900, None, "en", "large"), (901, " ", "x", "x")]
    corpus = table(spark, DOCUMENTS_SCHEMA, rows + rows[:9])
    config = MixtureConfig(total_tokens=2002, max_epochs=3)
    sampled_rows = (
        mix_sources(corpus, config).orderBy("source", "token_offset").collect()
    )
    for source in ("large", "unknown"):
        source_rows = [row for row in sampled_rows if row.source == source]
        assert [row.token_offset for row in source_rows] == [
            0,
            *accumulate(row.n_tokens for row in source_rows[:-1]),
        ]
        assert sum(row.n_taken for row in source_rows) == 1001
    assert Counter(row.epoch for row in source_rows) == {0: 200, 1: 200, 2: 101}
    ids_by_epoch = [
        [row.doc_id for row in source_rows if row.epoch == epoch] for epoch in (0, 1)
    ]
    assert ids_by_epoch[0] != ids_by_epoch[1] and sorted(ids_by_epoch[0]) == sorted(
        ids_by_epoch[1]
    ) == list(range(700, 900))

    with_token_counts = corpus.repartition(3).selectExpr(
        "*", r"regexp_count(text, r'\S+') AS counted"
    )
    larger_mixture = mix_sources(
        with_token_counts, replace(config, total_tokens=99_999), "counted"
    )
    positions = collect_sorted_tuples(larger_mixture, "doc_id", "epoch", "token_offset")
    assert len(positions) == 3 * 900 and {
        (row.doc_id, row.epoch, row.token_offset) for row in sampled_rows
    } < set(positions)


def test_empty_input_returns_empty_result(spark):
    empty_df = documents(spark, [])
    result = filter_to_mixture(empty_df, MixtureConfig())
    assert result.columns == empty_df.columns and result.count() == 0


@pytest.mark.parametrize(
    "changes",
    [{"max_epochs": 0}, {"source_weights": {"a": -1}}, {"corpus_share": float("nan")}],
)
def test_rejects_invalid_mixture_config(changes):
    with pytest.raises(ValueError):
        MixtureConfig(**changes)
