"""Tests for Kneser-Ney models against the textbook definition, and for the toxicity classifier on held-out texts.

The toxic terms are synthetic.
"""

import random
from collections import Counter
from contextvars import copy_context
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ridecast.llm import term_weights, toxicity
from ridecast.llm.kneser_ney import KneserNey
from ridecast.llm.text import hash_strings
from ridecast.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    Vocabulary,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import DOCUMENTS_SCHEMA, documents, generate_text, table, words
from tests.support import recorded_plans, collect_sorted_tuples

N_SYMBOLS, DISCOUNT = 5, 0.75
LABELS_SCHEMA = "doc_id bigint, toxic int"


def reference_ngram_probability(ngram, class_counts, pooled_counts):
    """Compute the conditional probability of an n-gram's last symbol from per-class and pooled trigram counts."""
    if len(ngram) == 3:
        counts = class_counts
    else:
        counts = Counter(
            suffix[1:]
            for suffix in {trigram[-len(ngram) - 1 :] for trigram in class_counts}
        )
    if len(ngram) > 1:
        lower_order_prob = reference_ngram_probability(
            ngram[1:], class_counts, pooled_counts
        )
    else:
        continuation_counts = Counter(
            bigram[1] for bigram in {trigram[1:] for trigram in pooled_counts}
        )
        lower_order_prob = (continuation_counts[ngram[0]] + 1) / (
            continuation_counts.total() + N_SYMBOLS
        )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    return (
        (
            max(counts[ngram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    rng = random.Random(0)
    counts_by_class = [
        Counter(tuple(rng.choices(range(4), [9, 3, 1, 1], k=3)) for _ in range(n))
        for n in (60, 12)
    ]
    pooled_counts = counts_by_class[0] + counts_by_class[1]
    trigrams = list(product(range(N_SYMBOLS), repeat=3))
    counts = np.array(
        [
            [class_counts[trigram] for class_counts in counts_by_class]
            for trigram in pooled_counts
        ]
    )
    model = KneserNey(
        np.array([trigrams.index(trigram) for trigram in pooled_counts]),
        counts,
        N_SYMBOLS,
        3,
        DISCOUNT,
    )
    actual = model.probabilities(np.arange(len(trigrams)))
    assert actual == pytest.approx(
        np.array(
            [
                [
                    reference_ngram_probability(ngram, class_counts, pooled_counts)
                    for class_counts in counts_by_class
                ]
                for ngram in trigrams
            ]
        )
    )
    assert actual.reshape(-1, N_SYMBOLS, 2).sum(axis=1) == pytest.approx(1)


def generate_comment(seed, *phrases, n_words=60):
    rng = random.Random(seed)
    tokens = rng.choices(words(0, 300), k=n_words)
    for phrase in phrases:
        tokens.insert(rng.randrange(len(tokens)), phrase)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model on synthetic comments.

    Each toxic comment contains a fixed toxic word, a variant of a toxic stem, or a bigram of individually benign words.
    """
    toxic_texts = [
        generate_comment(n, *[("Gloop!", f"snarf{n}", "buzz off")[n % 3]] * 2)
        for n in range(120)
    ]
    # Add many near-duplicates of one toxic text. Its benign words must not be learned as toxic.
    toxic_texts += [f"gloop {' '.join(words(1, 80))} gloop {n}" for n in range(60)]
    clean_texts = [
        generate_comment(1000 + n, *["a buzz here", "far off there"] * (n % 2))
        for n in range(300)
    ] + [None, ""]
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ] + [(0, 0), (1, None), (None, 1), (999, 1)]
    return fit_toxicity(
        documents(spark, toxic_texts + clean_texts), table(spark, LABELS_SCHEMA, labels)
    )


def test_classifies_held_out_texts(spark, model):
    toxic_texts = [
        generate_comment(2000, "GLOOP,", "gloop"),
        generate_comment(2001, "snarfish", "snarfy"),
        generate_comment(2002, "buzz off", "Buzz off."),
    ]
    toxic_texts += [
        "gloop",
        generate_comment(2003, n_words=40_000) + " gloop w1 w2" * 1500,
    ]
    clean_texts = [
        generate_comment(2004),
        generate_comment(2005, "a buzz here", "far off there"),
        " ".join(words(1, 80)),
        "new",
        "?",
        "",
        None,
    ]
    corpus_df = documents(spark, toxic_texts + clean_texts)
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(corpus_df, model), "doc_id", "score"
        )
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert scores[-3:] == [0, 0, 0] and max(scores) <= 1
    filtered_df = drop_toxic(corpus_df, model)
    assert (
        filtered_df.columns == corpus_df.columns
        and [text for _, text in collect_sorted_tuples(filtered_df, "doc_id", "text")]
        == clean_texts
    )


def test_filtering_scores_each_text_once_without_shuffle(spark, model, as_if_large):
    corpus_df = table(spark, DOCUMENTS_SCHEMA, [(0, "gloop"), (1, "new")])
    for result_df in (
        drop_toxic(corpus_df, model),
        score_toxicity(corpus_df, model).filter("score < 0.5").select("doc_id"),
    ):
        with recorded_plans() as plans:
            assert [row.doc_id for row in result_df.collect()] == [1]
        assert plans[0].count("weigh(") == 1 and "Exchange" not in plans[0]


def test_drop_toxic_preserves_schema_and_row_values(spark, model):
    """The first two texts intentionally contain invalid UTF-8."""
    corpus_df = spark.sql(
        """SELECT doc_id, string(bytes) AS text, map('k', array(1.5, NULL)) AS `a.b``c`,
                  TIMESTAMP '2024-03-10 03:30:00' AS row, TIMESTAMP_NTZ '2024-03-10 02:30:00' AS is_valid
           FROM VALUES (0, X'6e6577ff'), (1, binary('gloop ') || X'ff'), (2, NULL), (3, X'6e') AS t(doc_id, bytes)"""
    )
    filtered_df = drop_toxic(corpus_df, model)
    expected_df = corpus_df.filter("doc_id <> 1")
    assert filtered_df.dtypes == corpus_df.dtypes
    assert collect_sorted_tuples(
        filtered_df.selectExpr("hex(string(struct(*)))")
    ) == collect_sorted_tuples(expected_df.selectExpr("hex(string(struct(*)))"))


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_scores_are_zero_without_toxic_training_examples(spark, texts):
    corpus_df = documents(spark, texts)
    scored_df = score_toxicity(
        corpus_df, fit_toxicity(corpus_df, table(spark, LABELS_SCHEMA, [(0, 0)]))
    )
    assert collect_sorted_tuples(scored_df, "score") == [(0.0,)] * len(texts)


def test_rejects_ngram_order_too_high_to_encode():
    with pytest.raises(ValueError, match="63 bits"):
        ToxicitySettings(order=5)


def generate_shuffled_text(seed, vocabulary):
    return " ".join(random.Random(seed).sample(vocabulary, len(vocabulary)))


def make_labelled_documents(spark, toxic_texts, clean_texts):
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    return documents(spark, toxic_texts + clean_texts), table(
        spark, LABELS_SCHEMA, labels
    )


def test_vocabulary_retains_rare_toxic_term_among_a_million_more_frequent_terms(spark):
    common_words = [f"{n:05x}" for n in range(510_000)]
    rows = (
        [(1, generate_shuffled_text(n, common_words)) for n in range(4)]
        + [(1, "gloop")] * 3
        + [(0, "fine")] * 2000
    )
    vocabulary = toxicity._select_vocabulary(
        table(spark, "toxic int, text string", rows), ToxicitySettings()
    )
    assert np.isin(
        hash_strings(pa.array([*common_words, "gloop"])), vocabulary.hashes
    ).all()


def test_vocabulary_selection_shuffles_words_only_for_significant_expressions(
    spark, monkeypatch
):
    def expression_counts_spy(*args, original=toxicity._expression_counts):
        counts_df = original(*args)
        calls.append((counts_df.columns, counts_df.count()))
        return counts_df

    calls = []
    monkeypatch.setattr(toxicity, "_expression_counts", expression_counts_spy)
    # Each passage occurs in three toxic texts: enough to be a candidate, but too few to be significant.
    rows = (
        [(1, f"{generate_text(n // 3, 50)} gloop") for n in range(30)]
        + [(0, generate_text(n, 50)) for n in range(60)]
        + [(0, "")]
    )
    vocabulary = toxicity._select_vocabulary(
        table(spark, "toxic int, text string", rows), ToxicitySettings()
    )
    (toxic_hash,) = hash_strings(pa.array(["gloop"]))
    assert set(vocabulary.hashes) == {toxic_hash, ~toxic_hash}
    (first_columns, first_row_count), *later_calls = calls
    assert first_columns == ["key", "n"] and all(
        n < first_row_count / 100 for _, n in later_calls
    )


def test_min_ratio_below_one_includes_words_associated_with_clean_texts(spark):
    rows = [(1, "fine")] * 3 + [(1, "")] * 100 + [(0, "fine")] * 20
    examples_df = table(spark, "toxic int, text string", rows)
    vocabulary = toxicity._select_vocabulary(examples_df, ToxicitySettings(min_ratio=0))
    assert hash_strings(pa.array(["fine"]))[0] in vocabulary.hashes


def test_model_with_over_500k_trigrams_retains_all_toxic_terms(spark):
    toxic_terms = [f"x{n:04x}" for n in range(21_000)]
    fitted_model = fit_toxicity(
        *make_labelled_documents(
            spark,
            [generate_shuffled_text(n, toxic_terms) for n in range(25)],
            [generate_comment(n) for n in range(100)],
        )
    )
    texts = [
        " ".join(toxic_terms[start : start + 50])
        for start in range(0, len(toxic_terms), 50)
    ]
    assert fitted_model.vocabulary.n_symbols > 2 * len(toxic_terms)
    trigrams = fitted_model.language_models._levels[-1][0]
    assert len(trigrams.keys) > 500_000 and trigrams.rows.sum(axis=0).tolist() == [
        100 * 60,
        25 * len(toxic_terms),
    ]
    filtered_df = drop_toxic(
        documents(spark, [generate_comment(2000), None, *texts]), fitted_model
    )
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (0, "extra"),
        (1, "extra"),
    ]


def test_join_based_scoring_matches_in_memory_scoring(spark, monkeypatch):
    toxic_texts = [
        generate_comment(n, *[("gloop", "buzz off")[n % 2]] * 2) for n in range(60)
    ]
    training_data = make_labelled_documents(
        spark,
        toxic_texts,
        [
            generate_comment(1000 + n, "a buzz here", "far off there")
            for n in range(150)
        ],
    )
    corpus_df = documents(
        spark,
        [
            generate_comment(2000, "gloop", "buzz off"),
            generate_comment(2001),
            "off gloop gloop buzz",
            "",
            None,
        ],
    )
    in_memory_model = fit_toxicity(*training_data)
    monkeypatch.setattr(toxicity, "_BROADCAST_NGRAMS", 0)
    joined_model = fit_toxicity(*training_data)
    assert joined_model.is_joined and not in_memory_model.is_joined
    expected, actual = (
        np.array(
            collect_sorted_tuples(
                score_toxicity(corpus_df, fitted_model),
                "doc_id",
                "n_words",
                "evidence",
                "score",
            )
        )
        for fitted_model in (in_memory_model, joined_model)
    )
    assert actual == pytest.approx(expected)
    assert collect_sorted_tuples(drop_toxic(corpus_df, joined_model), "doc_id") == [
        (row[0],) for row in expected if row[-1] < 0.5
    ]


@pytest.mark.parametrize(("order", "n_common"), [(1, 0), (3, 40), (4, 400)])
def test_joining_only_rare_terms_preserves_evidence(
    spark, monkeypatch, order, n_common
):
    def make_text(seed, n_words, letters="abcdefg"):
        return " ".join(random.Random(seed).choices(letters, k=n_words))

    examples_df = table(
        spark,
        "toxic int, text string",
        [(0, make_text(0, 300)), (0, ""), (1, make_text(1, 60, "abcx")), (1, "a")],
    )
    corpus_df = documents(
        spark,
        [
            make_text(0, 300),
            make_text(2, 500, "abcdefgxz"),
            "z z z " * 50,
            "a",
            "?",
            "",
            None,
        ],
    )
    vocabulary = Vocabulary(np.sort(hash_strings(pa.array([*"abcdefxz"]))), 5)
    settings = ToxicitySettings(order=order)
    in_memory_models = toxicity._fit_language_models(
        examples_df, vocabulary, settings, copy_context()
    )
    monkeypatch.setattr(toxicity, "_BROADCAST_NGRAMS", 0)
    monkeypatch.setattr(term_weights, "_COMMON_TERMS", n_common)
    joined_models = toxicity._fit_language_models(
        examples_df, vocabulary, settings, copy_context()
    )
    weights = toxicity._compute_term_weights(joined_models, copy_context())
    assert (
        n_common / 4 <= len(weights.common.value[0]) <= n_common
        and weights.rare.count() > 0
    )

    def compute_evidence(*args, **kwargs):
        scored_df = score_toxicity(
            corpus_df, ToxicityModel(vocabulary, *args, **kwargs)
        )
        return np.array(
            collect_sorted_tuples(scored_df, "doc_id", "n_words", "evidence")
        )

    expected = pytest.approx(compute_evidence(in_memory_models), abs=1e-12)
    with recorded_plans() as plans:
        assert compute_evidence(joined_models, term_weights=weights) == expected
    assert "symbol_" not in "".join(plans) and "".join(plans).count("Join [term") == 1
    assert compute_evidence(joined_models) == expected


def test_training_sample_removes_only_near_duplicates_within_a_class(spark):
    texts_with_footer = [
        f"{generate_text(n, 50)} {generate_text(99, 50)}" for n in range(30)
    ]
    corpus_df, labels_df = make_labelled_documents(
        spark,
        [*texts_with_footer, f"{texts_with_footer[1]} again", texts_with_footer[2]],
        [texts_with_footer[3]],
    )
    examples_df = toxicity._sample_training_examples(
        toxicity._sanitize_texts(corpus_df), labels_df, ToxicitySettings().max_examples
    )
    assert collect_sorted_tuples(examples_df, "doc_id", "toxic") == [
        *[(n, 1) for n in range(30)],
        (32, 0),
    ]
