"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and ordinary (non-toxic) documents.

A document's ``evidence`` is its per-word log-likelihood ratio: the toxic minus the ordinary log-likelihood, divided
by the word count. The models are open-vocabulary. A word gets its own symbol if it, or a bigram containing it, is
significantly more frequent in toxic documents. Otherwise it falls back to its stem, if that is significant, or to a
shared out-of-vocabulary symbol. Both classes use the same word distribution within a shared symbol, so it cancels
in the ratio. Rare words, topics and languages therefore add no noise, even with very few toxic examples.
"""

import math
from collections.abc import Iterator, Sequence
from contextvars import Context, copy_context
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    expr,
    is_valid_utf8,
    lit,
    log,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from ridecast.llm.bloom import build_bloom_filter, probe_bloom_filter
from ridecast.llm.frames import (
    MaterializedTable,
    attach,
    join_lookup_by_id,
    materialize_with_stats,
)
from ridecast.llm.ids import (
    find_duplicates,
    deduplicate_by_id,
    select_texts_by_id,
    exclude_documents,
)
from ridecast.llm.jaccard import near_duplicate_groups
from ridecast.llm.kneser_ney import JoinedKneserNey, KneserNey, symbol_columns
from ridecast.llm.term_weights import (
    WEIGHED_SCHEMA,
    TermWeights,
    term_keys_fit_bigint,
    term_key,
    iter_term_keys,
    weigh_common_terms,
)
from ridecast.llm.text import (
    TokenizedTexts,
    iter_chunks,
    find,
    hash_strings,
    split_normalized_words,
    window_hashes,
)
from ridecast.sources.scratch import materialize, scratch_scope

_OTHER, _START, _FIRST_SYMBOL = 0, 1, 2
# An expression (word, stem or bigram) that occurs in fewer toxic documents can't be significant.
_MIN_TOXIC_DOCUMENTS = 3
_EVIDENCE_DECIMALS = 3
# Cap the candidate Bloom filter at 2**21 64-bit words (16 MB).
_MAX_FILTER_WORDS_LOG2 = 21
# Maximum number of n-grams to broadcast, at 24 bytes each. Larger models use a join and give the same scores.
_BROADCAST_NGRAMS = 4_000_000
_CLASSES = ["ordinary", "toxic"]


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity models. Scoring always covers every document.

    If there are more than ``max_examples`` labelled documents, training uses a hash sample of about that size. Every
    expression in the sampled toxic texts is tested, the significant ones form the vocabulary, and all n-grams over
    it are counted. ``min_ratio`` is the minimum ratio of an expression's toxic to ordinary document frequency.
    """

    order: int = 3
    discount: float = 0.75
    stem_length: int = 5
    min_ratio: float = 3.0
    max_examples: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1:
            raise ValueError("the discount lies between 0 and 1")
        if not 1 <= self.order <= 4:
            raise ValueError(
                "the order must be from 1 to 4, as longer n-grams seldom fit into 63 bits"
            )


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the words and stems that have their own symbol."""

    hashes: np.ndarray
    stem_length: int

    @property
    def n_symbols(self) -> int:
        return _FIRST_SYMBOL + len(self.hashes)

    def symbols(self, words: TokenizedTexts, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each word, as one symbol array per lag, starting with the word itself."""
        word_indices, stem_indices = (
            find(self.hashes, hashes)
            for hashes in _word_and_stem_hashes(words, self.stem_length)
        )
        vocab_indices = np.where(word_indices >= 0, word_indices, stem_indices)
        padded, positions = words.spaced(
            np.where(vocab_indices >= 0, vocab_indices + _FIRST_SYMBOL, _OTHER)[
                words.codes
            ],
            order - 1,
            _START,
        )
        return [padded[positions - lag] for lag in range(order)]

    def packed(self, symbols: list[np.ndarray] | list[Column]) -> np.ndarray | Column:
        """Pack each n-gram into a single integer."""
        return sum(column * self.n_symbols**lag for lag, column in enumerate(symbols))


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and the logistic calibration that maps their evidence to a score."""

    vocabulary: Vocabulary
    # Quoted because this class is serialized to tasks with everything it references, which would include JoinedKneserNey.
    language_models: "KneserNey | JoinedKneserNey"
    threshold: float = 0.0
    slope: float = 1.0
    # Each term's contribution to the evidence. Only set for join-based models whose n-grams fit in a bigint.
    term_weights: "TermWeights | None" = None

    @property
    def is_joined(self) -> bool:
        """Whether the language models are too large to broadcast and must be joined instead."""
        return not isinstance(self.language_models, KneserNey)

    def evidence(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio, or 0 if it has no words. Broadcast models only."""
        ngrams = self.vocabulary.packed(
            self.vocabulary.symbols(words, self.language_models.order)
        )
        encoded = pa.array(ngrams).dictionary_encode()
        ordinary, toxic = np.log(
            self.language_models.probabilities(encoded.dictionary.to_numpy())
        ).T
        totals = np.bincount(
            words.owners, (toxic - ordinary)[encoded.indices.to_numpy()], words.n_texts
        )
        return totals / np.maximum(words.lengths(), 1)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the models on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Other label values, including null, are ignored, and a document with conflicting labels counts as toxic. One
    document per class is kept from each ``near_duplicate_groups`` group, so a heavily duplicated text doesn't make
    its words look toxic. With no toxic examples, every score is below 0.5. A model too large to broadcast is stored
    in tables that live as long as the caller's ``scratch_scope``.
    """
    caller_context = copy_context()
    with scratch_scope():
        examples = _sample_training_examples(
            _sanitize_texts(documents), labels, settings.max_examples
        )
        vocabulary = _select_vocabulary(examples, settings)
        model = ToxicityModel(
            vocabulary,
            _fit_language_models(examples, vocabulary, settings, caller_context),
        )
        if model.is_joined and term_keys_fit_bigint(
            vocabulary.n_symbols, settings.order
        ):
            model = replace(
                model,
                term_weights=_compute_term_weights(
                    model.language_models, caller_context
                ),
            )
        return _calibrate_model(model, examples)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``evidence`` and a 0-1 ``score`` per document, where 0.5 or more is toxic.

    Texts with no words score 0. No shuffle is needed unless the model is too large to broadcast.
    """
    return _with_evidence(_sanitize_texts(documents), model).withColumn(
        "score", _score_column(model)
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the documents that score below ``min_score``. With a broadcast model, filtering is map-side."""
    if model.is_joined:
        return exclude_documents(
            documents,
            score_toxicity(documents, model).filter(col("score") >= min_score),
        )
    is_valid = is_valid_utf8("text")
    # Send both the original and the sanitized text to Python only when the original is invalid UTF-8.
    packed = deduplicate_by_id(documents, "doc_id").select(
        struct("*").withField("text", when(~is_valid, col("text"))).alias("row"),
        is_valid.alias("is_valid"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    non_toxic = _evidence_in_tasks(packed, model, keep_text=True).filter(
        _score_column(model) < min_score
    )
    original_row = col("row").withField("text", expr("IF(is_valid, text, row.text)"))
    return non_toxic.select(original_row.alias("row")).select("row.*")


def _sanitize_texts(documents: DataFrame) -> DataFrame:
    return select_texts_by_id(documents).withColumn("text", make_valid_utf8("text"))


def _score_column(model: ToxicityModel) -> Column:
    sigmoid = 1 / (1 + exp((model.threshold - col("evidence")) * model.slope))
    return when(col("n_words") > 0, sigmoid).otherwise(0.0)


def _with_evidence(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the ``text`` column with ``n_words`` and ``evidence``."""
    return (
        _evidence_by_join(texts, model)
        if model.is_joined
        else _evidence_in_tasks(texts, model)
    )


def _evidence_by_join(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    totals = (
        _evidence_from_terms(texts, model)
        if model.term_weights
        else _evidence_from_ngrams(texts, model)
    )
    return join_lookup_by_id(
        texts.drop("text"), materialize_with_stats(totals), ["doc_id"]
    ).fillna(0, ["n_words", "evidence"])


def _evidence_from_terms(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute evidence by summing common term weights map-side and joining only the rare terms to their weights."""
    order = model.language_models.order
    common_broadcast = model.term_weights.common
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(model.vocabulary)

    def apply_common_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_normalized_words(chunk["text"])
            terms = iter_term_keys(
                vocab_broadcast.value.symbols(words, order),
                vocab_broadcast.value.n_symbols,
            )
            yield from weigh_common_terms(
                chunk["doc_id"], words, terms, *common_broadcast.value
            )

    # Nothing depends on this join's partitioning, so Spark can split skewed partitions. Salting would need a second pass.
    return (
        texts.select("doc_id", "text")
        .mapInArrow(apply_common_weights, WEIGHED_SCHEMA)
        .join(model.term_weights.rare.hint("merge"), "term", "left")
        .selectExpr(
            "doc_id",
            "IF(term < 0, n, 0) AS n_words",
            "coalesce(total, n * weight) AS total",
        )
        .filter("total IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("sum(n_words) AS n_words"),
            expr("sum(total) / greatest(sum(n_words), 1) AS evidence"),
        )
    )


def _evidence_from_ngrams(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute the weight of each distinct n-gram once, then aggregate the weights per document."""
    order = model.language_models.order
    symbol_cols = symbol_columns(order)
    counts = materialize(_count_ngrams(texts, "doc_id", model.vocabulary, order))
    probabilities = model.language_models.probabilities(
        materialize(counts.select(symbol_cols).distinct())
    )
    weights = materialize_with_stats(
        probabilities.selectExpr(*symbol_cols, "ln(toxic) - ln(ordinary) AS weight")
    )
    return (
        attach(counts, weights, symbol_cols, "inner")
        .groupBy("doc_id")
        .agg(expr("sum(n) AS n_words"), expr("sum(n * weight) / sum(n) AS evidence"))
    )


def _evidence_in_tasks(
    texts: DataFrame, model: ToxicityModel, keep_text: bool = False
) -> DataFrame:
    """Add ``n_words`` and ``evidence`` map-side, dropping ``text`` unless ``keep_text`` is set."""
    passthrough_schema = (texts if keep_text else texts.drop("text")).schema

    def add_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_normalized_words(chunk["text"])
            with_word_counts = chunk.select(passthrough_schema.names).append_column(
                "n_words", pa.array(words.lengths())
            )
            yield with_word_counts.append_column(
                "evidence", pa.array(model.evidence(words))
            )

    return texts.mapInArrow(
        add_evidence, f"{passthrough_schema.toDDL()}, n_words bigint, evidence double"
    )


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a bounded sample of labelled texts (``doc_id``, ``toxic``, ``text``) with near-duplicates removed."""
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("int")
    ).filter("toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.filter(
        pmod(xxhash64("doc_id"), lit(max(doc_labels.count(), 1))) < max_examples
    )
    sample = materialize(
        join_lookup_by_id(
            texts, materialize_with_stats(sampled_labels), ["doc_id"], "inner"
        )
    )

    groups = near_duplicate_groups(sample).join(
        sample.select("doc_id", "toxic"), "doc_id"
    )
    return join_lookup_by_id(
        sample,
        find_duplicates(groups, "doc_id", ["toxic", "component_id"]),
        ["doc_id"],
        "left_anti",
    )


def _word_and_stem_hashes(
    words: TokenizedTexts, stem_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each entry of ``words.vocabulary`` and its stem. A stem hashes differently from an identical word."""
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, stem_length
    ).dictionary_encode()
    return (
        hash_strings(words.vocabulary),
        ~hash_strings(stems.dictionary)[stems.indices.to_numpy()],
    )


def _expression_counts(
    examples: DataFrame,
    stem_length: int,
    only: np.ndarray | None = None,
    by: Sequence[str] = ("key",),
) -> DataFrame:
    """Compute the document frequency of each word, stem and bigram. ``only`` is an optional Bloom filter of keys to count.

    In addition to ``key``, ``by`` may include ``first`` and ``second``, the hashes of a bigram's words. For a word or
    stem, all three columns hold its own hash.
    """
    filter_broadcast = examples.sparkSession.sparkContext.broadcast(only)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_normalized_words(chunk["text"])
            word_hashes, stem_hashes = (
                values[words.codes]
                for values in _word_and_stem_hashes(words, stem_length)
            )
            bigram_starts = np.flatnonzero(words.owners[1:] == words.owners[:-1])
            columns = {
                "key": np.concatenate(
                    [
                        word_hashes,
                        stem_hashes,
                        window_hashes(word_hashes, range(2))[bigram_starts],
                    ]
                ),
                "first": np.concatenate(
                    [word_hashes, stem_hashes, word_hashes[bigram_starts]]
                ),
                "second": np.concatenate(
                    [word_hashes, stem_hashes, word_hashes[bigram_starts + 1]]
                ),
            }
            doc_indices = np.concatenate(
                [words.owners, words.owners, words.owners[bigram_starts]]
            )
            table = pa.table(
                {name: columns[name] for name in by} | {"owner": doc_indices}
            )
            if filter_broadcast.value is not None:
                table = table.take(
                    probe_bloom_filter(filter_broadcast.value, columns["key"])
                )
            counts = table.group_by(list(by), use_threads=False).aggregate(
                [("owner", "count_distinct")]
            )
            yield from counts.rename_columns({"owner_count_distinct": "n"}).to_batches()

    partial_counts = examples.select("text").mapInArrow(
        count_partition, ", ".join(f"{name} bigint" for name in (*by, "n"))
    )
    return partial_counts.groupBy(*by).agg(F.sum("n").alias("n"))


def _select_significant_keys(
    examples: DataFrame, settings: ToxicitySettings
) -> MaterializedTable:
    """Select the expressions whose G statistic exceeds the maximum expected by chance across all candidates."""
    n_toxic, n_ordinary = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    toxic_freq = col("n")
    ordinary_freq = coalesce("n_ordinary", lit(0))
    toxic_counts = _expression_counts(
        examples.filter("toxic = 1"), settings.stem_length
    )
    candidates = materialize_with_stats(
        toxic_counts.filter(toxic_freq >= _MIN_TOXIC_DOCUMENTS)
    )
    critical_value = 2 * math.log(candidates.count + 1)
    if settings.min_ratio >= 1:
        # Ordinary occurrences can only lower the statistic here, so prune on its upper bound before counting them.
        candidates = materialize_with_stats(
            candidates.rows.filter(
                _g_statistic(toxic_freq, lit(0), n_toxic, n_ordinary) > critical_value
            )
        )
    bloom_filter = build_bloom_filter(candidates, "key", _MAX_FILTER_WORDS_LOG2)
    ordinary_counts = _expression_counts(
        examples.filter("toxic = 0"), settings.stem_length, bloom_filter
    )
    return materialize_with_stats(
        candidates.rows.join(
            ordinary_counts.withColumnRenamed("n", "n_ordinary"), "key", "left"
        )
        .filter(toxic_freq * n_ordinary >= ordinary_freq * n_toxic * settings.min_ratio)
        .filter(
            _g_statistic(toxic_freq, ordinary_freq, n_toxic, n_ordinary)
            > critical_value
        )
        .select("key")
    )


def _select_vocabulary(examples: DataFrame, settings: ToxicitySettings) -> Vocabulary:
    """Build the vocabulary from the significant expressions. Word hashes are shuffled only for those few keys."""
    keys = _select_significant_keys(examples, settings)
    bloom_filter = build_bloom_filter(keys, "key", _MAX_FILTER_WORDS_LOG2)
    expressions = _expression_counts(
        examples.filter("toxic = 1"),
        settings.stem_length,
        bloom_filter,
        ["key", "first", "second"],
    )
    significant = materialize(
        join_lookup_by_id(expressions.drop("n"), keys, ["key"], "left_semi")
    )
    unigrams = materialize_with_stats(significant.filter("key = first").select("key"))
    # A bigram contributes its words only if neither is significant on its own.
    bigrams = significant
    for word_col in ("first", "second"):
        bigrams = attach(
            bigrams,
            unigrams.select(col("key").alias(word_col)),
            [word_col],
            "left_anti",
            significant,
        )
    hashes = unigrams.rows.union(
        bigrams.select(explode(array("first", "second")))
    ).distinct()
    return Vocabulary(np.sort(hashes.toArrow()["key"].to_numpy()), settings.stem_length)


def _g_statistic(
    toxic_freq: Column, ordinary_freq: Column, n_toxic: int, n_ordinary: int
) -> Column:
    """Compute the G-test (likelihood-ratio) statistic from an expression's document frequency in each class."""

    def log_likelihood(hits: Column, total: int) -> Column:
        return sum(
            when(n > 0, n * log(n / max(total, 1))).otherwise(0.0)
            for n in (hits, total - hits)
        )

    unpooled_log_likelihood = log_likelihood(toxic_freq, n_toxic) + log_likelihood(
        ordinary_freq, n_ordinary
    )
    return 2 * (
        unpooled_log_likelihood
        - log_likelihood(toxic_freq + ordinary_freq, n_toxic + n_ordinary)
    )


def _count_ngrams(
    texts: DataFrame, key: str, vocabulary: Vocabulary, order: int
) -> DataFrame:
    """Return partial n-gram counts (``n``) per ``key`` value, aggregated within each chunk of texts."""
    symbol_cols = symbol_columns(order)
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_normalized_words(chunk["text"])
            table = pa.table(
                [
                    chunk[key].take(words.owners),
                    *vocab_broadcast.value.symbols(words, order),
                ],
                [key, *symbol_cols],
            )
            counts = table.group_by(table.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.rename_columns({"count_all": "n"}).to_batches()

    schema = ", ".join(f"{name} bigint" for name in (key, *symbol_cols, "n"))
    return texts.select(col(key).cast("bigint"), "text").mapInArrow(
        count_partition, schema
    )


def _fit_language_models(
    examples: DataFrame,
    vocabulary: Vocabulary,
    settings: ToxicitySettings,
    caller_context: Context,
) -> KneserNey | JoinedKneserNey:
    """Fit the models on all n-grams: in memory if small enough, otherwise as tables in the caller's scratch scope."""
    symbol_cols = symbol_columns(settings.order)
    model_args = (vocabulary.n_symbols, settings.order, settings.discount)
    ngrams = materialize_with_stats(
        _count_ngrams(examples, "toxic", vocabulary, settings.order)
        .groupBy(symbol_cols)
        .agg(expr("sum(n * (1 - toxic)) AS ordinary"), expr("sum(n * toxic) AS toxic"))
    )
    if (
        ngrams.count > _BROADCAST_NGRAMS
        or vocabulary.n_symbols**settings.order >= 2**63
    ):
        return caller_context.run(JoinedKneserNey, ngrams.rows, _CLASSES, *model_args)
    table = ngrams.rows.select(
        vocabulary.packed([*map(col, symbol_cols)]).alias("ngram"), *_CLASSES
    ).toArrow()
    counts = np.column_stack([table[name].to_numpy() for name in _CLASSES])
    return KneserNey(table["ngram"].to_numpy(), counts, *model_args)


def _compute_term_weights(
    models: JoinedKneserNey, caller_context: Context
) -> TermWeights:
    """Compute each term's toxic minus ordinary log factor, materialized in the caller's scratch scope."""
    key = term_key(
        [coalesce(name, lit(-1)) for name in symbol_columns(models.order)],
        models.n_symbols,
    )
    terms = models.log_factors().select(
        key.alias("term"), expr("toxic - ordinary AS weight"), "n"
    )
    return TermWeights.split(caller_context.run(materialize, terms))


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Choose the threshold that minimizes misclassifications, and fit the slope as in Platt scaling.

    Only a histogram of the evidence is collected to the driver. Its range is bounded by the log of the word count.
    """
    histogram = (
        _with_evidence(examples, model)
        .filter("n_words > 0")
        .groupBy(F.round("evidence", _EVIDENCE_DECIMALS).alias("evidence"))
        .agg(
            expr("count_if(toxic = 0) AS ordinary"),
            expr("count_if(toxic = 1) AS toxic"),
        )
        .toArrow()
        .sort_by("evidence")
    )
    evidence, ordinary, toxic = (column.to_numpy() for column in histogram.columns)
    if not toxic.sum():
        return replace(model, threshold=math.inf)
    candidate_thresholds = np.concatenate(
        [evidence[:1] - 1, (evidence[1:] + evidence[:-1]) / 2, evidence[-1:] + 1]
    )
    errors = np.concatenate([[0], np.cumsum(toxic - ordinary)])
    threshold = candidate_thresholds[np.flatnonzero(errors == errors.min())[-1]]

    smoothed_targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + ordinary / (
        ordinary.sum() + 2
    )

    def log_loss(slope: float) -> float:
        logits = slope * (evidence - threshold)
        return smoothed_targets @ np.logaddexp(0, -logits) + (
            toxic + ordinary - smoothed_targets
        ) @ np.logaddexp(0, logits)

    return replace(
        model,
        threshold=float(threshold),
        slope=float(min(np.geomspace(0.1, 1000, 161), key=log_loss)),
    )
