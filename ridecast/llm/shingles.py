"""Build document shingle sets and reduce them to the inputs of a similarity join.

Text is split into words on ASCII whitespace, with A-Z lower-cased. A document's shingle set is its distinct
n-grams of ``width`` words. A shorter document has a single shingle of all its words, and a document with no
words has an empty set. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc

from ridecast.llm.postings import PACKED_SCHEMA, pack_postings, unpack_postings
from ridecast.llm.text import (
    iter_chunks,
    find,
    concat_ranges,
    runs,
    splitmix64,
    split_words,
    window_hashes,
)
from ridecast.skew.sizing import rows_per_task, get_shuffle_partitions

# Approximate number of postings, i.e. (shingle, document id) pairs, that a task sorts at a time.
_POSTINGS_PER_BUCKET = 2_000_000
# Any shingle outside the top million accounts for less than a millionth of all postings.
_MAX_HOT_SHINGLES = 1_000_000
# Expected sample count of a shingle whose document frequency equals the per-task row limit.
_HOT_SHINGLE_SAMPLE_HITS = 20


def compute_shingle_set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and a 128-bit ``digest`` of its shingle set."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, sizes = _build_shingle_sets(chunk["text"], width)
            digests = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_shingles": sizes, "digest": digests}
            )

    return texts.mapInArrow(
        compute_digests, "doc_id bigint, n_shingles bigint, digest binary"
    )


def shared_tokens(
    texts: DataFrame,
    width: int,
    n_documents: int,
    n_postings: int,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the shingles each document shares with any other, as ``doc_id``, ``token``, ``frequency``, ``weight``.

    Shingles that occur in exactly the same documents are interchangeable in any intersection, so they are merged
    into one token. Its ``weight`` is the number of merged shingles and ``frequency`` is its document frequency. Two
    near-duplicates thus share one token instead of hundreds of shingles. Postings are shuffled once, in packed
    binary form, and the result is partitioned by document.

    Hot shingles are salted across all buckets to avoid skew. Each remains a separate token, with an estimated
    frequency that is consistent across buckets. If ``texts`` is expensive to compute, pass a superset of it as
    ``sample_from`` to detect hot shingles there instead.
    """
    hot_shingles = _find_hot_shingles(
        texts if sample_from is None else sample_from, width, n_documents
    )
    return (
        _find_shared_tokens_by_bucket(texts, width, n_postings, hot_shingles)
        .repartition("doc_id")
        .groupBy("doc_id", "token", "frequency")
        .agg(F.sum("weight").alias("weight"))
    )


def count_shared_prefix_shingles(
    texts: DataFrame, width: int, n_documents: int, n_postings: int, percent: int
) -> DataFrame:
    """Count the shingles in each document's prefix that also occur in another document's prefix.

    Returns ``doc_id`` and ``n_shared``, omitting documents that share none. A prefix is the first ``percent`` percent
    of a set in hash order, rounded up. That order needs no frequency counts, so only the prefixes are shuffled.
    """
    n_prefix_postings = n_postings * percent // 100 + n_documents
    tokens = _find_shared_tokens_by_bucket(
        texts,
        width,
        n_prefix_postings,
        _find_hot_shingles(texts, width, n_documents),
        percent,
    )
    return tokens.groupBy("doc_id").agg(F.sum("weight").alias("n_shared"))


def _find_shared_tokens_by_bucket(
    texts: DataFrame,
    width: int,
    n_postings: int,
    hot_shingles: tuple[np.ndarray, np.ndarray],
    percent: int = 100,
) -> DataFrame:
    """Return the shared tokens in the first ``percent`` percent of each set, with partial weights per bucket."""
    spark = texts.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    n_buckets = n_partitions * max(
        1, math.ceil(n_postings / n_partitions / _POSTINGS_PER_BUCKET)
    )
    hot_broadcast = spark.sparkContext.broadcast(hot_shingles)
    partition_fn = partial(
        _partition_postings,
        width=width,
        n_buckets=n_buckets,
        hot=hot_broadcast,
        percent=percent,
    )
    return (
        texts.mapInArrow(partition_fn, PACKED_SCHEMA)
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda postings: _aggregate_bucket_tokens(postings, *hot_broadcast.value),
            "doc_id bigint, token bigint, frequency bigint, weight bigint",
        )
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingle sets of the texts, concatenated into one array, and the size of each set."""
    words = split_words(pc.ascii_lower(texts))
    padded_hashes, positions = words.spaced(words.hashes(), width - 1)
    windows = window_hashes(padded_hashes, range(width))[positions]
    n_words = words.lengths()
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    spans = zip((np.cumsum(n_words) - n_words).tolist(), n_windows.tolist())
    shingles = np.concatenate(
        [np.sort(windows[start : start + length]) for start, length in spans]
    )
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    unique_indices, _ = runs(shingles, text_indices)
    return shingles[unique_indices], np.bincount(
        text_indices[unique_indices], minlength=len(texts)
    )


def _find_hot_shingles(
    texts: DataFrame, width: int, n_documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Detect shingles too frequent for one task by sampling. Return them sorted, with their estimated frequencies."""
    max_task_rows = rows_per_task(texts.sparkSession)
    if n_documents <= max_task_rows:
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"shingle": _build_shingle_sets(chunk["text"], width)[0]})
            for chunk in iter_chunks(batches)
        )

    fraction = min(1.0, _HOT_SHINGLE_SAMPLE_HITS / max_task_rows)
    hot_shingles = (
        texts.sample(fraction, seed=0)
        .mapInArrow(extract_shingles, "shingle bigint")
        .groupBy("shingle")
        .agg(ceil(count("*") / fraction).alias("frequency"))
        .filter(col("frequency") > max_task_rows)
        .orderBy(desc("frequency"))
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return hot_shingles["shingle"].to_numpy(), hot_shingles["frequency"].to_numpy()


def _partition_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    n_buckets: int,
    hot: Broadcast,
    percent: int,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sorted_chunk = chunk.sort_by("doc_id")
        shingles, sizes = _build_shingle_sets(sorted_chunk["text"], width)
        prefix_lengths = (sizes * percent + 99) // 100
        shingles = shingles[concat_ranges(np.cumsum(sizes) - sizes, prefix_lengths)]
        doc_ids = np.repeat(sorted_chunk["doc_id"].to_numpy(), prefix_lengths)
        salts = np.where(find(hot.value[0], shingles) >= 0, doc_ids, 0)
        buckets = (splitmix64(shingles ^ salts) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        yield pack_postings(buckets, shingles, doc_ids)


def _aggregate_bucket_tokens(
    postings: pa.Table, hot_shingles: np.ndarray, hot_frequencies: np.ndarray
) -> pa.Table:
    shingles, doc_ids = unpack_postings(postings)
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    starts, doc_counts = runs(shingles)
    tokens = np.add.reduceat(splitmix64(doc_ids), starts)
    frequencies = doc_counts.copy()
    hot_indices = find(hot_shingles, shingles[starts])
    is_hot = hot_indices >= 0
    tokens[is_hot], frequencies[is_hot] = (
        shingles[starts[is_hot]],
        hot_frequencies[hot_indices[is_hot]],
    )

    is_shared = frequencies > 1
    shared = {
        "doc_id": doc_ids[np.repeat(is_shared, doc_counts)],
        "token": np.repeat(tokens[is_shared], doc_counts[is_shared]),
        "frequency": np.repeat(frequencies[is_shared], doc_counts[is_shared]),
    }
    weighted = (
        pa.table(shared)
        .group_by(list(shared), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return weighted.rename_columns({"count_all": "weight"})
