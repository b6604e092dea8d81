"""Remove boilerplate lines repeated across many documents, such as menus, footers and cookie notices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from ridecast.functions.columns import evaluate_once
from ridecast.llm.frames import attach, join_lookup_by_id, materialize_with_stats, tidy
from ridecast.llm.ids import select_texts_by_id
from ridecast.llm.text import as_bytes, iter_chunks, concat_ranges
from ridecast.sources.scratch import materialize


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Drop repeated lines, returning ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds; a null or empty text counts as one empty line. A line's key is the line with ASCII
    whitespace trimmed and A-Z lowercased. If a key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents, its lines are removed from every document. Other lines keep their content and order,
    and a document with no remaining lines has an empty text.

    Only 128-bit line hashes and positions are shuffled. Each text is split again locally to remove the lines.
    """
    texts = select_texts_by_id(documents)
    positions_to_drop = materialize_with_stats(
        _find_repeated_line_positions(texts, min_documents, min_length)
    )
    lines = col("lines")
    positions = col("positions")
    remaining_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), positions), lambda i: lines[i]
    )
    return (
        join_lookup_by_id(texts, positions_to_drop, ["doc_id"])
        .select("*", evaluate_once(lines=split("text", "\n")))
        .select(
            "doc_id",
            when(positions.isNull(), col("text"))
            .otherwise(array_join(remaining_lines, "\n"))
            .alias("text"),
            size(lines).cast("bigint").alias("n_lines"),
            coalesce(array_size(positions), lit(0)).cast("bigint").alias("n_dropped"),
        )
    )


@tidy
def _find_repeated_line_positions(
    texts: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``positions`` of the lines to drop, for each document that has any."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from _group_positions_by_line_key(chunk, min_length).to_batches()

    lines_df = materialize(
        texts.mapInArrow(hash_lines, "doc_id bigint, key binary, positions array<int>")
    )
    repeated_keys = materialize_with_stats(
        lines_df.groupBy("key")
        .count()
        .filter(col("count") >= min_documents)
        .select("key")
    )
    repeated_lines_df = attach(lines_df, repeated_keys, ["key"], "left_semi")
    return repeated_lines_df.groupBy("doc_id").agg(
        flatten(collect_list("positions")).alias("positions")
    )


def _group_positions_by_line_key(chunk: pa.RecordBatch, min_length: int) -> pa.Table:
    """Group line positions by document and key, so that a key's row count equals its document frequency."""
    lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
    n_lines = pc.list_value_length(lines).to_numpy()
    keys = pc.ascii_trim_whitespace(lines.flatten())
    exploded = {
        "doc_id": np.repeat(chunk["doc_id"].to_numpy(), n_lines),
        "key": pa.array(map(xxhash.xxh3_128_digest, as_bytes(keys)), pa.binary()),
        "position": concat_ranges(np.zeros_like(n_lines), n_lines).astype(np.int32),
    }
    filtered = pa.table(exploded).filter(
        pc.greater_equal(pc.utf8_length(keys), min_length)
    )
    grouped = filtered.group_by(["doc_id", "key"], use_threads=False).aggregate(
        [("position", "list")]
    )
    return grouped.rename_columns({"position_list": "positions"})
