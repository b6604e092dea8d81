"""Helpers for deduplicating rows and filtering documents by id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, xxhash64

from ridecast.functions.columns import quoted
from ridecast.llm.frames import (
    MaterializedTable,
    attach,
    join_lookup_by_id,
    materialize_with_stats,
)
from ridecast.skew.joins import get_hashable_columns


def deduplicate_by_id(
    df: DataFrame, key: str, preferred: Column | None = None
) -> DataFrame:
    """Drop rows with a null id and keep one row per id. Only rows with duplicate ids are shuffled.

    Rows that satisfy ``preferred`` take priority.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return df
    duplicates = materialize_with_stats(duplicate_ids)
    sort_key = (
        _content_sort_key(df)
        if preferred is None
        else struct(~preferred.eqNullSafe(True), _content_sort_key(df))
    )
    deduplicated = (
        attach(df, duplicates, [key], "left_semi")
        .groupBy(key)
        .agg(min_by(struct("*"), sort_key).alias("row"))
    )
    return attach(df, duplicates, [key], "left_anti").unionByName(
        deduplicated.select("row.*")
    )


def select_texts_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the id (as bigint) and text, deduplicated by id. Null texts become empty strings."""
    return deduplicate_by_id(
        df.select(col(key).cast("bigint"), coalesce("text", lit("")).alias("text")), key
    )


def find_duplicates(
    df: DataFrame, key: str, match_columns: Sequence[str]
) -> MaterializedTable:
    """Return the ids of rows that match a lower-id row on ``match_columns``, with the lowest id as ``first_id``."""
    groups = df.groupBy(*match_columns).agg(
        F.min(key).alias("first_id"), count("*").alias("n_rows")
    )
    members = attach(
        df,
        materialize_with_stats(groups.filter("n_rows > 1").drop("n_rows")),
        match_columns,
        "inner",
    )
    return materialize_with_stats(
        members.filter(col(key) != col("first_id")).select(key, "first_id")
    )


def exclude_documents(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is not in ``excluded_ids``, deduplicated by id and with all columns."""
    return _filter_by_doc_id(documents, excluded_ids, "left_anti")


def select_documents(documents: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``selected_ids``, deduplicated by id and with all columns."""
    return _filter_by_doc_id(documents, selected_ids, "left_semi")


def _content_sort_key(df: DataFrame) -> Column:
    """Build a sort key from hashes of the text, language, source and finally all hashable columns.

    This order ensures that an operator picks the same row when it evaluates a document on the leading columns
    and when it later selects the full row.
    """
    columns = get_hashable_columns(df)
    leading_columns = {
        "text": coalesce("text", lit("")),
        "lang": col("lang"),
        "source": col("source"),
    }
    hashes = [
        xxhash64(value)
        for name, value in leading_columns.items()
        if name in map(str.lower, columns)
    ]
    return struct(*hashes, xxhash64(*map(quoted, columns)))


def _filter_by_doc_id(documents: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    distinct_ids = materialize_with_stats(doc_ids.select("doc_id").distinct())
    filtered = join_lookup_by_id(
        deduplicate_by_id(documents, "doc_id"), distinct_ids, ["doc_id"], how
    )
    return filtered.select(*map(quoted, documents.columns))
