"""Builders for struct, CASE WHEN and unpivot expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    map_entries,
    sort_array,
    struct,
    when,
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as an identifier so that dots and backticks are treated literally."""
    return f"`{name.replace('`', '``')}`"


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Return a helper column name that doesn't collide with any existing name, ignoring case."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, or return true if there are none."""
    first, *rest = list(conditions) or [lit(True)]
    return reduce(and_, rest, first)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, or return false if there are none."""
    first, *rest = list(conditions) or [lit(False)]
    return reduce(or_, rest, first)


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs, defaulting to null."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the key of the first true condition, or null if none match."""
    return first_match((condition, label) for label, condition in conditions.items())


def struct_of(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*[column.alias(name) for name, column in fields.items()])


def stack_rows(label_col: str, rows: Mapping[Any, Mapping[str, Column]]) -> Column:
    """Build a generator that unpivots a row into one row per entry, with the key in ``label_col``, then its fields.

    The fields may be aggregates, so a single table scan can produce a multi-row report.
    """
    return inline(
        array(
            *[
                struct_of(**{label_col: lit(key)}, **fields)
                for key, fields in rows.items()
            ]
        )
    )


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a single-row generator to block predicate pushdown.

    Spark pushes a filter through a projection by inlining the projected expression, which
    re-evaluates that expression for every predicate. It doesn't push filters through a generator.
    """
    return inline(array(struct_of(**columns)))


def sorted_map_entries(name: str) -> Column:
    """Return a map column's entries sorted by key, or an empty array if the map is null."""
    return coalesce(sort_array(map_entries(name)), array()).alias(name)
