"""Categorical feature encoding. Encodings are DataFrames, so feature cardinality is not limited.

An encoding has one row per ``feature`` and ``category`` (as a string), with its ``code``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import IntegralType

from ridecast.functions.columns import stack_rows
from ridecast.skew.joins import join_lookup
from ridecast.skew.running import sum_before, with_running
from ridecast.skew.sizing import materialize_lookup

MISSING_CODE = -1
N_FOLDS = 5
# Smoothing: a category's mean is shrunk toward zero as if it had this many extra rows with a zero residual.
_PRIOR_ROWS = 20


def _unpivot_categories(
    df: DataFrame, features: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and feature, with a string ``category`` and, for integer features, a ``number``."""
    columns_by_feature = {}
    for feature in features:
        number = (
            col(feature)
            if isinstance(df.schema[feature].dataType, IntegralType)
            else lit(None)
        )
        columns_by_feature[feature] = {
            "category": col(feature).cast("string"),
            "number": number.cast("bigint"),
        }
    return df.select(stack_rows("feature", columns_by_feature), *extra_columns)


def fit_ordinal_encoding(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Index each feature's categories from 0 in sorted order and count their ``n_records``. Null is encoded as -1."""
    counts = (
        _unpivot_categories(df, features)
        .groupBy("feature", "category", "number")
        .agg(count("*").alias("n_records"))
    )
    is_not_null = isnotnull("category")
    ranked = with_running(
        counts,
        ["feature"],
        ["number", "category"],
        {"rank": sum_before(is_not_null.cast("int"))},
    )
    code = when(is_not_null, col("rank")).otherwise(MISSING_CODE)
    return ranked.select("feature", "category", code.alias("code"), "n_records")


def fit_target_encoding(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a target encoding in which each category's ``code`` is the smoothed mean of ``residual``.

    ``code_without_fold[k]`` is the out-of-fold code, which excludes rows whose ``fold`` is k. Use it for
    training rows to avoid target leakage through rare categories.
    """

    def smoothed_mean(condition: Column) -> Column:
        return F.sum(when(condition, col("residual")).otherwise(0)) / (
            count_if(condition) + _PRIOR_ROWS
        )

    out_of_fold_codes = array(
        *[smoothed_mean(col("fold") != fold).cast("float") for fold in range(N_FOLDS)]
    )
    return (
        _unpivot_categories(df, features, "residual", "fold")
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(
            smoothed_mean(lit(True)).alias("code"),
            out_of_fold_codes.alias("code_without_fold"),
        )
    )


def apply_encodings(
    df: DataFrame,
    encodings: DataFrame,
    output_columns: Mapping[str, str],
    default_code: float = MISSING_CODE,
    code_column: Column | str = "code",
) -> DataFrame:
    """Add an encoded column per feature. ``output_columns`` maps each feature to its new column name.

    Null and unseen categories get ``default_code``. ``code_column`` may reference both ``encodings`` and ``df`` columns.
    """
    encoded = df
    for feature, output_column in output_columns.items():
        lookup = (
            encodings.filter(col("feature") == feature)
            .withColumn(feature, col("category").try_cast(df.schema[feature].dataType))
            .drop("feature", "category")
        )
        joined = join_lookup(
            encoded, materialize_lookup(lookup), [feature], sample_from=df
        )
        encoded = joined.select(
            *encoded.columns,
            coalesce(code_column, lit(default_code)).alias(output_column)
        )
    return encoded
