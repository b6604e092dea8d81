"""Size checks for deciding when to broadcast and when to use a skew-resistant plan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ridecast.functions.columns import quoted
from ridecast.sources.scratch import materialize

# Session config: the row count above which a single key is split across multiple tasks.
ROWS_PER_TASK_OPTION = "spark.ridecast.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 100_000
_STORED_BYTES_PER_ROW = 32
_FIELD_BYTES = "8L"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_OPTION, str(_DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's decoded size is within the session's broadcast threshold.

    Large inputs are rejected without a scan. Others are measured, since compression and explodes can
    expand a small file into an arbitrary amount of data.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        _is_within_size_limit(df, threshold)
        and df.coalesce(1).agg(decoded_bytes(df.schema)).first()[0] <= threshold
    )


def decoded_bytes(schema: StructType) -> Column:
    """Build an aggregate that estimates in-memory size as eight bytes per value plus string and binary lengths."""
    row_size_sql = " + ".join(
        _value_bytes_sql(quoted(field.name), field.dataType) for field in schema
    )
    return F.expr(f"coalesce(sum({row_size_sql}), 0)")


def is_small(df: DataFrame) -> bool:
    """Check whether the DataFrame is small enough that no group can overload a task."""
    return _is_within_size_limit(
        df, rows_per_task(df.sparkSession) * _STORED_BYTES_PER_ROW
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame for reuse. Small ones are cheaper to recompute than to write."""
    return df if is_small(df) else materialize(df)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Prepare a filtered or aggregated lookup table for a join.

    Its size can't be inferred from its inputs, so it is materialized unless the inputs are already small.
    """
    return (
        df
        if _is_within_size_limit(df, get_broadcast_threshold(df.sparkSession))
        else materialize_if_large(df)
    )


def _is_within_size_limit(df: DataFrame, limit_bytes: int) -> bool:
    """Check whether the input file size or the estimated size after column pruning is within the limit.

    These are the plan statistics printed by ``explain("cost")``, which PySpark does not expose. Neither
    accounts for filter selectivity.
    """
    query_execution = df._jdf.queryExecution()
    leaves = query_execution.analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return (
        input_bytes <= limit_bytes
        or int(query_execution.optimizedPlan().stats().sizeInBytes()) <= limit_bytes
    )


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for the decoded size of one value."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({expr})"
        case StructType():
            size_sql = " + ".join(
                _value_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                for field in data_type
            )
        case ArrayType():
            size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {_value_bytes_sql('item', data_type.elementType)})"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            size_sql = _value_bytes_sql(f"map_entries({expr})", ArrayType(entry_type))
        case _:
            return _FIELD_BYTES
    return f"{_FIELD_BYTES} + coalesce({size_sql}, 0)"
