"""Helpers that build small synthetic corpora for the corpus operator tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ridecast.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names of columns that the operators create, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "count size digest key item token score toxic weight first_id shard slot draw slice epoch budget n_tokens "
    "position seed mask license directory component n_words lines row domain"
).split()


def words(seed: int, n_words: int) -> list[str]:
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**9)}" for _ in range(n_words)]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(words(seed, n_words))


def table(spark, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, which may omit trailing columns, and add ``CONFLICTING_COLUMNS``."""
    names = [column.split()[0] for column in schema.split(", ")]
    df = create_local_dataframe(spark, [dict(zip(names, row)) for row in rows], schema)
    return df.selectExpr(
        "*",
        *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in names],
    )


def documents(spark, texts: list[str | None], *extra_rows: tuple) -> DataFrame:
    """Build a documents DataFrame with ids from 0, plus a duplicate of the first row and a row with a null id."""
    rows = list(enumerate(texts))
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, *rows[:1], *[(None, text) for text in texts[:1]], *extra_rows],
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings", "labels", "pages"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(connection.sql(sql))
