"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the
last returns rows of ``documents`` with the input columns unchanged. Rows are deduplicated by id, and rows with a
null id are dropped. Null and empty texts pass the three filters but are dropped during mixing because they have no
tokens. Empty input produces empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ridecast.llm.decontamination import drop_contaminated
from ridecast.llm.jaccard import drop_near_duplicates
from ridecast.llm.jobs import (
    TRAINING_MIX,
    balanced_shards,
    read_corpus_table,
    toxicity_model,
)
from ridecast.llm.mixing import filter_to_mixture
from ridecast.llm.sharding import write_shards
from ridecast.llm.toxicity import drop_toxic
from ridecast.sources.scratch import resolve_output_folder, scratch_scope
from ridecast.sources.tables import table_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir, docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, using a single epoch to avoid reintroducing duplicates."""
    return filter_to_mixture(docs, replace(TRAINING_MIX, max_epochs=1))


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and a position within that shard."""
    return balanced_shards(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes a new table named after it. The mixed documents are then written to ``shards`` according to
    their assigned shard and position.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(table_path(output_folder, name))
        docs = read_corpus_table(spark, output_folder, name)
    write_shards(
        read_corpus_table(spark, output_folder, "mixing"),
        docs,
        table_path(output_folder, "shards"),
    )
    return docs
