"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from ridecast.llm.content_store import ContentStore
from ridecast.llm.decontamination import benchmark_overlaps
from ridecast.llm.jaccard import near_duplicate_groups
from ridecast.llm.line_dedup import drop_repeated_lines
from ridecast.llm.mixing import UNKNOWN, MixtureConfig, mix_sources
from ridecast.llm.neighbours import nearest_neighbours
from ridecast.llm.sharding import assign_shards
from ridecast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from ridecast.llm.warc import (
    PAGE_ID_FIELD,
    header_field,
    build_page_records,
    read_warc,
    write_warc,
)
from ridecast.sources import files
from ridecast.sources.scratch import resolve_output_folder, scratch_scope
from ridecast.sources.tables import table_path

N_SHARDS = 16
# The sources are named src0 to src19.
_SOURCE_NUMBERS = {"web": range(0, 10), "books": range(10, 16), "forums": range(16, 20)}
TRAINING_MIX = MixtureConfig(
    corpus_share=0.8,
    domains={
        f"src{number}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for number in numbers
    },
    domain_weights={"web": 0.55, "books": 0.28, "forums": 0.12, UNKNOWN: 0.05},
    language_weights={"en": 11, "de": 3, "fr": 3, "es": 3},
    source_weights={"src0": 6},
    max_epochs=2,
    seed=42,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document passages that match a benchmark item on at least 10 of 13 aligned words.

    Shorter items must match on the same fraction of their words, and items under 8 words must match exactly.
    """
    return benchmark_overlaps(
        *[
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        ]
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups using a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and return the SHA-256 of each document's remaining text."""
    cleaned = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def toxicity_model(
    spark: SparkSession, data_dir: str, documents: DataFrame
) -> ToxicityModel:
    """Fit a toxicity model on the documents, excluding the labels of the 20% holdout set."""
    return fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, toxicity_model(spark, data_dir, documents))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100. ``score`` is the distance."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter("vec_id % 100 = 0"), embeddings
    ).withColumnRenamed("distance", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents according to ``TRAINING_MIX``."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, load them into a content store and return the stored records' metadata."""
    output_path = resolve_output_folder(spark, output_dir)
    warc_dir = files.child(output_path, "warc")
    store = ContentStore(spark, output_path)
    with scratch_scope():
        write_warc(
            build_page_records(
                read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC)
            ),
            warc_dir,
        )
    store.add("pages", read_warc(spark, warc_dir))
    return store.records().select(
        header_field("head", PAGE_ID_FIELD).cast("bigint").alias("page_id"),
        col("content_bytes").alias("payload_bytes"),
        col("content_digest").alias("payload_digest"),
        "record_type",
        header_field("original_head", PAGE_ID_FIELD).cast("bigint").alias("refers_to"),
    )


def balanced_shards(documents: DataFrame) -> DataFrame:
    """Assign documents to 16 shards. The strategy (``law``) balances bytes and gives no ``grown_shard`` guarantee."""
    return assign_shards(documents, n_shards=N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal size, colocating identical texts."""
    return balanced_shards(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
