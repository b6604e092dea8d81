"""Tests for deduplicating and filtering documents by id, especially when conflicting rows share an id."""

import pytest
from pyspark.sql.functions import expr, lit

from ridecast.llm.decontamination import drop_contaminated
from ridecast.llm.ids import deduplicate_by_id, select_texts_by_id, exclude_documents
from ridecast.llm.mixing import MixtureConfig, filter_to_mixture
from ridecast.llm.neighbours import nearest_neighbours
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, table
from tests.support import collect_sorted_tuples

IDS = range(24)


def test_text_selected_for_duplicate_id_is_independent_of_other_columns(spark):
    df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (n, text, "en")
            for n in IDS
            for text in (None, generate_text(n, 3), generate_text(n, 4))
        ],
    )
    deduplicated = deduplicate_by_id(df, "doc_id").fillna({"text": ""})
    assert collect_sorted_tuples(
        deduplicated, "doc_id", "text"
    ) == collect_sorted_tuples(select_texts_by_id(df))


def test_drops_contaminated_text_sharing_an_id_with_clean_text(spark):
    leaked_text = generate_text(-100, 20)
    df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text) for n in IDS for text in (leaked_text, generate_text(n, 20))],
    )
    result = collect_sorted_tuples(
        drop_contaminated(
            df, table(spark, "item_id bigint, text string", [(0, leaked_text)])
        ),
        "text",
    )
    assert result and (leaked_text,) not in result


def test_drops_zero_weight_source_sharing_an_id_with_weighted_source(spark):
    df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (n, "two words", "en", source)
            for n in IDS
            for source in ("wanted", "unwanted")
        ],
    )
    assert set(
        collect_sorted_tuples(
            filter_to_mixture(df, MixtureConfig(source_weights={"unwanted": 0})),
            "source",
        )
    ) == {("wanted",)}


def test_invalid_vector_does_not_replace_valid_vector_with_same_id(spark):
    rows = [(n, vector) for n in IDS for vector in (None, [0.0, 0.0], [1.0, float(n)])]
    vectors = table(spark, "vec_id bigint, embedding array<float>", rows)
    assert collect_sorted_tuples(
        nearest_neighbours(vectors, vectors, k=1), "query_id", "vec_id"
    ) == [(n, abs(n - 1)) for n in IDS]


@pytest.mark.parametrize("name", ["_salt", "a.b", "a`b"])
def test_skewed_id_preserves_columns_of_any_name_and_type(spark, as_if_large, name):
    extra_columns = [
        lit("extra").alias(name),
        expr("parse_json('[1]') AS tags"),
        expr("map(1, 2) AS counts"),
    ]
    df = spark.range(200).select(
        expr("least(id, 2) AS doc_id"), *extra_columns, lit("words").alias("text")
    )
    result = exclude_documents(df, spark.range(1).toDF("doc_id"))
    assert result.dtypes == df.dtypes and sorted(
        row[:2] for row in result.collect()
    ) == [(1, "extra"), (2, "extra")]


def test_filters_documents_bucketed_by_id_without_shuffling_text(
    spark, as_if_large, out
):
    df = spark.range(100).selectExpr("id AS doc_id", "'words' AS text")
    df.write.bucketBy(4, "doc_id").sortBy("doc_id").saveAsTable(
        "bucketed_documents", path=out
    )
    result = exclude_documents(
        spark.table("bucketed_documents"), spark.range(30).toDF("doc_id")
    )
    assert len(result.collect()) == 70
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
