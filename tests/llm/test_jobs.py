"""Integration tests for the corpus jobs and pipeline on the sample datasets."""

import pytest

import corpus_pipeline
from ridecast.llm import jobs, jobs_sql
from ridecast.sources.tables import write_table
from tests.llm.support import documents, generate_text, run_sql, table
from tests.support import (
    assert_tables_equal,
    recorded_plans,
    collect_sorted_tuples,
    find_unscalable_operators,
    read_output_table,
)

JOBS_WITH_SQL = [name.lower() for name in vars(jobs_sql) if not name.startswith("_")]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_with_scalable_plans(spark, medium_data, name):
    with recorded_plans() as plans:
        assert_tables_equal(
            getattr(jobs, name)(spark, medium_data),
            run_sql(medium_data, getattr(jobs_sql, name.upper())),
        )
    assert find_unscalable_operators(plans) == []


def test_toxicity_classifier_is_accurate_on_holdout_set(spark, large_data):
    scored = jobs.toxicity_scores(spark, large_data).join(
        read_output_table(spark, large_data, "labels"), "doc_id"
    )
    held_out = scored.where("held_out").toPandas()
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01


def test_each_pipeline_stage_consumes_previous_stage_output(spark, medium_data, out):
    def query_doc_ids(sql, stage, condition="true"):
        stage_sql = sql.replace(
            "FROM documents", f"FROM '{out}/{stage}.parquet/*.parquet'"
        )
        return set(
            run_sql(medium_data, f"SELECT doc_id FROM ({stage_sql}) WHERE {condition}")[
                0
            ].to_pylist()
        )

    shards = corpus_pipeline.run(spark, medium_data, out).toPandas()
    tables = [read_output_table(spark, medium_data, "documents")]
    tables += [
        read_output_table(spark, out, name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])
    (
        input_ids,
        non_toxic_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        sharded_ids,
    ) = ({row.doc_id for row in df.collect()} for df in tables)
    assert 0.85 * len(input_ids) < len(non_toxic_ids) < 0.97 * len(input_ids)
    assert (
        deduplicated_ids
        == query_doc_ids(jobs_sql.JACCARD_GROUPS, "toxicity", "doc_id = component_id")
        < non_toxic_ids
    )
    assert (
        decontaminated_ids
        == deduplicated_ids
        - query_doc_ids(jobs_sql.BENCHMARK_CONTAMINATION, "near_duplicates")
        < deduplicated_ids
    )
    assert (
        sharded_ids == mixed_ids < decontaminated_ids and shards.shard.nunique() == 16
    )
    assert_tables_equal(
        read_output_table(spark, out, "shards").drop("shard", "slot"),
        read_output_table(spark, out, "mixing"),
    )


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(spark, data, out):
    texts = [
        generate_text(0, 300),
        generate_text(0, 299),
        None,
        "",
        f"{generate_text(1, 30_000)} {generate_text(2, 20)}",
    ]
    texts += [generate_text(n, 5) for n in range(3, 13)]
    tables = {
        "documents": documents(spark, texts, (5, "another text under the same id")),
        "labels": table(spark, "doc_id bigint, toxic int", [(0, None)]),
        "benchmark": table(
            spark, "item_id bigint, text string", [(0, generate_text(2, 20))]
        ),
    }
    for name, df in tables.items():
        write_table(df, data, name)
    shards = corpus_pipeline.run(spark, data, out)
    decontaminated = read_output_table(spark, out, "decontamination")
    mixed = read_output_table(spark, out, "mixing")
    assert collect_sorted_tuples(decontaminated, "doc_id", "size") == [
        (n, "extra") for n in range(len(texts)) if n not in (1, 4)
    ]
    assert (
        mixed.dtypes == tables["documents"].dtypes
        and collect_sorted_tuples(shards, "doc_id")
        == collect_sorted_tuples(mixed, "doc_id")
        != []
    )
