"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    size,
    spark_partition_id,
)

from ridecast.skew import joins, running
from ridecast.skew.groups import with_surrogate_ids
from ridecast.skew.joins import join_lookup, salted_join
from ridecast.skew.quantiles import Percentile, exact_percentiles
from ridecast.skew.sizing import fits_broadcast
from ridecast.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    append_rows,
    recorded_plans,
    run,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return 600 rows where about half have key 0 and some have a null key."""
    return spark.range(600).selectExpr(
        "id", "nullif(id % 2 * (id % 51), 7) AS key", "nullif(hash(id) % 5, 0) AS x"
    )


def max_hot_key_share(df):
    partition_ids = [
        row.task
        for row in df.withColumn("task", spark_partition_id()).collect()
        if row.key == 0
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(30).selectExpr("int(id) AS key", "id * 10 AS detail")
    assert collect_sorted_tuples(
        join_lookup(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, skewed, as_if_large, uncoalesced
):
    lookup_df = spark.range(30).selectExpr("id AS key", "id * 10 AS detail")
    assert max_hot_key_share(join_lookup(skewed, lookup_df, ["key"])) < 0.6


def test_salting_scales_with_key_frequency_and_preserves_column_pruning(
    spark, data, as_if_large
):
    key_counts = {"cold": 5, "warm": 15, "hot": 300}
    append_rows(
        data,
        "trips",
        [
            dict(trip_id=f"{key}{n}", route_id=key)
            for key in key_counts
            for n in range(key_counts[key])
        ],
    )
    trips_df = read_table(spark, data, "trips")
    salt_counts_df = trips_df.select(
        "route_id", joins._salts_per_key(trips_df, ["route_id"])
    ).distinct()
    assert collect_sorted_tuples(salt_counts_df) == [
        ("cold", 1),
        ("hot", 128),
        ("warm", 8),
    ]
    with recorded_plans() as plans:
        join_lookup(
            trips_df, trips_df.select("route_id").distinct(), ["route_id"], "inner"
        ).select("route_id").collect()
    assert "service_id" not in plans[-1]


def test_small_file_with_large_decoded_size_is_not_broadcast(spark, data):
    append_rows(
        data,
        "runs",
        [run(str(n), params={"note": "long " * 10_000}) for n in range(400)],
    )
    runs_df = read_table(spark, data, "runs")
    assert fits_broadcast(runs_df.select("run_id")) and not fits_broadcast(runs_df)
    assert not fits_broadcast(runs_df.select(explode(sequence(lit(1), lit(5000)))))
    with recorded_plans() as plans:
        join_lookup(runs_df.select("run_id"), runs_df, ["run_id"]).select(
            size("params")
        ).collect()
    assert "Broadcast" not in plans[-1]


def test_running_aggregates_over_split_groups_match_window_functions(
    skewed, as_if_large, uncoalesced
):
    aggregates = {
        "total": running.sum_before(col("x")),
        "overall": running.sum_overall(col("x")),
        "lowest": running.min_before(col("x")),
        "previous": running.last_before(col("x")),
        "successor": running.next_value(col("id")),
    }
    preceding_window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = skewed.selectExpr(
        "*",
        f"coalesce(sum(x) {preceding_window}, 0) AS total",
        "sum(x) OVER (PARTITION BY key) AS overall",
        f"min(x) {preceding_window} AS lowest",
        f"last(x, true) {preceding_window} AS previous",
        "lead(id) OVER (PARTITION BY key ORDER BY id) AS successor",
    )
    result_df = running.with_running(skewed, ["key"], ["id"], aggregates)
    assert_tables_equal(result_df, expected_df)
    assert max_hot_key_share(result_df) < 0.6


def test_surrogate_ids_are_unique_and_deterministic(skewed):
    ids = collect_sorted_tuples(
        with_surrogate_ids(skewed, "fresh", 1000, ["id"]), "fresh", "id"
    )
    assert len(dict(ids)) == 600 and ids[0][0] > 1000
    assert (
        collect_sorted_tuples(
            with_surrogate_ids(skewed.repartition(7), "fresh", 1000, ["id"]),
            "fresh",
            "id",
        )
        == ids
    )


@pytest.mark.parametrize("plan", [None, "as_if_large"])
def test_exact_percentiles_match_numpy(spark, data, request, plan):
    if plan:
        request.getfixturevalue(plan)
    rng = np.random.default_rng(0)
    groups = {
        "single": [4.0],
        "tied": [1.0] * 57 + [2.0] * 3,
        "crowded": 200 + rng.random(200) / 1000,
        "scattered": rng.choice([-1, 0, 1], 200) * 10 ** rng.uniform(-300, 300, 200),
    }
    append_rows(
        data,
        "run_predictions",
        [dict(run_id=name, actual=value) for name in groups for value in groups[name]],
    )
    percentiles = {
        "q1": Percentile(0.25),
        "highest": Percentile(1.0),
        "p95": Percentile(0.95, interpolated=False),
    }
    results = exact_percentiles(
        read_table(spark, data, "run_predictions"),
        ["run_id"],
        col("actual"),
        percentiles,
    ).collect()
    assert len(results) == len(groups)
    for name, n, q1, highest, p95 in results:
        values = groups[name]
        assert (n, highest, p95) == (
            len(values),
            max(values),
            np.percentile(values, 95, method="inverted_cdf"),
        )
        assert q1 == pytest.approx(np.percentile(values, 25), rel=1e-12, abs=0)


@pytest.mark.parametrize("name", ["_SALT", "a.b", "a`b"])
def test_salted_join_preserves_columns_of_any_name_and_type(spark, as_if_large, name):
    extra_columns = [expr("parse_json('[1]') AS tags"), col("id").alias(name)]
    input_df = spark.range(200).select(expr("least(id, 1) AS key"), *extra_columns)
    joined_df = salted_join(
        input_df, spark.range(2).selectExpr("id AS key", "'found' AS _salt_"), ["key"]
    )
    assert joined_df.columns == [*input_df.columns, "_salt_"]
    assert sorted(row[2:] for row in joined_df.collect()) == [
        (n, "found") for n in range(200)
    ]
