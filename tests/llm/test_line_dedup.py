"""Boundary tests for line-level deduplication across documents."""

import pytest

from ridecast.llm.line_dedup import drop_repeated_lines
from tests.llm.support import documents
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("plan", [None, "as_if_large"])
def test_drops_all_occurrences_of_lines_reaching_min_documents(spark, request, plan):
    if plan:
        request.getfixturevalue(plan)
    unique_lines = [f"line {n}" for n in range(30_000)]
    texts = [
        "twice\nMenu\ntwice\n\nÉ",
        " menu\r\ntwice\n\né",
        "MENU",
        "\nmenu\n".join(unique_lines) + "\né\n",
        None,
        "",
    ]
    assert collect_sorted_tuples(
        drop_repeated_lines(documents(spark, texts), min_documents=3)
    ) == [
        (0, "twice\ntwice\n\nÉ", 5, 1),
        (1, "twice\n\né", 4, 1),
        (2, "", 1, 1),
        (3, "\n".join(unique_lines) + "\né\n", 60_001, 29_999),
        (4, "", 1, 0),
        (5, "", 1, 0),
    ]


def test_length_is_counted_in_code_points(spark):
    cleaned = drop_repeated_lines(
        documents(spark, ["éé\nabc"] * 2), min_documents=2, min_length=3
    )
    assert collect_sorted_tuples(cleaned, "text") == [("éé",), ("éé",)]


def test_empty_input_returns_empty_result(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
