"""Tests for effective-dated URL blocklists and allowlists. All hosts are fictitious."""

import random

from ridecast.llm.url_filter import with_blocklist_status
from tests.llm.support import table
from tests.support import at, recorded_plans, collect_sorted_tuples

ENTRIES_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURES_SCHEMA = "number int, url string, fetched_at timestamp_ntz, blocked string"


def test_capture_matches_most_specific_entry_as_of_fetch_time(spark):
    entries = [
        *[("Bad.example", "block", at(10))] * 2,
        ("bad.example.", "remove", at(50)),
        ("bad.example/wiki/", "allow", at(20), at(30)),
        ("http://good.bad.example", "allow", at(0)),
        *[("tied.example", action, at(0)) for action in ("allow", "block", "remove")],
        *[("[::1]", "block", at(0)), (None, "block", at(0)), ("", "block", at(0))],
        *[
            ("example", None, at(0)),
            ("example", "deny", at(0)),
            ("example", "block", None),
        ],
    ]
    cases = [
        ("http://bad.example/", 9.99, False, None),
        ("http://bad.example/", 10, True, "bad.example"),
        ("http://bad.example/", 50, False, None),
        (" HTTPS://user:pw@WWW.Bad.Example.:8080?x=/wiki", 25, True, "bad.example"),
        ("http://bad.example//x/../%77iki/./page#top", 25, False, "bad.example/wiki"),
        ("http://bad.example/wiki/../shop", 25, True, "bad.example"),
        ("http://bad.example/wikipedia%", 25, True, "bad.example"),
        ("http://bad.example/wiki", 30, True, "bad.example"),
        ("good.bad.example/page", 25, False, "good.bad.example"),
        (
            "http://" + "a." * 5000 + "bad.example" + "/a" * 5000,
            25,
            True,
            "bad.example",
        ),
        ("http://notbad.example/bad.example", 25, False, None),
        ("http://bad.example@other.example/", 25, False, None),
        ("http://tied.example", 10**7, True, "tied.example"),
        ("http://[::1]:80/", 0, True, "[::1]"),
        *[
            ("", 25, False, None),
            (None, 25, False, None),
            ("http://bad.example/", None, False, None),
        ],
    ]
    rows = [
        (n, url, None if minute is None else at(minute))
        for n, (url, minute, *_) in enumerate(cases)
    ]
    with recorded_plans() as plans:
        result_df = with_blocklist_status(
            table(spark, CAPTURES_SCHEMA, rows * 2),
            table(spark, ENTRIES_SCHEMA, entries),
        )
        actual = collect_sorted_tuples(
            result_df, "number", "blocked", "pattern", "size"
        )
    assert actual == [
        (n, *case[2:], "extra") for n, case in enumerate(cases) for _ in range(2)
    ]
    assert [
        operator
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
        if operator in "".join(plans)
    ] == []


def test_skewed_host_with_long_history_matches_linear_scan(spark, as_if_large):
    rng = random.Random(0)
    history = {
        rng.randrange(100) ** 2: rng.choice(["block", "allow", "remove"])
        for _ in range(80)
    }
    entries_df = table(
        spark,
        ENTRIES_SCHEMA,
        [("hot.example", action, at(minute)) for minute, action in history.items()],
    )
    fetch_minutes = [*history, *[rng.uniform(-50, 11_000) for _ in range(200)]]
    captures_df = table(
        spark,
        CAPTURES_SCHEMA,
        [
            (n, "http://hot.example/", at(minute))
            for n, minute in enumerate(fetch_minutes)
        ],
    )
    expected_actions = [
        history.get(max((start for start in history if start <= minute), default=None))
        for minute in fetch_minutes
    ]
    result_df = with_blocklist_status(captures_df, entries_df.drop("expires_at"))
    assert collect_sorted_tuples(result_df, "number", "blocked") == [
        (n, action == "block") for n, action in enumerate(expected_actions)
    ]


def test_empty_blocklist_blocks_nothing(spark):
    entries_df = table(spark, ENTRIES_SCHEMA, [])
    assert collect_sorted_tuples(
        with_blocklist_status(
            table(spark, CAPTURES_SCHEMA, [(1, "a.example", at())]), entries_df
        ),
        "blocked",
    ) == [(False,)]
    assert (
        with_blocklist_status(table(spark, CAPTURES_SCHEMA, []), entries_df).count()
        == 0
    )
