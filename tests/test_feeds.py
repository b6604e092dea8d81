"""Tests for GTFS schedule feeds, using synthetic and intentionally malformed files."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from ridecast.plans import feeds
from ridecast.sources.feeds import read_feed_files
from ridecast.sources.tables import read_table
from ridecast.stores.feeds import FeedStore
from tests.conftest import session_options
from tests.support import (
    assert_matches_sql,
    at,
    append_rows,
    recorded_plans,
    collect_sorted_tuples,
    read_output_table,
)

EDGE_CASE_FEED = {
    "agency.txt": "agency_id,agency_name,agency_id\r\n1,First,9\r\n\r\n1,Renamed,9\r\n2,Idle,9\r\nx,Odd,9\r",
    "routes.txt": "\n\nroute_type,route_id,agency_id\n3,203(1)B,1\n3000000000,big,1\n3,lone,NULL\n3,cut\n3,,1",
    "fare_rules.txt": "route_id,fare_id\n203(1)B,f\n203(1)B,f\n203(1)B,g\nnowhere,f\nlone,\n",
    "fare_attributes.txt": "fare_id,price,currency_type\nf,9,EUR\nf,1.5,EUR\ng,1.555,null\n",
    "calendar.txt": (
        "service_id,monday,sunday,start_date,end_date\nweekly,1,yes,20240304,20240318\nlater,1,1,20240311,20240331\n"
        "long,0,1,19900101,20301231\nbackward,1,1,20240304,20240301\nunreal,1,1,20230229,20240301\n"
    ),
    "trips.txt": (
        "trip_id,route_id,service_id\nt1,203(1)B,weekly\nt2,203(1)B,later\nt3,,later\n"
        "t4,lone,unknown\nt1,203(1)B,weekly\n"
    ),
    "stops.txt": "stop_id,stop_lat,stop_lon\na,5,5\na,0,0\nb,0,1\nc,1e3,0\n",
    "stop_times.txt": (
        "trip_id,stop_sequence,stop_id,arrival_time,departure_time\nt1,10,c,1:00:00,1:00:00\nt1,2,a,23:30:00,23:30:00\n"
        "t1,010,b,24:30:00,24:31:00\nt2,1,a,8:00:00,8:00:00\nt2,2,c,8:61:00,\nt3,1,a,8:00:00,8:00:00\nt3,two,b,,\n"
    ),
    "notes.txt": "not, a\nschedule file",
}


def write_feed_files(data, feed_id, contents, minute=0):
    delivery = dict(feed_id=feed_id, delivered_at=at(minute))
    return append_rows(
        data,
        "feed_files",
        [
            dict(delivery, file_name=name, content=text)
            for name, text in contents.items()
        ],
    )


@pytest.fixture
def odd_feeds(data):
    write_feed_files(data, 1, EDGE_CASE_FEED)
    return write_feed_files(
        data,
        2,
        {
            "routes.txt": "",
            "stops.txt": "stop_id\n",
            "trips.txt": "trip_id,route_id\nt1,lone",
        },
    )


@pytest.mark.parametrize(
    "job",
    [
        feeds.feed_duplicate_keys,
        feeds.feed_null_rates,
        feeds.feed_orphan_references,
        feeds.agency_route_directory,
    ],
)
def test_jobs_match_sql_on_edge_case_feeds(spark, odd_feeds, job):
    assert_matches_sql(spark, job, odd_feeds)


def test_duplicate_keys_are_found_without_shuffling_records(spark, odd_feeds):
    with recorded_plans() as plans:
        feeds.feed_duplicate_keys(spark, odd_feeds).collect()
    _, pre_shuffle_plan = plans[0].split("Exchange")
    assert "Generate" not in pre_shuffle_plan


def test_duplicate_keys_are_found_across_rows_of_same_file_excluding_nulls(
    spark, data, uncoalesced
):
    stops_csv = "stop_id,stop_name\na,1\nb,1\r\nb,2\nb,1\n,1\n,1\nNULL,2\nc\nc\n"
    for feed_id in (1, 1, None):
        write_feed_files(
            data,
            feed_id,
            {
                "stops.txt": stops_csv,
                "trips.txt": None,
                "routes.txt": "",
                None: stops_csv,
            },
        )
    write_feed_files(
        data,
        2,
        {
            "stops.txt": "stop_id\na",
            "stop_times.txt": "trip_id,stop_sequence\nt,\nt,\n" + "t,1\n" * 5000,
        },
    )
    write_feed_files(data, 2, {"stops.txt": "stop_name,stop_id\nother,a"}, minute=1)
    assert set(map(tuple, feeds.feed_duplicate_keys(spark, data).collect())) == {
        (1, "stops.txt", "a", 2, 1),
        (1, "stops.txt", "b", 6, 2),
        (None, "stops.txt", "b", 3, 2),
        (2, "stops.txt", "a", 2, 2),
        (2, "stop_times.txt", "t,1", 5000, 1),
    }


def test_route_fares_use_last_record_per_fare(spark, odd_feeds):
    assert set(
        collect_sorted_tuples(
            feeds.route_fares(spark, odd_feeds), "route_id", "fare_id", "price"
        )
    ) == {
        ("203(1)B", "f", Decimal("1.50")),
        ("203(1)B", "g", None),
        ("big", None, None),
        ("lone", None, None),
    }


def test_service_dates_expand_calendars_of_any_length(spark, odd_feeds):
    dates_df = assert_matches_sql(spark, feeds.service_dates, odd_feeds)
    assert collect_sorted_tuples(dates_df.groupBy("service_id").count()) == [
        ("later", 6),
        ("long", 2139),
        ("weekly", 3),
    ]


def test_route_with_two_services_is_counted_once_per_day(spark, odd_feeds):
    daily_counts = collect_sorted_tuples(
        assert_matches_sql(spark, feeds.scheduled_trips_per_day, odd_feeds)
    )
    assert daily_counts[:2] == [
        (1, date(2024, 3, 4), 1, 1, 1),
        (1, date(2024, 3, 11), 3, 1, 2),
    ]


def test_trip_features_handle_times_past_midnight(spark, odd_feeds):
    one_degree_km = pytest.approx(111.19492664)
    assert collect_sorted_tuples(feeds.scheduled_trip_features(spark, odd_feeds)) == [
        (1, "t1", 2, 60.0, one_degree_km, one_degree_km),
        (1, "t2", 2, None, None, None),
        (1, "t3", 1, None, None, None),
    ]


def test_feed_load_casts_types_quarantines_invalid_rows_and_overwrites_feed(
    spark, odd_feeds, out, tmp_path
):
    report = collect_sorted_tuples(feeds.feed_load(spark, odd_feeds, out))
    store = FeedStore(spark, out)
    assert (1, "routes.txt", True, 5, 1, 1, 3, True) in report
    assert (2, "agency.txt", False, 0, 0, 0, 0, False) in report
    assert (1, "t1", 88200, 88260, "b", 10) in collect_sorted_tuples(
        store.table("stop_times.txt")
    )
    assert (1, "routes.txt", 7, "3,cut", "ragged") in collect_sorted_tuples(
        store.quarantine()
    )

    assert collect_sorted_tuples(feeds.feed_load(spark, odd_feeds, out)) == report
    assert read_output_table(spark, out, "feeds/routes").count() == 3

    feeds.feed_load(
        spark,
        write_feed_files(tmp_path / "mended", 1, {"routes.txt": "route_id\nonly"}),
        out,
    )
    assert collect_sorted_tuples(store.table("routes.txt"), "feed_id", "route_id") == [
        (1, "only")
    ]
    assert collect_sorted_tuples(store.table("trips.txt"), "feed_id", "trip_id") == [
        (2, "t1")
    ]
    assert store.quarantine().count() == 0


def test_load_interrupted_before_report_is_not_visible_to_readers(
    spark, data, out, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    feeds.feed_load(
        spark, write_feed_files(data, 1, {"routes.txt": "route_id\nfirst"}), out
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("ridecast.stores.feeds.load_report", raise_interrupted)
        feeds.feed_load(
            spark,
            write_feed_files(
                tmp_path / "second", 1, {"routes.txt": "route_id\nsecond"}
            ),
            out,
        )
    assert collect_sorted_tuples(
        FeedStore(spark, out).table("routes.txt"), "route_id"
    ) == [("first",)]


def test_reads_feeds_from_directories(spark, data):
    Path(data, "7").mkdir(parents=True)
    Path(data, "7", "stops.txt").write_text(
        "stop_id,stop_name\na,Süd\na,Nord\n", encoding="utf-8-sig"
    )
    assert collect_sorted_tuples(feeds.feed_duplicate_keys(spark, data)) == [
        (7, "stops.txt", "a", 2, 2)
    ]


def test_csv_fields_are_unquoted_and_lines_numbered_across_input_splits(
    spark, data, out
):
    route_lines = [
        '\nroute_type,"route_id",route_long_name',
        '3,a,"Quay, ""Old"" Pier"',
        '"3", b ,5" gauge\\',
        '"NULL",c,""',
        *["3,d,Quay, Pier", '3,"",Nowhere', "bus,e,Hill", '3,f,"Quay, Pier'],
    ]
    Path(data).mkdir()
    Path(data, "routes.txt").write_text("\r\n".join(route_lines))
    Path(data, "trips.txt").write_text(
        "route_id,trip_id\n" + "".join(f'a,"t,{n}"\n' for n in range(3000)) + "cut\n"
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert (
            read_feed_files(spark, data).select(spark_partition_id()).distinct().count()
            > 3
        )
        assert collect_sorted_tuples(feeds.schedule_folder_load(spark, data, out)) == [
            (" b ", None, None, '5" gauge\\', 3, 0),
            ("a", None, None, 'Quay, "Old" Pier', 3, 3000),
            ("c", None, None, None, None, 0),
        ]
    assert collect_sorted_tuples(
        read_output_table(spark, out, "schedule/quarantine"),
        "file_name",
        "line_no",
        "reason",
    ) == [
        ("routes.txt", 6, "ragged"),
        ("routes.txt", 7, "missing_key"),
        ("routes.txt", 8, "mistyped"),
        ("routes.txt", 9, "ragged"),
        ("trips.txt", 3002, "ragged"),
    ]
    assert collect_sorted_tuples(
        spark.read.json(f"{out}/schedule/report.json"), "n_read"
    ) == [(7,), (3001,)]
    assert (0, "routes.txt", True, 7, 2, 1, 4, False) in collect_sorted_tuples(
        feeds.feed_load(spark, data, out)
    )


def test_upsert_is_idempotent_and_ignores_older_feed(spark, data, out, tmp_path):
    existing_trips = [
        dict(trip_id=trip_id, route_id="old")
        for trip_id in ("kept", "kept", "same", "moved")
    ]
    append_rows(data, "trips", existing_trips)
    write_feed_files(
        data,
        2,
        {
            "trips.txt": "trip_id,route_id,shape_id\nsame,old,\nmoved,a,1\nmoved,,2\nnew,b,3\nnew,c,x\n,d,4"
        },
    )
    merged = collect_sorted_tuples(feeds.trips_upsert(spark, data, out))
    assert merged == [
        ("kept", "old", None, None, "kept"),
        ("moved", None, None, 2, "updated"),
        ("new", "b", None, 3, "inserted"),
        ("same", "old", None, None, "unchanged"),
    ]
    feeds.trips_upsert(spark, data, out)
    older_feed_dir = write_feed_files(
        tmp_path / "older", 3, {"trips.txt": "trip_id,route_id\nmoved,stale"}, minute=-1
    )
    feeds.trips_upsert(spark, [older_feed_dir, data], out)
    assert collect_sorted_tuples(read_table(spark, out, "trips")) == [
        row[:-1] for row in merged
    ]
    assert collect_sorted_tuples(
        read_output_table(spark, out, "trips_quarantine"), "line_no", "reason"
    ) == [(6, "mistyped"), (7, "missing_key")]


def test_route_endpoints_are_parsed_and_empty_rollup_has_zero_total(spark, data):
    route_names = {
        "7A": " Quay to Hill to Lake ",
        "7b": " to Hill",
        "Z": "Quay To Hill",
        "": None,
    }
    append_rows(
        data,
        "routes",
        [
            dict(route_id=route_id, route_long_name=name)
            for route_id, name in route_names.items()
        ],
    )
    append_rows(data, "trips", [])
    assert ("7A", "7", "A", "Quay", "Hill to Lake") in collect_sorted_tuples(
        assert_matches_sql(spark, feeds.route_endpoints, data)
    )
    assert collect_sorted_tuples(feeds.agency_trip_rollup(spark, data)) == [
        ("total", None, None, 0, 0)
    ]
