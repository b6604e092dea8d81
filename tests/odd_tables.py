"""Generators for small edge-case input tables. All data is synthetic and intentionally dirty.

Values are sampled from short lists so that ties, duplicates, nulls and boundary values are common. The tables
satisfy only the invariants the jobs rely on: required columns are non-null, and rows sharing an ID are identical.
"""

import random
from pathlib import Path

from ridecast.sources.feeds import FEED_FILES
from tests.support import INF, NAN, at, append_rows

MODELS = ["eta_core", "eta_core", "eta_rail", "Eta_core", ""]
ROUTES = ["1A", "1A", "1a", "1A ", "2(1)B", "Z", "", "é", "😀", "￮"]
RUNS = [f"run{number}" for number in range(24)]
INVALID_NUMBERS = [None, NAN, INF, -INF]

_FIELD_TEXTS = {
    "text": (["a", "b", "c"], ["A", "a ", "null", "é"]),
    "int": (["1", "2", "3", "02"], ["-1", "+1", "2147483648", "1.0", "３"]),
    "bigint": (["1", "2", "01"], ["-0", "9223372036854775808", "x", " 1"]),
    "number": (["5.5", "-0.25", "90", "179.9"], ["1e3", ".5", "5."]),
    "price": (["1", "2.5", "99999999.99"], ["1.555", "-1", "123456789"]),
    "flag": (["1", "1", "0"], ["true", "01", "1 "]),
    "date": (
        ["20240226", "20240304", "20240331"],
        ["20230229", "2024-03-04", "20241301"],
    ),
    "time": (["8:00:00", "08:30:15", "25:10:00"], ["8:60:00", "8:00", "100:00:00"]),
}
_FEATURE_TEXTS = (
    ["10", "2.5", "0", "-3", "1.25e1", "3e9"],
    [None, "", " 7", "1,2", "NaN", "01", "1e999", "1\n"],
)
_REQUEST_TIMES = [
    "2024-03-10T02:30:00",
    "2024-03-10T02:30:00.123456Z",
    "2024-03-03T23:59:59-18:00",
    "1500-02-28T00:00:00+00:30",
    "2024-02-30T00:00:00Z",
    "2024-03-04 08:00:00",
    "",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all input tables to ``data_dir``, splitting each across two Parquet files."""
    draw = _RandomDataGenerator(seed)
    for generate_rows in _TABLE_GENERATORS:
        rows = generate_rows(draw)
        draw.shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            append_rows(data_dir, generate_rows.__name__.lstrip("_"), file_rows)
    return str(data_dir)


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values, edge_cases=(None,), odd_share=0.15):
        return self.choice(edge_cases if self.random() < odd_share else common_values)

    def number(self, *common_values):
        return self.mostly(common_values, INVALID_NUMBERS)

    def moment(self, *minutes):
        """Return a timestamp at one of the minute offsets, occasionally jittered by one microsecond."""
        return at(self.choice(minutes) + self.mostly([0], [-1, 1]) / 60e6)

    def entries(self, choices_by_key):
        return self.mostly(
            [
                {
                    key: self.mostly(values)
                    for key, values in choices_by_key.items()
                    if self.random() < 0.85
                }
            ]
        )

    def with_copies(self, rows):
        """Return the rows plus duplicates of a random sample and many duplicates of the first row."""
        return rows + self.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)


def _feed_files(draw):
    def make_csv(columns):
        header = [name for name in columns if draw.random() < 0.95] + draw.sample(
            ["extra", *columns], 1
        )
        draw.shuffle(header)
        lines = [",".join(header)]
        for _ in range(draw.choice([0, 8, 15, 15])):
            field_choices = [
                _FIELD_TEXTS[columns[name].name if name in columns else "text"]
                for name in header
            ]
            line = ",".join(
                draw.mostly(common_values, [*edge_cases, "", "NULL"], 0.08)
                for common_values, edge_cases in field_choices
            )
            lines.append(
                draw.mostly([line], ["", f"{line},", line[: len(line) // 2], lines[-1]])
            )
        newline = draw.choice(["\n", "\r\n"])
        return draw.mostly(
            [
                draw.choice(["", newline])
                + newline.join(lines)
                + draw.choice(["", newline, "\r"])
            ],
            [""],
        )

    return [
        dict(
            feed_id=feed_id,
            file_name=name,
            delivered_at=at(feed_id % 2),
            content=make_csv(columns),
        )
        for feed_id in range(-1, 6)
        for name, columns in [
            *FEED_FILES.items(),
            ("Routes.txt", FEED_FILES["routes.txt"]),
        ]
        if draw.random() < 0.9
    ]


def _routes(draw):
    route_names = [
        "Quay to Hill",
        " Quay  to Hill to Lake ",
        " to ",
        "Quay To Hill",
        "\tQuay to  ",
        "",
    ]
    return [
        dict(
            route_id=route_id,
            agency_id=draw.mostly([1, 2]),
            route_long_name=draw.mostly(route_names),
            route_type=draw.mostly([3, 11, 700, -1]),
        )
        for route_id in ["1A", "1a", "2(1)B", "Z", "", "😀", "a", "unused\n"]
    ]


def _trips(draw):
    trip_ids = ["a", "b", "", *map(str, range(40))]
    rows = [
        dict(trip_id=trip_id, route_id=draw.mostly(ROUTES), shape_id=draw.mostly([1]))
        for trip_id in trip_ids
    ]
    return draw.with_copies(rows)


def _trip_records(draw):
    rows = [
        dict(
            record_id=record_id,
            route_id=draw.mostly(ROUTES),
            stop_id=draw.mostly(ROUTES),
            direction_id=draw.mostly([0, 1, 10, 2, -1]),
            observed_at=draw.mostly([draw.moment(0, 8790, 1440)]),
            distance=draw.number(-1.0, 0.0, 1.0, 12.3, 50.0, 50.5),
            speed=draw.number(0.0, 18.0, 31.7),
            passenger_count=draw.mostly([0, 1, 20, 100, 101]),
            travel_time=draw.number(0.0, 5.0, 23.4, 60.0, 240.0),
        )
        for record_id in range(-20, 130)
    ]
    return draw.with_copies(rows)


def _api_requests(draw):
    def make_features():
        inclusion_probs = dict(
            distance=0.95,
            speed=0.95,
            passenger_count=0.95,
            day_of_week=0.6,
            hour_of_day=0.6,
            hour=0.2,
        )
        return {
            key: draw.mostly(*_FEATURE_TEXTS, 0.05)
            for key, prob in inclusion_probs.items()
            if draw.random() < prob
        }

    def make_request(request_id, received_at, caller_id):
        return dict(
            request_id=request_id,
            received_at=received_at,
            logged_at=received_at + (draw.moment(0, 0, 60) - at(0)),
            model_name=draw.choice([*MODELS, "unregistered"]),
            worker_id=draw.choice([1, 1, 2, -3]),
            caller_id=caller_id,
            route_id=draw.mostly(ROUTES, odd_share=0.03),
            stop_id=draw.mostly(ROUTES, odd_share=0.03),
            request_time=draw.mostly(_REQUEST_TIMES, odd_share=0.03),
            features=draw.mostly([make_features()], [None, {}], 0.05),
            latency_ms=draw.number(-1.0, 0.0, 5.0, 99.9, 100.0, 200.0, 200.1, 1e6),
            failed=draw.random() < 0.05,
        )

    background_requests = [
        make_request(
            n, draw.moment(-5, 0, 5, 20, 60, 720, 8790), draw.mostly([-1, 0, 7])
        )
        for n in range(-9, 120)
    ]
    return draw.with_copies(
        background_requests
        + [make_request(n, draw.moment(10.2, 10.5), 7) for n in range(200, 304)]
    )


def _telemetry(draw):
    def make_snapshot(snapshot_id, checked_at):
        return dict(
            snapshot_id=snapshot_id,
            instance_id=draw.choice([1, 2]),
            model_name=draw.choice([*MODELS, "unregistered"]),
            checked_at=checked_at,
            measured_at=draw.mostly([checked_at - (draw.moment(-1, 0, 60) - at(0))]),
            error_rate=draw.number(0.0, 0.05, 0.051),
            latency_p95=draw.number(20.0, 200.0, 200.5),
            request_count=draw.mostly([99, 100, 500]),
        )

    return draw.with_copies(
        [make_snapshot(n, draw.moment(*range(-40, 300, 30))) for n in range(-9, 240)]
    )


def _runs(draw):
    tags = {
        "group": ["control", "treatment", "control", "treatment", "Control"],
        "model_name": [*MODELS, "new"],
        "model_version": ["1", "01"],
        "model_type": ["dense"],
    }
    return [
        dict(
            run_id=run_id,
            experiment_id=draw.choice([1, 1, 2, -5]),
            experiment_name=draw.choice(["a", "a_evaluation", "b", "", "_evaluation"]),
            run_name=draw.mostly(["", " ", "named"]),
            status=draw.choice(["FINISHED", "FINISHED", "RUNNING", "finished"]),
            start_time=draw.choice([-1, 0, 1710037800999]),
            end_time=draw.mostly([-1, 1710037801000]),
            params=draw.entries({"epochs": ["5", ""], "Z": ["1"]}),
            tags=draw.entries(tags),
        )
        for run_id in RUNS[1:]
    ]


def _run_logs(draw):
    def make_log_entry(log_id, run_id, kind, name):
        return dict(
            log_id=log_id,
            run_id=run_id,
            kind=kind,
            name=name,
            metric_value=draw.number(0.8, 5.0, 7.0, -2.0),
            text_value=draw.mostly(["5", "KILLED", ""]),
            step=draw.mostly(range(-2, 14)),
            logged_at=draw.moment(0, 1, 8790),
        )

    kinds = ["metric"] * 4 + ["param", "tag", "end"]
    names = ["mae", "rmse", "r2", "MAE", "epochs", "group", ""]
    mixed_logs = [
        make_log_entry(n, draw.choice(RUNS), draw.choice(kinds), draw.mostly(names))
        for n in range(-9, 250)
    ]
    return draw.with_copies(
        mixed_logs
        + [
            make_log_entry(n, draw.choice(RUNS[:5]), "metric", "val_loss")
            for n in range(300, 380)
        ]
    )


def _run_predictions(draw):
    return [
        dict(
            prediction_id=f"p{number}",
            run_id=draw.mostly(RUNS[:8], RUNS),
            route_id=draw.mostly([*ROUTES, "x", "y", "z"]),
            predicted_at=draw.moment(0, 1440, 8790),
            predicted=draw.number(-0.25, 3.0, 20.5, 21.75),
            actual=draw.mostly([0.0, 3.0, 20.0, 22.125, 4096.0], INVALID_NUMBERS, 0.3),
        )
        for number in range(300)
    ]


def _feedback(draw):
    rows = [
        dict(
            feedback_id=feedback_id,
            prediction_id=draw.mostly(
                [f"p{number}" for number in range(60)], [None, "", "P1", "p1 "]
            ),
            actual_value=draw.number(0.0, -1.0, 20.0, 25.5),
            received_at=draw.moment(0, 1440, 2880, 8790),
        )
        for feedback_id in range(-9, 150)
    ]
    return draw.with_copies(rows)


def _registry_events(draw):
    return [
        dict(
            event_id=event_id,
            model_name=draw.choice([*MODELS, "unserved"]),
            version=draw.choice([0, 1, 2, 9, 10]),
            stage=draw.choice(
                [
                    "None",
                    "Staging",
                    "Production",
                    "Production",
                    "Archived",
                    "Archived",
                    "production",
                ]
            ),
            changed_at=draw.moment(-60, -5, 0, 5, 20),
            run_id=draw.mostly(RUNS[:12]),
        )
        for event_id in range(-9, 70)
    ]


def _model_weights(draw):
    def sample_gaussian(count):
        return [draw.gauss(0, 0.3) for _ in range(count)]

    return [
        dict(
            model_name=model_name,
            version=version,
            scaler_mean=draw.mostly([sample_gaussian(4)]),
            scaler_std=draw.mostly([[2.0, 0.0, 1.0, 3.0]]),
            layers=[
                {
                    "weights": [sample_gaussian(n_outputs) for _ in range(n_inputs)],
                    "bias": sample_gaussian(n_outputs),
                }
                for n_inputs, n_outputs in ((4, 64), (64, 32), (32, 1))
            ],
        )
        for model_name in ("eta_core", "eta_rail", "unregistered")
        for version in draw.sample([0, 1, 2, 9, 10], 4)
    ]


_TABLE_GENERATORS = (
    _feed_files,
    _routes,
    _trips,
    _trip_records,
    _api_requests,
    _telemetry,
    _runs,
    _run_logs,
    _run_predictions,
    _feedback,
    _registry_events,
    _model_weights,
)
