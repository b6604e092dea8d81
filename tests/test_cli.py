"""Tests for the command-line interface and settings loading."""

from pathlib import Path

import pytest

from ridecast import cli
from ridecast.catalog import JOBS
from ridecast.settings import Threshold
from tests.support import append_rows, make_snapshot, collect_sorted_tuples

INVALID_OVERRIDES = [
    "training.epoch=3",
    "training.method=magic",
    "monitor.check_minutes=7",
    "monitor.auto_rollback=no",
]


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}`" not in readme] == []


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data FOLDER" in capsys.readouterr().out


def test_job_parameters_map_to_cli_options():
    options = cli.build_parser().parse_args(
        "model_evaluate --data d --output o --model-version 3".split()
    )
    assert (options.output_dir, options.model_version, options.model_name) == (
        "o",
        3,
        None,
    )


def test_overrides_take_precedence_over_settings_file(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        '[training]\nepochs = 9\npatience = 2\n[quality]\npromotion = [{metric = "mape", limit = 12}]\n'
    )
    settings = cli.load_settings(
        path, ["training.epochs=3", "training.model_name=eta_rail"]
    )
    assert (
        settings.training.epochs,
        settings.training.patience,
        settings.training.model_name,
    ) == (3, 2, "eta_rail")
    assert settings.quality.promotion == (Threshold("mape", 12),)


@pytest.mark.parametrize("assignment", INVALID_OVERRIDES)
def test_invalid_overrides_are_rejected(assignment):
    with pytest.raises(ValueError):
        cli.load_settings(None, [assignment])


def test_main_runs_job_with_overrides_and_writes_result(spark, data, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    append_rows(data, "telemetry", [make_snapshot(1, 0, 0.03)])
    cli.main(
        [
            "rollback_checks",
            "--data",
            data,
            "--result",
            out,
            "--set",
            "monitor.max_error_rate=0.02",
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(out)) == [
        (1, "m", "error_rate", True, True)
    ]
