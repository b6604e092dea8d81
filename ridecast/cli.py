"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import logging
import signal
import tomllib
import typing
from collections.abc import Sequence
from pathlib import Path

from ridecast.catalog import JOBS, Job
from ridecast.session import build_session
from ridecast.settings import DEFAULTS, Settings

_INTERRUPTED_EXIT_CODE = 130


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or save its result. Ctrl-C and SIGTERM stop a stream gracefully."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    if "config" in options:
        try:
            options["settings"] = load_settings(
                options.pop("config"), options.pop("set")
            )
        except (OSError, TypeError, ValueError) as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ridecast").setLevel(logging.INFO)
    spark = build_session(f"ridecast {job_name}")
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    try:
        result_df = JOBS[job_name](spark, **options)
    except KeyboardInterrupt:
        parser.exit(
            _INTERRUPTED_EXIT_CODE,
            f"{job_name} was stopped; the same output folder resumes it\n",
        )
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="ridecast", description="Spark jobs around a transit travel-time model."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    data_help = "where the input tables lie; of several folders, the first that has a table supplies it"
    parser.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        nargs="+",
        metavar="FOLDER",
        help=data_help,
    )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="a new Parquet table for the result; else its top is shown",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        arg_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
        if name == "output_dir":
            parser.add_argument(
                "--output",
                dest=name,
                required=True,
                metavar="FOLDER",
                help="where the job writes",
            )
        elif name == "settings":
            parser.add_argument(
                "--config", type=Path, metavar="FILE", help="a TOML file of settings"
            )
            parser.add_argument(
                "--set",
                action="append",
                default=[],
                metavar="SECTION.NAME=VALUE",
                help="one setting",
            )
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(arg_type) is list:
            parser.add_argument(flag, nargs="+")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def load_settings(path: Path | None, overrides: Sequence[str] = ()) -> Settings:
    """Apply a TOML file, then overrides, to the defaults. Override values that aren't valid TOML become strings."""
    settings = (
        DEFAULTS.changed(**tomllib.loads(path.read_text(encoding="utf-8")))
        if path
        else DEFAULTS
    )
    return settings.changed(
        **tomllib.loads("\n".join(map(_assignment_to_toml, overrides)))
    )


def _assignment_to_toml(assignment: str) -> str:
    try:
        tomllib.loads(assignment)
    except tomllib.TOMLDecodeError:
        key, _, value = assignment.partition("=")
        return f"{key} = '{value}'"
    return assignment
