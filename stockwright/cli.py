"""Run replenishment jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.errors import AnalysisException

from stockwright.jobs import JOBS
from stockwright.session import build_session
from stockwright.settings import Settings
from stockwright.sources.stored import StoredTable
from stockwright.sources.warehouse import Catalog
from stockwright.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockwright").setLevel(logging.INFO)
    try:
        options.command(options)
    except (AnalysisException, OSError, ValueError) as exc:
        print(f"stockwright: {exc}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in sorted(JOBS.items()):
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    settings = _load_settings(options)
    job_params = inspect.signature(job).parameters
    writes_own_output = "output" in job_params
    if writes_own_output and not options.output:
        raise ValueError(f"{options.job} keeps a stored table, so it needs --output")
    trigger_config = Pace(options.every, options.files_per_batch)
    available_kwargs = {"output": options.output, "pace": trigger_config}
    job_kwargs = {
        name: value for name, value in available_kwargs.items() if name in job_params
    }
    location = Catalog(options.database) if options.database else options.input

    result_df = job(build_session(options.master), location, settings, **job_kwargs)
    if options.output and not writes_own_output:
        result_df.write.save(options.output, options.format, header=True)
    else:
        result_df.show(options.rows, truncate=False)


def _describe_table(options: argparse.Namespace) -> None:
    table = StoredTable(build_session(options.master), options.path)
    if not table.exists:
        raise FileNotFoundError(f"nothing has been stored at {options.path}")
    for folder in (
        table.superseded_folders() if options.superseded else table.folders.values()
    ):
        print(folder)


def _load_settings(options: argparse.Namespace) -> Settings:
    config = (
        tomllib.loads(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else {}
    )
    run_date = (
        options.run_date
        or config.get("run_date")
        or datetime.now(options.time_zone).date()
    )
    return Settings.from_dict({**config, "run_date": run_date})


def _parse_time_zone(name: str) -> ZoneInfo:
    try:
        return ZoneInfo(name)
    except ZoneInfoNotFoundError:
        raise argparse.ArgumentTypeError(f"unknown time zone: {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=sorted(JOBS), metavar="JOB")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="folder with one <table>.parquet per source"
    )
    source_group.add_argument(
        "--database", help="catalog database with one table per source"
    )
    run_parser.add_argument(
        "--output", help="folder for the result; without it, the first rows are printed"
    )
    run_parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "csv", "json"],
        help="of a report",
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    run_parser.add_argument(
        "--settings", type=Path, help="TOML file with business parameters"
    )
    run_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="default: the settings file's, else today",
    )
    run_parser.add_argument(
        "--time-zone",
        type=_parse_time_zone,
        default="UTC",
        help="in which 'today' is meant",
    )
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, for example '5 minutes'",
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="most source files in one batch of a stream"
    )

    folders_parser = subparsers.add_parser(
        "folders", help="list the Parquet folders of a stored table"
    )
    folders_parser.set_defaults(command=_describe_table)
    folders_parser.add_argument("path")
    folders_parser.add_argument(
        "--superseded", action="store_true", help="list those that are no longer in use"
    )

    for subparser in (run_parser, folders_parser):
        subparser.add_argument(
            "--master", help="Spark master; default: that of spark-submit"
        )
    return parser
