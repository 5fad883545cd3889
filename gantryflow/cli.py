"""The command line. Settings and cluster options are passed as ``--conf name=value``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gantryflow.catalog import entry_points
from gantryflow.jobs.database_export import export_task_results
from gantryflow.jobs.publishing import (
    PublishError,
    prepare_tables,
    publish_results,
    resolve_destination,
)
from gantryflow.jobs.runner import run_open_tasks, run_task
from gantryflow.session import build_session
from gantryflow.sources.database import Database
from gantryflow.sources.tables import MissingColumnError
from gantryflow.sources.tasks import TaskError
from gantryflow.streaming.listings import follow_watchlist_file


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gantryflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe everything that 'run' can run")

    def add_command(
        name: str, help_text: str, needs_out: bool = True
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text)
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--out", required=needs_out, help="the folder for stored tables"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="NAME=VALUE"
        )
        return subparser

    task_cmd = add_command("task", "run one task request")
    task_cmd.add_argument("task_id", type=int)
    task_cmd.add_argument(
        "--export", action="store_true", help="copy its rows to the database"
    )
    tasks_cmd = add_command(
        "tasks", "run all open task requests, resuming an earlier run in --out"
    )
    tasks_cmd.add_argument(
        "--export", action="store_true", help="fill the result tables too"
    )
    add_command(
        "listings", "follow the watch-list file and keep the history of its listings"
    )
    run_cmd = add_command(
        "run", "run a report, job, model or live job by name", needs_out=False
    )
    run_cmd.add_argument("name", choices=entry_points(), metavar="name")
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Execute a parsed command and return its result."""
    if args.command == "tasks":
        ledger = run_open_tasks(spark, args.data, args.out)
        if args.export:
            destination = resolve_destination(spark, args.out)
            prepare_tables(destination)
            publish_results(destination, args.out, ledger)
        return ledger
    if args.command == "listings":
        return follow_watchlist_file(spark, args.data, args.out)
    if args.command == "task":
        result = run_task(spark, args.data, args.out, args.task_id)
        if args.export:
            export_task_results(Database.from_settings(spark), args.out, args.task_id)
        return result
    function = entry_points()[args.name]
    accepts_out_dir = "out_dir" in inspect.signature(function).parameters
    return function(
        spark, args.data, **({"out_dir": args.out} if accepts_out_dir else {})
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 on a task, input or publish error."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in entry_points().items():
            print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")
        return 0
    conf = dict(pair.split("=", 1) for pair in args.conf)
    try:
        result = execute(build_session(f"gantryflow {args.command}", conf), args)
    except (TaskError, MissingColumnError, PublishError, FileNotFoundError) as error:
        print(f"gantryflow: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)
    return 0
