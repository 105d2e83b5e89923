"""CLI argument parsing, command dispatch and result output."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import functions as F

from starloom.catalog import get_named_queries
from starloom.cli import commands
from starloom.plans.refresh import STEPS
from starloom.plans.report import LoadReport
from starloom.session import build_session

_ARGUMENTS_BY_COMMAND = {
    commands.refresh: "warehouse delivery --name --load-time --stop-after",
    commands.resume: "warehouse --name --stop-after",
    commands.setup: "warehouse --name",
    commands.load_bronze: "warehouse delivery --name",
    commands.load_silver: "warehouse --name --load-time",
    commands.check: "warehouse --name --load-time --findings --output",
    commands.publish: "warehouse --name --output",
    commands.stale: "warehouse --name",
    commands.republish: "warehouse --name --output",
    commands.release: "warehouse delivery day --load-time --output",
    commands.erase: "warehouse day --name --load-time",
    commands.check_star: "warehouse --name --output",
    commands.upsert_customers: "warehouse rows --batch",
    commands.merge_products: "warehouse rows --batch",
    commands.store_sales: "warehouse rows --months --load-time",
    commands.merge_resends: "warehouse rows --batch --load-time",
    commands.key_sales: "warehouse rows --batch",
    commands.stream: "warehouse job inbox --name --every --output",
    commands.compact: "warehouse job",
    commands.sql: "warehouse statement --name --output",
    commands.retired: "warehouse --name",
    commands.run: "query source --set --output",
}


def _get_argument_specs() -> dict[str, dict[str, Any]]:
    return {
        "warehouse": {"help": "folder that holds the warehouse"},
        "delivery": {"help": "folder that holds the CSV files of the six feeds"},
        "day": {"type": date.fromisoformat, "help": "a date such as 2025-12-31"},
        "rows": {"help": "Parquet file or folder of raw rows"},
        "job": {"choices": commands.STREAM_JOBS},
        "inbox": {"help": "folder in which Parquet files of raw rows arrive"},
        "statement": {"help": "for example: SELECT count(*) FROM gold.fact_sales"},
        "query": {
            "choices": get_named_queries(),
            "metavar": "query",
            "help": "see `list`",
        },
        "source": {
            "help": "a warehouse, or a folder with one <table>.parquet per source table"
        },
        "--name": {"default": "", "help": "prefix of the warehouse's three databases"},
        "--load-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "ISO time to stamp rows with and to judge dates by (default: now)",
        },
        "--stop-after": {
            "choices": STEPS,
            "default": STEPS[-1],
            "metavar": "LAYER.TABLE",
        },
        "--findings": {"help": "write the rows of every check below this folder"},
        "--batch": {
            "type": int,
            "required": True,
            "help": "one per batch; a rerun keeps it",
        },
        "--months": {
            "type": date.fromisoformat,
            "nargs": 2,
            "metavar": ("FIRST_DAY", "LAST_DAY"),
        },
        "--every": {
            "help": "keep running, with a batch at this interval, such as '5 minutes'"
        },
        "--set": {
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "a parameter of the query, such as as_of=2026-06-30",
        },
        "--output": {
            "help": "write all rows to this new Parquet folder instead of showing some"
        },
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="A sales warehouse on Spark."
    )
    parser.add_argument(
        "--local", action="store_true", help="tune Spark for this one machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    arg_specs = _get_argument_specs()
    for command, arg_names in _ARGUMENTS_BY_COMMAND.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command, output=None)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 if a table was not loaded, or 2 for invalid input."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = build_session("local[*]" if args.local else None)
    try:
        result = args.command(spark, args)
    except (FileNotFoundError, ValueError) as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 2
    if isinstance(result, LoadReport):
        result.to_frame(spark).withColumn("seconds", F.round("seconds", 1)).show(
            truncate=False
        )
        print(f"finished in {result.seconds:.1f} s")
        return 0 if result.succeeded else 1
    if isinstance(result, str):
        print(result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0
