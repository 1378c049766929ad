"""Load, test and inspect a raw vault.

The exit status is 1 if a data test fails, and 2 if the arguments, sources or vault are invalid.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from strongroom import commands
from strongroom.functions.hashing import ALGORITHMS
from strongroom.functions.times import parse_lag
from strongroom.quality.checks import DataTestError
from strongroom.session import DEFAULT_THREADS, build_session
from strongroom.sinks.tables import MissingTableError

log = logging.getLogger(__name__)

_TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}
_ALGORITHM = {"type": str.upper, "choices": ALGORITHMS}
_NAMES = {"nargs": "+", "default": (), "metavar": "NAME"}

_OPTIONS = {
    "--base": {"default": "shop", "help": "the vault is the schema <base>_raw_vault"},
    "--location": {"help": "the vault's folder; by default one in Spark's warehouse"},
    "--algorithm": {
        **_ALGORITHM,
        "help": "of all hashes; by default as stored, or MD5",
    },
    "--buckets": {
        "type": int,
        "help": "a fixed number of buckets; by default by size, on append",
    },
    "--threads": {
        "type": int,
        "default": DEFAULT_THREADS,
        "help": "entities loaded at once",
    },
    "--sources": {
        "metavar": "FOLDER",
        "help": "the folder with <source>.parquet tables",
    },
    "--source-schema": {
        "metavar": "SCHEMA",
        "help": "read sources from the catalog instead",
    },
    "--specs": {
        "metavar": "FILE",
        "help": "JSON descriptions to use instead of the shop's",
    },
    "--select": {**_NAMES, "help": "only these entities"},
    "--tag": {**_NAMES, "help": "only entities with one of these tags"},
    "--load-ts": {**_TIME, "help": "the load's time in UTC; by default now"},
    "--run-id": {
        "help": "repeat a stopped run with its id to build only what it lacks"
    },
    "--now": {**_TIME, "help": "the current time in UTC"},
    "--lag": {
        "type": parse_lag,
        "help": "such as '6 hours'; by default each entity's own",
    },
    "--full-refresh": {"action": "store_true", "help": "rebuild even what is fresh"},
    "--since": {**_TIME, "help": "only rows that landed from then on"},
    "--before": {**_TIME, "help": "only rows that landed before then"},
    "--every": {
        "type": parse_lag,
        "help": "keep running, at an interval such as '6 hours'",
    },
    "--integrity": {
        "action": "store_true",
        "help": "also test uniqueness, hashes and hub keys",
    },
    "--like": {
        "default": "%",
        "metavar": "PATTERN",
        "help": "only names that are LIKE this",
    },
    "--rows": {"type": int, "default": 10, "help": "how many rows to show"},
    "--to-base": {"required": True, "help": "the new vault's base"},
    "--to-location": {"help": "the new vault's folder"},
    "--to-algorithm": {**_ALGORITHM, "default": "SHA256", "help": "of the new hashes"},
    "--out": {"metavar": "FOLDER", "help": "a new folder for the whole result"},
    "--ids": {
        "required": True,
        "metavar": "PATH",
        "help": "Parquet with one business key column",
    },
    "tables": {"nargs": "+", "help": "the sources to scan, such as raw_orders"},
    "name": {"help": "a package and one of its jobs, such as marts.order_bridge"},
}

_VAULT = ("--base", "--location", "--algorithm", "--buckets", "--threads")
_SELECTION = ("--select", "--tag")
_FOLDER = ("--sources", "--specs", *_SELECTION)
_SOURCES = (*_FOLDER, "--source-schema")

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "check-sources": (commands.check, _SOURCES),
    "scan": (commands.scan, ("tables", "--sources", "--source-schema")),
    "run": (commands.run, (*_SOURCES, *_VAULT, "--load-ts", "--run-id")),
    "refresh": (
        commands.refresh,
        (*_SOURCES, *_VAULT, "--now", "--lag", "--full-refresh"),
    ),
    "deploy": (commands.deploy, (*_SOURCES, *_VAULT, "--now")),
    "stage": (commands.stage, (*_SOURCES, *_VAULT)),
    "append": (
        commands.append,
        (*_SOURCES, *_VAULT, "--since", "--before", "--load-ts"),
    ),
    "follow": (commands.follow, (*_FOLDER, *_VAULT, "--every")),
    "stream": (commands.stream, (*_FOLDER, *_VAULT, "--every")),
    "test": (commands.test, (*_VAULT, *_SELECTION, "--specs", "--integrity")),
    "list": (commands.list_entities, (*_VAULT, "--like")),
    "preview": (commands.preview, (*_VAULT, *_SELECTION, "--rows")),
    "history": (commands.history, _VAULT),
    "repair": (commands.repair, (*_VAULT, *_SELECTION)),
    "erase": (commands.erase, (*_VAULT, "--ids")),
    "withdraw": (commands.withdraw, (*_SOURCES, *_VAULT, "--since", "--before")),
    "compact": (commands.compact, (*_VAULT, *_SELECTION)),
    "rekey": (
        commands.rekey,
        (*_VAULT, "--to-base", "--to-location", "--to-algorithm", "--out"),
    ),
    "unused-folders": (commands.unused_folders, _VAULT),
    "jobs": (commands.list_jobs, ()),
    "job": (commands.job, ("name", "--sources", *_VAULT, "--rows", "--out")),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="strongroom", description=__doc__)
    parser.set_defaults(source_schema=None)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strongroom").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except DataTestError as exc:
        log.error("tests failed: %s", exc)
        return 1
    except (ValueError, FileNotFoundError, MissingTableError) as exc:
        log.error("%s", exc)
        return 2
    return 0
