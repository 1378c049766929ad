"""Run one corpus job on a folder of tables and write the full result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from strongroom.llm.jobs import JOBS
from strongroom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m strongroom.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--sources", required=True, help="the folder with the tables"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.sources).write.parquet(args.out)


if __name__ == "__main__":
    main()
