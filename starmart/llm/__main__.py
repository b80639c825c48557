"""Apply a corpus operator to the documents in a data directory and save the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from starmart.llm import queries
from starmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {
        name: job
        for name, job in functions
        if job.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="python -m starmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument(
            "folder",
            help="holds documents.parquet, and labels or benchmark where they are needed",
        )
        subparser.add_argument("target", help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.name](build_session(), args.folder).write.parquet(args.target)


if __name__ == "__main__":
    main()
