"""Run a predefined query on a corpus directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wattledger.llm.queries import QUERIES
from wattledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="wattledger.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name",
        choices=queries_by_name,
        metavar="name",
        help="one of those listed below",
    )
    parser.add_argument("source", help="a folder of <table>.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[args.name](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
