"""Run one corpus query over a data folder, and show or write its result."""

import argparse
import inspect
from collections.abc import Sequence

from mailtally.llm.catalog import all_queries
from mailtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries = all_queries()
    parser = argparse.ArgumentParser(
        prog="mailtally.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}:\n  {inspect.getdoc(query)}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="query", help="one of those below"
    )
    parser.add_argument(
        "data_dir", help="the folder of the documents, pages and benchmark tables"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; else a preview is shown"
    )
    args = parser.parse_args(argv)
    result = queries[args.query](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
