"""Run a corpus query on a data folder: `python -m embergrid.llm QUERY --data DATA [--output FOLDER]`."""

import argparse
from collections.abc import Sequence

from embergrid.llm import queries
from embergrid.registry import get_public_functions
from embergrid.session import build_session
from embergrid.sources.tables import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query and write its result to --output, or show the first rows if no output is given."""
    available_queries = get_public_functions(queries)
    parser = argparse.ArgumentParser(prog="embergrid.llm", description=queries.__doc__)
    parser.add_argument("query", choices=available_queries)
    parser.add_argument("--data", required=True, help="the data folder")
    parser.add_argument("--output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    result = available_queries[args.query](build_session(), args.data)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
