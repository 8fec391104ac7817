"""Run a corpus query from the command line: `python -m skytally.llm NAME --data-dir FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from skytally.llm import queries
from skytally.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query and write its result as Parquet to a new directory."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="skytally.llm",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with the corpus tables"
    )
    parser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        get_or_create_session(f"skytally {args.name}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
