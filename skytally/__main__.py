"""CLI entry point. Run with `python -m skytally` or pass this script to `spark-submit`."""

import logging
from collections.abc import Sequence

from skytally.cli.arguments import build_parser
from skytally.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.run(get_or_create_session(f"skytally {args.command}"), args)


if __name__ == "__main__":
    main()
