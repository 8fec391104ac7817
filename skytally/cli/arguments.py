"""The commands' arguments, each defined once."""

import argparse
import datetime
from collections.abc import Callable, Sequence

from skytally.cli import commands
from skytally.landing.land import MODES
from skytally.loads.loaders import LOADERS
from skytally.months import FIRST_DAY_AFTER_HISTORY
from skytally.registry import get_queries_by_name

_ARGUMENTS = {
    "name": {
        "choices": get_queries_by_name(),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "job": {"choices": commands.STREAMS},
    "--downloads": {
        "help": "folder with the monthly ZIP archives, airlines.csv and airports.csv"
    },
    "--raw-root": {"help": "folder or bucket that holds raw/"},
    "--data-dir": {"help": "folder of typed Parquet tables"},
    "--inbox": {"help": "folder in which Parquet files of flights arrive"},
    "--model": {"help": "folder of the saved model"},
    "--output": {"help": "folder to write to"},
    "--year": {"type": int},
    "--month": {"type": int, "choices": range(1, 13), "metavar": "MONTH"},
    "--cutoff": {
        "type": datetime.date.fromisoformat,
        "default": FIRST_DAY_AFTER_HISTORY,
        "metavar": "YYYY-MM-DD",
    },
    "--mode": {
        "choices": MODES,
        "default": "all",
        "help": "'month' needs --year and --month",
    },
    "--strict": {
        "action": "store_true",
        "help": "change nothing if a download failed or a month is missing",
    },
    "--reissued": {
        "action": "store_true",
        "help": "the month is a second edition and beats the first",
    },
    "--all-columns": {
        "action": "store_true",
        "help": "also keep undeclared columns, with inferred types",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes', instead of stopping when done"
    },
    "--dataset": {
        "help": "a folder (with a slash), a catalog database, or a connector's dataset"
    },
    "--staging": {
        "help": "folder for intermediate results; spark.checkpoint.dir by default"
    },
    "--format": {
        "default": "parquet",
        "help": "parquet, orc, json, or a connector such as bigquery",
    },
    "--option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "help": "a connector's option and its value",
    },
    "--layout": {
        "choices": LOADERS,
        "default": "append",
        "help": "how monthly files enter the tables",
    },
    "--preview": {
        "action": "store_true",
        "help": "show the newest rows of each table afterwards",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """A parser whose result has the command's function in `run`."""
    parser = argparse.ArgumentParser(
        prog="skytally", description="Airline on-time reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        run: Callable,
        required: Sequence[str],
        optional: Sequence[str] = (),
        epilog: str | None = None,
    ) -> None:
        subparser = subparsers.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=run)
        for argument in [*required, *optional]:
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = (
                argument in required
            )

    month = ["--year", "--month"]
    places = ["--raw-root", "--dataset"]
    writing = ["--staging", "--format", "--option"]
    loading = [*writing, "--layout", "--preview"]
    listing = "\n".join(
        f"  {name}\n      {query.__doc__}"
        for name, query in get_queries_by_name().items()
    )

    add(commands.backfill, ["--downloads", *places], [*loading, "--strict"])
    add(commands.monthly_run, [*month, "--downloads", *places], [*loading, "--strict"])
    add(commands.sync, ["--downloads", *places], writing)
    add(commands.land, ["--downloads", "--raw-root"], ["--mode", *month, "--strict"])
    add(commands.check_month, [*month, "--raw-root"])
    add(commands.refresh_history, places, loading)
    add(commands.load_month, [*month, *places], loading)
    add(commands.catch_up, places, [*writing, "--preview"])
    add(commands.withdraw_month, [*month, *places], ["--format", "--preview"])
    add(commands.restate, ["--downloads", *places], [*writing, "--layout"])
    add(commands.convert, ["--raw-root", "--data-dir"], ["--all-columns"])
    add(commands.upsert_flights, [*month, "--raw-root", "--output"], ["--reissued"])
    add(commands.audit_raw_zone, ["--raw-root", "--output"])
    add(commands.watch, ["--raw-root", "--output"], ["--every"])
    add(commands.stream, ["job", "--inbox", "--output"], ["--raw-root", "--every"])
    add(commands.train, ["--data-dir", "--model"], ["--cutoff"])
    add(commands.score, ["--data-dir", "--model", "--output"], ["--cutoff"])
    add(
        commands.query,
        ["name", "--data-dir"],
        ["--output"],
        epilog=f"queries:\n{listing}",
    )
    return parser
