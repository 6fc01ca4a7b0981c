"""The arguments of every subcommand. A subcommand takes its name and help from its handler."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date

from tallyport.cli import commands
from tallyport.drops.gate import MAX_DEFECT_RATE
from tallyport.functions.schedule import DAILY, DropSchedule
from tallyport.named_queries import discover_queries
from tallyport.plans.compaction import DEFAULT_FILE_BYTES
from tallyport.plans.daily import DATED_TABLE
from tallyport.plans.refresh import RefreshOptions
from tallyport.sources.lake import BRONZE_TABLE


def _format(command: ArgumentParser) -> None:
    command.add_argument(
        "--format", default="parquet", help="any table format of the cluster"
    )


def _lake(command: ArgumentParser) -> None:
    command.add_argument("--lake", required=True, help="path or URI of the lake's root")
    _format(command)


def _landing(command: ArgumentParser) -> None:
    command.add_argument(
        "--landing", required=True, help="folder in which the drops land"
    )
    command.add_argument(
        "--prefix",
        dest="schedule",
        type=DropSchedule,
        default=DAILY,
        metavar="PREFIX",
        help="what a drop's name starts with",
    )


def _drop_dates(command: ArgumentParser) -> None:
    command.add_argument(
        "--first", type=date.fromisoformat, help="first drop date to load"
    )
    command.add_argument(
        "--last", type=date.fromisoformat, help="last drop date to load"
    )


def _publishing(command: ArgumentParser) -> None:
    command.add_argument("--table", help="catalog name under which gold is published")


def _cleaning(command: ArgumentParser) -> None:
    usual = RefreshOptions()
    add = command.add_argument
    add(
        "--rank-error",
        type=float,
        default=usual.rank_error,
        help="0 fills with exact medians",
    )
    add(
        "--max-year",
        type=int,
        default=usual.max_year,
        help="last year that is not in the future",
    )
    add(
        "--retries",
        type=int,
        default=usual.retries,
        help="further attempts after a failure",
    )
    add(
        "--retry-delay",
        type=float,
        default=usual.retry_delay_seconds,
        metavar="SECONDS",
    )


def _showing(command: ArgumentParser) -> None:
    command.add_argument("--rows", type=int, default=20, help="number of rows to show")


def build_parser() -> ArgumentParser:
    """The parser of all subcommands; each sets the ``handler`` that runs it."""
    parser = ArgumentParser(prog="tallyport")
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parser.add_argument("--verbose", action="store_true", help="log each step")
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )

    def add(
        handler: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        purpose = handler.__doc__
        command = subcommands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(handler=handler)
        for add_group in groups:
            add_group(command)
        return command

    refresh = add(commands.refresh, _lake, _publishing, _cleaning)
    refresh.add_argument("source", help="CSV file with a header, or a folder of them")
    refresh.add_argument(
        "--infer-schema", action="store_true", help="costs a pass over the data"
    )
    refresh.add_argument(
        "--multiline", action="store_true", help="values may hold line ends"
    )
    refresh.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )

    daily = add(commands.daily, _lake, _landing, _publishing, _cleaning)
    daily.add_argument("run_date", type=date.fromisoformat, help="YYYY-MM-DD")

    audit = add(commands.audit, _landing, _showing)
    audit.add_argument("first_run", type=date.fromisoformat, help="YYYY-MM-DD")
    audit.add_argument("last_run", type=date.fromisoformat, help="YYYY-MM-DD")

    add(commands.backfill, _lake, _landing, _drop_dates)
    add(commands.validate, _lake, _landing, _drop_dates)
    gate = add(commands.gate, _lake, _landing, _drop_dates)
    gate.add_argument("--max-defective-share", type=float, default=MAX_DEFECT_RATE)
    add(commands.evolve, _lake, _landing, _drop_dates, _showing)
    rebuild = add(commands.rebuild, _lake, _publishing, _cleaning)
    rebuild.add_argument(
        "--source", default=BRONZE_TABLE, help=f"{DATED_TABLE} after a backfill"
    )
    current = add(commands.current, _lake, _landing, _publishing)
    current.add_argument("extract", help="CSV that the drops add to and correct")

    records = add(commands.merge_records, _lake, _landing, _drop_dates)
    gold = add(commands.merge_gold, _lake, _landing, _drop_dates, _publishing)
    for merge in (records, gold):
        merge.add_argument("--extract", help="CSV from which the table starts over")
    add(commands.withdraw, _lake).add_argument(
        "files", nargs="+", help="names of the drops"
    )
    add(commands.merge_history, _lake, _landing, _drop_dates)

    add(commands.fit_fills, _lake)
    stream = add(commands.stream, _lake, _landing)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--parsed", action="store_true", help="drops land as Parquet deliveries"
    )
    stream.add_argument("--files-per-batch", type=int)

    add(commands.kpis, _lake)
    dashboard = add(commands.dashboard, _format, _showing)
    dashboard.add_argument("table", help="catalog name under which gold is published")
    dashboard.add_argument("--country")
    dashboard.add_argument(
        "--lake", help="publish its gold first, if the catalog does not last"
    )
    add(commands.reconcile, _lake)

    compact = add(commands.compact, _lake)
    compact.add_argument(
        "name", nargs="?", default=BRONZE_TABLE, help="table below the root"
    )
    compact.add_argument(
        "--partition-by", nargs="*", help="by default as the table is now"
    )
    compact.add_argument("--file-bytes", type=int, default=DEFAULT_FILE_BYTES)

    intake = add(commands.intake)
    intake.add_argument("landing", help="folder with the extract and the drops")
    intake.add_argument("register", help="CSV of the official country names")
    intake.add_argument("data_dir", help="new folder for the tables")
    intake.add_argument(
        "--unparsed-since",
        type=date.fromisoformat,
        default=date.max,
        help="keep the drops that arrived from this day on as lines, to check their form",
    )

    query = add(commands.query, _showing)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="new folder for the result, as Parquet")

    subcommands.add_parser("queries", help="List the named queries.")
    return parser
