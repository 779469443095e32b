"""CLI argument definitions and help text."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from bayledger.cli import commands
from bayledger.jobs.resumable import DEFAULT_CHUNKS
from bayledger.plans.catalog import QUERIES
from bayledger.reports.catalog import REPORTS
from bayledger.reports.dashboard import ALL_STATUSES, STATUS_FILTERS
from bayledger.streaming.catalog import STREAMS
from bayledger.streaming.inboxes import BATCH_BYTES


def _add_warehouse_args(command: ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--warehouse", required=required, help="the warehouse's folder"
    )
    command.add_argument("--database", help="the warehouse's name in Spark's catalog")


def _add_connection_args(command: ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--url", required=required, help="JDBC URL of a relational database"
    )
    command.add_argument(
        "--properties",
        help="JSON file of connection properties, such as user and password",
    )


def _add_storage_args(command: ArgumentParser) -> None:
    _add_warehouse_args(command, required=False)
    _add_connection_args(command, required=False)


def _add_lookup_args(command: ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--lookup",
        required=required,
        help="CSV file of parking_lot_section and zone_name",
    )


def _add_time_format_args(command: ArgumentParser) -> None:
    formats_help = "a Spark datetime pattern, iso (the default) or iso-t; repeat it to have several tried in order"
    command.add_argument(
        "--time-pattern",
        action="append",
        help=f"format of the event times in CSV files: {formats_help}",
    )


def _add_feed_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--events", required=True, help="sensor CSV file, or a folder of them"
    )
    _add_time_format_args(command)
    _add_lookup_args(command)


def _add_filter_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--zone",
        action="append",
        help="a zone to include; may be repeated, and the default is all",
    )
    command.add_argument("--status", choices=STATUS_FILTERS, default=ALL_STATUSES)


def _add_landing_load_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--data", required=True, help="folder of landed Parquet tables"
    )
    mode = command.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict",
        action="store_true",
        help="refuse the load if a quality check finds anything",
    )
    mode.add_argument(
        "--gated",
        action="store_true",
        help="hold back each delivery in which a check finds anything",
    )
    mode.add_argument(
        "--reviewed",
        action="store_true",
        help="leave previews and reports beside the tables",
    )
    mode.add_argument(
        "--load-id",
        help="load in chunks under this name; the same command resumes after a stop",
    )
    command.add_argument(
        "--chunks",
        type=int,
        default=DEFAULT_CHUNKS,
        help="number of chunks for --load-id",
    )


def _add_stream_args(command: ArgumentParser) -> None:
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--inbox",
        action="append",
        required=True,
        help="folder to watch; a second one for resends",
    )
    command.add_argument(
        "--folder", required=True, help="folder of the job's checkpoint and tables"
    )
    command.add_argument(
        "--every", help="keep running, with a batch at an interval such as '5 minutes'"
    )
    command.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="most input for one micro-batch",
    )
    _add_time_format_args(command)
    _add_warehouse_args(command, required=False)
    _add_lookup_args(command, required=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="bayledger",
        description="Load, keep up and query a parking-occupancy warehouse.",
    )
    subcommands = parser.add_subparsers(dest="command", required=True)
    subcommands.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: commands.Command, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_group in groups:
            add_group(command)
        command.add_argument(
            "--out",
            help="store the results as Parquet below this folder instead of printing them",
        )
        command.add_argument(
            "--rows", type=int, default=30, help="rows to print of each result"
        )
        command.set_defaults(run=handler)
        return command

    command = add_command(
        "load", commands.run_load, _add_warehouse_args, _add_feed_args
    )
    command.add_argument(
        "--zones", required=True, help="capacity CSV file, or a folder of them"
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="refuse the load if a quality check finds anything",
    )
    add_command(
        "load-tables",
        commands.run_load_tables,
        _add_warehouse_args,
        _add_landing_load_args,
    )
    add_command("append", commands.run_append, _add_warehouse_args, _add_feed_args)
    command = add_command("releases", commands.run_releases, _add_warehouse_args)
    command.add_argument(
        "--lists", required=True, help="Parquet table of dated capacity lists"
    )
    command = add_command("archive", commands.run_archive, _add_warehouse_args)
    command.add_argument(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="facts older than this time move",
    )
    add_command("arrange", commands.run_arrange, _add_warehouse_args)
    add_command(
        "backfill", commands.run_backfill, _add_warehouse_args, _add_lookup_args
    )
    command = add_command("correct", commands.run_correct)
    command.add_argument(
        "--folder",
        required=True,
        help="folder of the stored readings and their summary",
    )
    command.add_argument(
        "--resends", required=True, help="Parquet table of resent readings"
    )
    command.add_argument(
        "--start-from", help="Parquet table of sensor events to start over from"
    )
    add_command("stream", commands.run_stream, _add_stream_args)
    command = add_command("export", commands.run_export, _add_storage_args)
    command.add_argument("--to", required=True, help="folder for the four exports")
    add_command("copy", commands.run_copy, _add_warehouse_args, _add_connection_args)
    add_command(
        "dashboard", commands.run_dashboard, _add_storage_args, _add_filter_args
    )
    command = add_command(
        "facts", commands.run_facts, _add_warehouse_args, _add_filter_args
    )
    command.add_argument(
        "--since", type=datetime.fromisoformat, help="first time to include"
    )
    command.add_argument(
        "--until", type=datetime.fromisoformat, help="first time to leave out"
    )
    command.add_argument(
        "--peak",
        action=BooleanOptionalAction,
        help="only peak hours, or only the others",
    )
    command = add_command("report", commands.run_report, _add_storage_args)
    command.add_argument("names", nargs="+", choices=REPORTS)
    command = add_command("sql", commands.run_sql, _add_storage_args)
    command.add_argument("statement")
    command = add_command("query", commands.run_query)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command list"
    )
    command.add_argument(
        "--data", required=True, help="folder of landed Parquet tables"
    )
    return parser


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse the command line and validate argument combinations."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command in ("export", "dashboard", "report", "sql") and bool(
        args.warehouse
    ) == bool(args.url):
        parser.error("give either --warehouse or --url")
    if args.command == "stream":
        stream = STREAMS[args.name]
        if len(args.inbox) != stream.inboxes:
            parser.error(f"{args.name} takes {stream.inboxes} --inbox")
        if stream.needs_zones and not (args.warehouse and args.lookup):
            parser.error(f"{args.name} needs --warehouse and --lookup")
    return args
