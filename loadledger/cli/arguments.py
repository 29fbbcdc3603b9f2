"""Argument definitions for the CLI subcommands."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import datetime

from loadledger.cli import commands, menu
from loadledger.functions import clock
from loadledger.metrics import catalog
from loadledger.settings import DAILY_HOUR

_EXPORTS_HELP = "folder that holds <table>.parquet for each source table"
_PARTITIONED_LOGS_HELP = "folder of the logs that are filed by date"
_REPOSITORY_HELP = "folder of the metric repository"
_JDBC_CONFIG_HELP = 'JSON file with the JDBC "url" and optional "properties"'


def _parse_timestamp(text: str) -> datetime:
    return clock.to_naive_utc(datetime.fromisoformat(text))


def _add_logs_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--logs", required=True, help=_EXPORTS_HELP)


def _add_source_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--logs", help=_EXPORTS_HELP)
    source_group.add_argument(
        "--warehouse", help=f"{_JDBC_CONFIG_HELP} of a running warehouse"
    )
    _add_partitioned_logs_arg(parser)


def _add_partitioned_logs_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--filed",
        help=f"{_PARTITIONED_LOGS_HELP}, to be read in place of those in --logs",
    )


def _add_repository_dir_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--repository", required=True, help=_REPOSITORY_HELP)


def _add_repository_args(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--repository", help=_REPOSITORY_HELP)
    backend_group.add_argument(
        "--database", help=f"{_JDBC_CONFIG_HELP} of a relational repository"
    )
    parser.add_argument(
        "--table",
        default="metric_results",
        help="name of the wide table in that database",
    )
    parser.add_argument(
        "--time-column",
        default="ts",
        help="what that table calls the time of collection",
    )


def _add_tick_arg(parser: ArgumentParser) -> None:
    current_hour = clock.now().replace(minute=0, second=0, microsecond=0)
    parser.add_argument(
        "--tick",
        type=_parse_timestamp,
        default=current_hour,
        help="ISO time in UTC; default: the present hour",
    )


def _add_daily_hour_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--daily-hour",
        type=int,
        default=DAILY_HOUR,
        help="hour in which the daily metrics are due",
    )


def _add_own_pid_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--own-pid", type=int, help="exporting session; its locks do not count"
    )


def _add_time_range_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=_parse_timestamp, help="ISO time in UTC, included"
    )
    parser.add_argument(
        "--end", type=_parse_timestamp, help="ISO time in UTC, not included"
    )


def _add_model_args(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=menu.MODELS)
    parser.add_argument("--model", required=True, help="the model's JSON file")


def _profiles(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--profiles", required=True, help="folder of the query profiles"
    )


def _add_streaming_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--path", required=True, help="folder for the stream's progress and tables"
    )
    parser.add_argument(
        "--every",
        help='keep running at this interval, such as "5 minutes"; default: catch up, stop',
    )


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the selected command's function as `handler`."""
    parser = ArgumentParser(
        prog="loadledger", description="Workload telemetry for a data warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *argument_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    collect = add_command(
        "collect",
        commands.collect,
        _add_source_args,
        _add_repository_args,
        _add_tick_arg,
        _add_daily_hour_arg,
        _add_own_pid_arg,
    )
    collect.add_argument(
        "--notes",
        help="--path of a missing_statistics stream, to be read in place of the plan log",
    )

    backfill = add_command(
        "backfill", commands.rebuild, _add_source_args, _add_repository_args
    )
    backfill.add_argument("first_tick", type=_parse_timestamp)
    backfill.add_argument("last_tick", type=_parse_timestamp)
    backfill.add_argument(
        "--daily-hour", type=int, help="also rebuild the daily metrics, at this hour"
    )
    backfill.add_argument(
        "--running-totals",
        action="store_true",
        help="store the wait per queue as `collect` does",
    )

    load_dump = add_command("load-dump", commands.load_dump, _add_repository_dir_arg)
    load_dump.add_argument("dump", help="tab-delimited text file or folder")
    add_command("upgrade", commands.upgrade, _add_repository_args)
    add_command("compact", commands.compact, _add_repository_dir_arg)

    publish = add_command(
        "publish", commands.publish, _add_repository_args, _add_time_range_args
    )
    publish.add_argument(
        "--published", required=True, help="folder of the narrow tables"
    )

    read = add_command(
        "read",
        commands.read,
        _add_repository_args,
        _add_time_range_args,
        _add_output_arg,
    )
    read.add_argument("--guid", help="one result set, instead of a time range")
    view_group = read.add_mutually_exclusive_group()
    view_group.add_argument("--metric", choices=catalog.METRICS_BY_NAME)
    view_group.add_argument("--dashboard", choices=menu.DASHBOARDS)

    ingest = add_command("ingest", commands.ingest)
    ingest.add_argument(
        "--store", required=True, help="folder of the query table and its quarantine"
    )
    ingest.add_argument(
        "deliveries", nargs="+", help="tab-delimited text files or folders"
    )
    add_command("file-logs", commands.file_logs, _add_logs_arg).add_argument(
        "--filed", required=True, help=_PARTITIONED_LOGS_HELP
    )

    add_command("load-profiles", commands.load_profiles, _add_source_args, _profiles)
    add_command("profile", commands.profile, _profiles, _add_output_arg).add_argument(
        "query_ids", type=int, nargs="+"
    )

    metric = add_command(
        "metric",
        commands.metric,
        _add_source_args,
        _add_tick_arg,
        _add_own_pid_arg,
        _add_output_arg,
    )
    metric.add_argument("name", choices=catalog.METRICS_BY_NAME)

    history = add_command(
        "history",
        commands.history,
        _add_source_args,
        _add_daily_hour_arg,
        _add_output_arg,
    )
    history.add_argument(
        "name", choices=[entry.name for entry in catalog.METRICS_WITH_HISTORY]
    )
    history.add_argument(
        "--first-tick", type=_parse_timestamp, help="default: the start of the logs"
    )
    history.add_argument(
        "--last-tick", type=_parse_timestamp, help="default: their end"
    )

    report = add_command(
        "report",
        commands.report,
        _add_logs_arg,
        _add_partitioned_logs_arg,
        _add_tick_arg,
        _add_own_pid_arg,
        _add_output_arg,
    )
    report.add_argument(
        "name", choices=menu.REPORTS | menu.TICK_REPORTS | menu.SESSION_REPORTS
    )

    add_command(
        "train", commands.train, _add_model_args, _add_source_args, _add_tick_arg
    )
    add_command(
        "predict",
        commands.predict,
        _add_model_args,
        _add_source_args,
        _add_time_range_args,
        _add_output_arg,
    )
    forecast = add_command(
        "forecast", commands.forecast, _add_source_args, _add_tick_arg, _add_output_arg
    )
    forecast.add_argument(
        "--weeks", type=int, default=3, help="how many weeks to learn from"
    )

    stream = add_command(
        "stream", commands.stream, _add_logs_arg, _add_streaming_args, _add_output_arg
    )
    stream.add_argument("name", choices=menu.STREAMS)
    add_command(
        "feed",
        commands.feed,
        _add_logs_arg,
        _add_repository_dir_arg,
        _add_streaming_args,
    )
    return parser
