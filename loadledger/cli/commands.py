"""CLI command handlers. Each docstring doubles as help text, and each handler returns an exit code (None for 0)."""

import json
import signal
import sys
import threading
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loadledger.cli import menu
from loadledger.learning import backtests
from loadledger.learning.forecast import forecast_week
from loadledger.metrics import catalog
from loadledger.operators.ticks import EveryTick, OneTick, between
from loadledger.plans import collector
from loadledger.plans.backfill import backfill
from loadledger.plans.ingest import QueryLogStore
from loadledger.plans.profiles import QueryProfiles
from loadledger.repository import dashboards
from loadledger.repository.base import Repository
from loadledger.repository.database import DatabaseRepository
from loadledger.repository.publication import Publication
from loadledger.repository.store import MetricRepository
from loadledger.sources.jdbc import Database
from loadledger.sources.logs import StreamingLogs, LogSource, ParquetLogs
from loadledger.sources.tables import literal_rows
from loadledger.sources.warehouse import WarehouseLogs
from loadledger.streaming.filing import partition_by_date, partitioned_locations
from loadledger.streaming.job import StreamJob
from loadledger.streaming.notes import MissingStatistics
from loadledger.streaming.repository_feed import RepositoryFeed

EXIT_METRICS_MISSING = 1
EXIT_DATABASE_UNREACHABLE = 3


def collect(spark: SparkSession, args: Namespace) -> int:
    """Collect the metrics due at a tick. SIGTERM stops the run after its next commit."""
    logs = _logs(spark, args)
    repository = _open_repository(spark, args, create=True)
    missing_stats_notes = (
        MissingStatistics(spark, args.notes).notes if args.notes else None
    )
    stop_event = threading.Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    try:
        outcomes = collector.collect(
            logs,
            repository,
            args.tick,
            args.daily_hour,
            _resolve_own_pid(args),
            stop_event.is_set,
            missing_stats_notes,
        )
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
    for name, outcome in outcomes.items():
        print(f"{name:24} {outcome.status} {outcome.error_text or ''}".rstrip())
    all_stored = all(
        outcome.status in (collector.OK, collector.ALREADY_STORED)
        for outcome in outcomes.values()
    )
    return 0 if all_stored else EXIT_METRICS_MISSING


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Backfill the log metrics for a range of ticks, overwriting existing results."""
    logs = _logs(spark, args)
    repository = _open_repository(spark, args, create=True)
    backfill(
        logs,
        repository,
        args.first_tick,
        args.last_tick,
        args.daily_hour,
        args.running_totals,
    )


def load_dump(spark: SparkSession, args: Namespace) -> None:
    """Import an existing repository's history from a text dump."""
    MetricRepository.create(spark, args.repository).load_dump(args.dump)


def upgrade(spark: SparkSession, args: Namespace) -> None:
    """Migrate an older repository's schema by adding missing columns."""
    print("added:", ", ".join(_open_repository(spark, args).upgrade()) or "nothing")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a repository's small files and list the directories that are no longer read."""
    repository = MetricRepository(spark, args.repository)
    print(json.dumps(repository.compact()._asdict()), file=sys.stderr)
    for directory in repository.unread_folders():
        print(directory)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh one narrow table per metric from the repository. Rows before --start are skipped."""
    print(
        "new rows:",
        Publication(spark, args.published).refresh(
            _open_repository(spark, args).read(args.start, args.end)
        ),
    )


def read(spark: SparkSession, args: Namespace) -> None:
    """Query the repository by time range or GUID, returning raw rows, a single metric or a dashboard."""
    repository = _open_repository(spark, args)
    df = (
        repository.result_set(args.guid)
        if args.guid
        else repository.read(args.start, args.end)
    )
    if args.metric:
        df = dashboards.metric_view(df, args.metric)
    elif args.dashboard:
        df = menu.DASHBOARDS[args.dashboard](df)
    _write_or_show(df, args)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate, deduplicate and load text exports of the query log."""
    for input_path in args.deliveries:
        print(input_path, QueryLogStore(spark, args.store).ingest(input_path))


def file_logs(spark: SparkSession, args: Namespace) -> None:
    """Append new exports to a date-partitioned copy of the logs."""
    partition_by_date(StreamingLogs(spark, args.logs), args.filed)


def load_profiles(spark: SparkSession, args: Namespace) -> None:
    """Upsert the profiles of queries that have new rows in a batch of logs."""
    print(
        "profiles written:",
        QueryProfiles(spark, args.profiles).load(_logs(spark, args)),
    )


def profile(spark: SparkSession, args: Namespace) -> None:
    """Look up stored profiles by query id."""
    query_ids_df = literal_rows(
        spark,
        {"query_id": "bigint"},
        [{"query_id": query_id} for query_id in args.query_ids],
    )
    _write_or_show(QueryProfiles(spark, args.profiles).of_queries(query_ids_df), args)


def metric(spark: SparkSession, args: Namespace) -> None:
    """Compute one metric as of a tick, without storing it."""
    _write_or_show(
        catalog.METRICS_BY_NAME[args.name].evaluate(
            _logs(spark, args), OneTick(args.tick), _resolve_own_pid(args)
        ),
        args,
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """Compute one metric at every tick of a range, without storing it."""
    ticks = EveryTick(args.first_tick, args.last_tick, args.daily_hour)
    _write_or_show(
        catalog.METRICS_BY_NAME[args.name].evaluate(_logs(spark, args), ticks), args
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Compute a tuning report from Parquet exports."""
    export_locations = _open_parquet_logs(spark, args).locations
    if args.name in menu.TICK_REPORTS:
        _write_or_show(
            menu.TICK_REPORTS[args.name](spark, export_locations, args.tick), args
        )
    elif args.name in menu.SESSION_REPORTS:
        _write_or_show(
            menu.SESSION_REPORTS[args.name](spark, export_locations, args.own_pid), args
        )
    else:
        _write_or_show(menu.REPORTS[args.name](spark, export_locations), args)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a routing model, holding out the last week's queries, and print its holdout metrics."""
    cutoff = backtests.get_holdout_cutoff(args.tick)
    model, predictions = backtests.backtest(
        menu.MODELS[args.name], _logs(spark, args), cutoff
    )
    model.save(spark, args.model)
    print(json.dumps(model.quality(predictions)))


def predict(spark: SparkSession, args: Namespace) -> None:
    """Score logged queries with a saved routing model."""
    model = menu.MODELS[args.name].load(spark, args.model)
    _write_or_show(
        model.predict(
            between(
                model.examples(_logs(spark, args)), "starttime", args.start, args.end
            )
        ),
        args,
    )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast each queue's hourly load for the week starting at a tick."""
    _write_or_show(
        forecast_week(_logs(spark, args)["queue_log"], args.tick, args.weeks), args
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as new log files arrive."""
    job = menu.STREAMS[args.name](spark, args.path)
    _run_stream(job, args)
    _write_or_show(job.read(), args)


def feed(spark: SparkSession, args: Namespace) -> None:
    """Update a repository's queue metrics from the queue log stream."""
    _run_stream(
        RepositoryFeed(
            spark, args.path, MetricRepository.create(spark, args.repository)
        ),
        args,
    )


def _connect(spark: SparkSession, config_path: str) -> Database:
    database = Database(
        spark, **json.loads(Path(config_path).read_text(encoding="utf-8"))
    )
    database.ping()
    return database


def _open_parquet_logs(spark: SparkSession, args: Namespace) -> ParquetLogs:
    return ParquetLogs(
        spark, args.logs, partitioned_locations(args.filed) if args.filed else None
    )


def _logs(spark: SparkSession, args: Namespace) -> LogSource:
    return (
        WarehouseLogs(_connect(spark, args.warehouse))
        if args.warehouse
        else _open_parquet_logs(spark, args)
    )


def _resolve_own_pid(args: Namespace) -> int | None:
    """Return the PID whose locks to ignore, or None for a live warehouse, which excludes the collector's locks."""
    return None if args.warehouse else args.own_pid


def _open_repository(
    spark: SparkSession, args: Namespace, create: bool = False
) -> Repository:
    if args.database:
        repository = DatabaseRepository(
            _connect(spark, args.database), args.table, args.time_column
        )
        return repository.create() if create else repository
    return (
        MetricRepository.create(spark, args.repository)
        if create
        else MetricRepository(spark, args.repository)
    )


def _run_stream(job: StreamJob, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(StreamingLogs(job.spark, args.logs), **trigger).awaitTermination()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(50, truncate=60)
