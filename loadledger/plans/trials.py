"""Dry runs of the write jobs against a temporary repository.

They show what the collector would store for a set of exports, and how it handles failures, without
modifying a real repository.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from loadledger.functions.clock import HOUR
from loadledger.metrics import catalog
from loadledger.plans.backfill import backfill
from loadledger.plans.collector import collect, collect_exports, require_success
from loadledger.repository.archive import create_working_copy
from loadledger.repository.schema import METRIC_COLUMNS, STAMP_COLUMNS
from loadledger.repository.store import MetricRepository
from loadledger.settings import DAILY_HOUR, DEFAULT_TICK
from loadledger.sources.logs import ParquetLogs
from loadledger.sources.scratch import ScratchFolder

# Columns populated by the hourly metrics: current state, last hour, then per-queue.
_HOURLY_COLUMNS = (
    "current_is_vacuum_in_process",
    "current_queries_running",
    "current_transaction_count",
    "current_ungranted_locks_on_resources",
    "lasthour_internal_broadcasting",
    "lasthour_perf_alert_count",
    "lasthour_queries_spilled_to_disk_count",
    "lasthour_wlm_queuetime",
    "lasthour_maxqueryexecutiontime_sec",
    "lasthour_avgqueryexecutiontime_sec",
    "missingstats_plan_node",
    *dict.fromkeys(
        column
        for metric in catalog.PER_QUEUE_METRICS
        for column in METRIC_COLUMNS[metric.name]
    ),
)


def _create_temp_repository(spark: SparkSession) -> MetricRepository:
    return MetricRepository.create(spark, ScratchFolder(spark, "repository").path)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    tick: datetime = DEFAULT_TICK,
    daily_hour: int = DAILY_HOUR,
) -> DataFrame:
    """Collect all nineteen metrics into an empty repository, and return the stored rows."""
    repository = _create_temp_repository(spark)
    require_success(collect_exports(spark, data_dir, repository.path, tick, daily_hour))
    return repository.read()


def hourly_run(
    spark: SparkSession,
    data_dir: str,
    tick: datetime = DEFAULT_TICK - HOUR,
    daily_hour: int = DAILY_HOUR,
) -> DataFrame:
    """Append the fourteen hourly metrics to a repository seeded with the archive, and return the new rows."""
    repository = create_working_copy(spark, data_dir)
    require_success(collect_exports(spark, data_dir, repository.path, tick, daily_hour))
    return repository.collected_at(tick).selectExpr(
        "metric", *STAMP_COLUMNS, *_HOURLY_COLUMNS
    )


def restart(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Stop a run after its first commit, rerun it twice, and return row and result set counts per metric."""
    repository = _create_temp_repository(spark)
    collect(ParquetLogs(spark, data_dir), repository, tick, should_stop=lambda: True)
    for _ in range(2):
        require_success(collect_exports(spark, data_dir, repository.path, tick))
    stored_counts_df = (
        repository.read()
        .groupBy("metric")
        .agg(
            count("*").alias("stored_rows"), count_distinct("guid").alias("result_sets")
        )
    )
    rejected_counts_df = (
        repository.rejects().groupBy("metric").agg(count("*").alias("rejected_rows"))
    )
    metrics_df = repository.run_log().select("metric").distinct()
    return (
        metrics_df.join(stored_counts_df, "metric", "left")
        .join(rejected_counts_df, "metric", "left")
        .fillna(0)
    )


def failed_source(
    spark: SparkSession,
    data_dir: str,
    tick: datetime = DEFAULT_TICK,
    source: str = "alert_log",
) -> DataFrame:
    """Simulate an unreadable source, and return each metric's status, stored row count and error."""
    repository = _create_temp_repository(spark)
    collect(
        ParquetLogs(spark, data_dir, {source: f"{repository.path}/nothing-here"}),
        repository,
        tick,
    )
    stored_counts_df = (
        repository.read().groupBy("metric").agg(count("*").alias("stored_rows"))
    )
    report_df = repository.run_log().join(stored_counts_df, "metric", "left")
    return report_df.selectExpr(
        "metric", "status", "coalesce(stored_rows, 0) AS stored_rows", "error_text"
    )


def overlapping_backfills(
    spark: SparkSession,
    data_dir: str,
    first_tick: datetime = datetime(2024, 1, 1, 1),
    last_tick: datetime = datetime(2024, 1, 31),
    overlap_start: datetime = datetime(2024, 1, 10),
    overlap_end: datetime = datetime(2024, 1, 20),
) -> DataFrame:
    """Backfill a range of ticks in two overlapping jobs, and return the stored rows. Each result is stored once."""
    logs = ParquetLogs(spark, data_dir)
    repository = _create_temp_repository(spark)
    backfill(logs, repository, first_tick, overlap_end - HOUR)
    backfill(logs, repository, overlap_start, last_tick)
    metrics = (*catalog.CLUSTER_WIDE_METRICS, *catalog.PER_QUEUE_METRICS)
    columns = dict.fromkeys(
        column for metric in metrics for column in METRIC_COLUMNS[metric.name]
    )
    return repository.read().selectExpr("metric", *STAMP_COLUMNS, *columns)
