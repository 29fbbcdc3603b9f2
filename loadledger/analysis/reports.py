"""Entry points for running each tuning report on a directory of Parquet exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadledger.analysis import (
    attribution,
    locks,
    nested_loops,
    quality,
    sketches,
    statements,
    tables,
    workload,
)
from loadledger.settings import COLLECTOR_PID, DEFAULT_TICK
from loadledger.sources.logs import ExportLocations, ParquetLogs
from loadledger.sources.scratch import ScratchFolder


def sort_key_candidates(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Suggest a sort key for each filtered table."""
    logs = ParquetLogs(spark, data_dir)
    return tables.sort_key_candidates(
        logs["explain_log"], logs["plan_step_log"], logs["step_log"], logs["table_info"]
    )


def table_network_traffic(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Report inter-node network traffic per table to help choose distribution styles."""
    logs = ParquetLogs(spark, data_dir)
    return tables.network_traffic(logs["step_log"], logs["table_info"])


def planner_misestimates(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Report the planner's cardinality estimation errors per table."""
    logs = ParquetLogs(spark, data_dir)
    return tables.planner_misestimates(
        logs["plan_step_log"], logs["step_log"], logs["table_info"]
    )


def table_maintenance_report(
    spark: SparkSession, data_dir: ExportLocations, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Report each table's size, usage, alerts and last vacuum to identify VACUUM and ANALYZE candidates."""
    logs = ParquetLogs(spark, data_dir)
    return tables.maintenance_report(
        logs["table_info"],
        logs["block_list"],
        logs["step_log"],
        logs["alert_log"],
        logs["vacuum_log"],
        tick,
    )


def vacuum_impact(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Show which vacuums ran while queries were scanning the same table."""
    logs = ParquetLogs(spark, data_dir)
    return tables.vacuum_impact(logs["vacuum_log"], logs["step_log"])


def related_table_groups(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Group tables that are queried together."""
    logs = ParquetLogs(spark, data_dir)
    return tables.group_related_tables(logs["step_log"], logs["table_info"])


def user_daily_workload(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Aggregate runtime, queue wait, scanned rows, spills and alerts by user and day."""
    logs = ParquetLogs(spark, data_dir)
    return workload.user_daily_workload(
        logs["query_log"], logs["queue_log"], logs["step_log"], logs["alert_log"]
    )


def query_slice_skew(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Find the step with the highest row skew across slices for each query."""
    return workload.query_slice_skew(ParquetLogs(spark, data_dir)["step_log"])


def queue_wait_outliers(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Score each queue's hourly wait time against its baseline for that hour of day."""
    return workload.queue_wait_outliers(ParquetLogs(spark, data_dir)["queue_log"])


def queue_wait_attribution(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Attribute each queue's wait time to the users whose queries occupied its slots during the wait."""
    return attribution.charged_waits(ParquetLogs(spark, data_dir)["queue_log"])


def statement_regressions(
    spark: SparkSession, data_dir: ExportLocations, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Find week-over-week regressions in statement runtime."""
    return statements.find_runtime_regressions(
        ParquetLogs(spark, data_dir)["query_log"], tick
    )


def statement_shapes(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Aggregate runtime across statements that differ only in literals and formatting."""
    return statements.aggregate_by_normalized_statement(
        ParquetLogs(spark, data_dir)["query_log"]
    )


def lock_wait_chains(
    spark: SparkSession, data_dir: ExportLocations, own_pid: int | None = COLLECTOR_PID
) -> DataFrame:
    """Trace each blocked session to its root blocker and detect deadlocks."""
    return locks.find_wait_chains(ParquetLogs(spark, data_dir)["live_state"], own_pid)


def nested_loop_inputs(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Find the table scans that feed a nested loop join."""
    return nested_loops.find_scans_under_nested_loops(
        ParquetLogs(spark, data_dir)["explain_log"]
    )


def log_quality(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Count each log's duplicate, incomplete and orphaned rows per day."""
    return quality.daily_log_quality(ParquetLogs(spark, data_dir))


def approx_queue_percentiles(
    spark: SparkSession, data_dir: ExportLocations
) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency per queue."""
    return sketches.queue_percentiles(ParquetLogs(spark, data_dir)["queue_log"])


def approx_weekly_table_readers(
    spark: SparkSession, data_dir: ExportLocations
) -> DataFrame:
    """Store daily table access sketches, then merge them to estimate rolling weekly distinct queries and users."""
    access_sketches = sketches.TableAccessSketches(
        spark, ScratchFolder(spark, "readers").path
    )
    access_sketches.add(ParquetLogs(spark, data_dir)["step_log"])
    return access_sketches.rolling()


def approx_frequent_statements(
    spark: SparkSession, data_dir: ExportLocations
) -> DataFrame:
    """Find the most frequent statements (heavy hitters) in the query log."""
    return sketches.find_frequent_statements(ParquetLogs(spark, data_dir)["query_log"])
