"""Point-in-time metrics for a single tick, computed from a directory of Parquet exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadledger.metrics import daily, hourly, state
from loadledger.operators.ticks import OneTick
from loadledger.settings import COLLECTOR_PID, DEFAULT_TICK
from loadledger.sources.logs import ParquetLogs


def queries_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the currently running user queries."""
    return state.queries_running(ParquetLogs(spark, data_dir)["live_state"])


def ungranted_locks(
    spark: SparkSession, data_dir: str, own_pid: int = COLLECTOR_PID
) -> DataFrame:
    """Count the currently pending lock requests."""
    return state.ungranted_locks(ParquetLogs(spark, data_dir)["live_state"], own_pid)


def open_transactions(
    spark: SparkSession, data_dir: str, own_pid: int = COLLECTOR_PID
) -> DataFrame:
    """Count the currently open transactions."""
    return state.open_transactions(ParquetLogs(spark, data_dir)["live_state"], own_pid)


def vacuum_in_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest vacuum is still running."""
    logs = ParquetLogs(spark, data_dir)
    return state.vacuum_in_process(logs["live_state"], logs["vacuum_log"])


def missing_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the query plan warnings about missing table statistics."""
    return state.missing_statistics(ParquetLogs(spark, data_dir)["explain_log"])


def table_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's storage skew and whether it has a distribution key, sort key and compression."""
    logs = ParquetLogs(spark, data_dir)
    return state.table_skew(
        logs["table_info"], logs["block_list"], logs["cluster_config"]
    )


def query_runtime(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Return the maximum and average run time of the queries started in the last hour."""
    return hourly.query_runtime(
        ParquetLogs(spark, data_dir)["query_log"], OneTick(tick)
    )


def queue_wait(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Sum wait time in seconds across all queues for the last hour."""
    return hourly.queue_wait(ParquetLogs(spark, data_dir)["queue_log"], OneTick(tick))


def heavy_distribution(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Count the redistribution steps of the last hour's network-heavy queries."""
    return hourly.heavy_distribution(
        ParquetLogs(spark, data_dir)["step_log"], OneTick(tick)
    )


def alerted_queries(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Count the user queries that raised an alert in the last hour."""
    return hourly.alerted_queries(
        ParquetLogs(spark, data_dir)["alert_log"], OneTick(tick)
    )


def disk_spill(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Count the user queries that spilled to disk in the last hour."""
    return hourly.disk_spill(ParquetLogs(spark, data_dir)["step_log"], OneTick(tick))


def queue_wait_by_queue(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Return wait time per queue as the collector stores it: cumulative for each configured user queue."""
    logs = ParquetLogs(spark, data_dir)
    return hourly.queue_wait_by_queue(
        logs["queue_log"], logs["cluster_config"], OneTick(tick)
    )


def queue_wait_by_queue_intended(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Sum wait time in seconds per user queue for the last hour only."""
    logs = ParquetLogs(spark, data_dir)
    return hourly.queue_wait_by_queue_intended(
        logs["queue_log"], logs["cluster_config"], OneTick(tick)
    )


def disk_spill_by_queue(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Count, per queue, the user queries that spilled to disk in the last hour."""
    logs = ParquetLogs(spark, data_dir)
    return hourly.disk_spill_by_queue(
        logs["step_log"], logs["queue_log"], OneTick(tick)
    )


def runtime_by_queue(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Return the maximum and average time from queue entry to completion, per queue, for the last hour."""
    return hourly.runtime_by_queue(
        ParquetLogs(spark, data_dir)["queue_log"], OneTick(tick)
    )


def queries_by_queue(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Count the queries that entered each queue in the last hour."""
    return hourly.queries_by_queue(
        ParquetLogs(spark, data_dir)["queue_log"], OneTick(tick)
    )


def performance_alerts(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Aggregate the last week's alerts by table, alert type and solution."""
    logs = ParquetLogs(spark, data_dir)
    return daily.performance_alerts(logs["alert_log"], logs["step_log"], OneTick(tick))


def scan_filters(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """List the last week's scan filters per table with their total scan time."""
    logs = ParquetLogs(spark, data_dir)
    return daily.scan_filters(
        logs["explain_log"], logs["plan_step_log"], logs["step_log"], OneTick(tick)
    )


def longest_running(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Return the top 50 statements by total run time in the last week."""
    logs = ParquetLogs(spark, data_dir)
    return daily.longest_running(logs["query_log"], logs["alert_log"], OneTick(tick))


def vacuum_events(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """List the last day's vacuums with their table, duration, start and end."""
    logs = ParquetLogs(spark, data_dir)
    return daily.vacuum_events(logs["vacuum_log"], logs["query_log"], OneTick(tick))
