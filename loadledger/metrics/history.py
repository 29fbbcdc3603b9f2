"""Time series for each log metric, computed for all ticks in one pass over a directory of Parquet exports.

Rows are keyed by `tick`. Ticks with no data are omitted, except in `spine`.
"""

from pyspark.sql import DataFrame, SparkSession

from loadledger.metrics import catalog, daily, hourly
from loadledger.metrics.concurrency import concurrency_per_tick, queue_depth_per_tick
from loadledger.operators.ticks import EveryTick, ticks_spanning
from loadledger.settings import DAILY_HOUR
from loadledger.sources.logs import ExportLocations, ParquetLogs


def query_runtime(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Return the maximum and average query run time per hour."""
    return hourly.query_runtime(ParquetLogs(spark, data_dir)["query_log"], EveryTick())


def queue_wait(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Sum wait time in seconds across all queues for each hour with a wait."""
    return hourly.queue_wait(ParquetLogs(spark, data_dir)["queue_log"], EveryTick())


def heavy_distribution(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Count the redistribution steps of network-heavy queries for each hour with such a query."""
    return hourly.heavy_distribution(
        ParquetLogs(spark, data_dir)["step_log"], EveryTick()
    )


def alerted_queries(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Count user queries with a performance alert per hour."""
    return hourly.alerted_queries(
        ParquetLogs(spark, data_dir)["alert_log"], EveryTick()
    )


def disk_spill(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Count user queries that spilled to disk per hour."""
    return hourly.disk_spill(ParquetLogs(spark, data_dir)["step_log"], EveryTick())


def queue_wait_by_queue(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Sum wait time in seconds per user queue and hour."""
    logs = ParquetLogs(spark, data_dir)
    return hourly.queue_wait_by_queue_intended(
        logs["queue_log"], logs["cluster_config"], EveryTick()
    )


def queue_wait_totals(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Return the cumulative wait time per queue that the collector would have stored at each tick."""
    logs = ParquetLogs(spark, data_dir)
    return hourly.queue_wait_totals(logs["queue_log"], logs["cluster_config"])


def disk_spill_by_queue(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Count user queries that spilled to disk per queue and hour."""
    logs = ParquetLogs(spark, data_dir)
    return hourly.disk_spill_by_queue(logs["step_log"], logs["queue_log"], EveryTick())


def runtime_by_queue(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Return the maximum and average time from queue entry to completion, per queue and hour."""
    return hourly.runtime_by_queue(
        ParquetLogs(spark, data_dir)["queue_log"], EveryTick()
    )


def queries_by_queue(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Count the queries entering each queue per hour."""
    return hourly.queries_by_queue(
        ParquetLogs(spark, data_dir)["queue_log"], EveryTick()
    )


def performance_alerts(
    spark: SparkSession, data_dir: ExportLocations, daily_hour: int = DAILY_HOUR
) -> DataFrame:
    """Return the trailing week's alert summary as of each daily run."""
    logs = ParquetLogs(spark, data_dir)
    return daily.performance_alerts(
        logs["alert_log"], logs["step_log"], EveryTick(daily_hour=daily_hour)
    )


def scan_filters(
    spark: SparkSession, data_dir: ExportLocations, daily_hour: int = DAILY_HOUR
) -> DataFrame:
    """Return the trailing week's scan filters as of each daily run."""
    logs = ParquetLogs(spark, data_dir)
    ticks = EveryTick(daily_hour=daily_hour)
    return daily.scan_filters(
        logs["explain_log"], logs["plan_step_log"], logs["step_log"], ticks
    )


def longest_running(
    spark: SparkSession, data_dir: ExportLocations, daily_hour: int = DAILY_HOUR
) -> DataFrame:
    """Return the top 50 statements by total run time as of each daily run."""
    logs = ParquetLogs(spark, data_dir)
    return daily.longest_running(
        logs["query_log"], logs["alert_log"], EveryTick(daily_hour=daily_hour)
    )


def vacuum_events(
    spark: SparkSession, data_dir: ExportLocations, daily_hour: int = DAILY_HOUR
) -> DataFrame:
    """Return the trailing day's vacuums as of each daily run."""
    logs = ParquetLogs(spark, data_dir)
    return daily.vacuum_events(
        logs["vacuum_log"], logs["query_log"], EveryTick(daily_hour=daily_hour)
    )


def spine(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Join all cluster-wide log metrics into a gap-free hourly series, filling idle hours with zeros."""
    logs = ParquetLogs(spark, data_dir)
    series = ticks_spanning(logs["query_log"], "starttime")
    for metric in catalog.CLUSTER_WIDE_METRICS:
        series = series.join(metric.evaluate(logs, EveryTick()), "tick", "left")
    return series.fillna(0)


def concurrency(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Return user query concurrency at each tick, along with the peaks that hourly polling misses."""
    return concurrency_per_tick(ParquetLogs(spark, data_dir)["query_log"])


def queue_depth(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Count concurrently waiting and executing queries per queue and hour."""
    return queue_depth_per_tick(ParquetLogs(spark, data_dir)["queue_log"])
