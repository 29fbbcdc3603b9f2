"""The collector's schedule over the time range of the logs."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.metrics import catalog
from loadledger.operators.ticks import ticks_spanning
from loadledger.settings import DAILY_HOUR
from loadledger.sources.logs import ExportLocations, ParquetLogs


def metrics_due(ticks: DataFrame, daily_hour: int = DAILY_HOUR) -> DataFrame:
    """Return one row per `tick` and metric due at that tick."""
    metric_structs = ", ".join(
        f"('{metric.name}' AS metric, '{metric.cadence}' AS cadence)"
        for metric in catalog.COLLECTED_METRICS
    )
    schedule = ticks.selectExpr("tick", f"inline(array({metric_structs}))")
    return schedule.filter(
        f"cadence = '{catalog.HOURLY}' OR hour(tick) = {daily_hour:d}"
    )


def schedule_ticks(
    spark: SparkSession, data_dir: ExportLocations, daily_hour: int = DAILY_HOUR
) -> DataFrame:
    """Return the metrics due at each hourly tick over the time range of the query log."""
    return metrics_due(
        ticks_spanning(ParquetLogs(spark, data_dir)["query_log"], "starttime"),
        daily_hour,
    )
