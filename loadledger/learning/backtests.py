"""Backtest the models on a directory of Parquet exports.

Predictive models are trained on data before a cutoff. Predictions for the holdout period are returned
alongside the actual values.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadledger.functions import clock
from loadledger.functions.clock import DAY, WEEK
from loadledger.learning import forecast, workload_classes
from loadledger.learning.routing import PlanModel, RuntimeEstimate, SpillRisk
from loadledger.operators.ticks import between
from loadledger.settings import DEFAULT_TICK
from loadledger.sources.logs import ExportLocations, LogSource, ParquetLogs
from loadledger.sources.scratch import materialize


def get_holdout_cutoff(tick: datetime) -> datetime:
    """Return the start of the holdout period: midnight seven days before the tick's date."""
    return clock.start_of_day(clock.to_naive_utc(tick)) - WEEK


def backtest(
    model_cls: type[PlanModel], logs: LogSource, cutoff: datetime
) -> tuple[PlanModel, DataFrame]:
    """Fit a model on queries that started before `cutoff` and return it with its holdout predictions."""
    examples = materialize(model_cls.examples(logs), "examples")
    model = model_cls.fit(between(examples, "starttime", None, cutoff))
    return model, model.predict(between(examples, "starttime", cutoff, None))


def spill_risk(
    spark: SparkSession, data_dir: ExportLocations, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Predict disk spill probability from the query plan for each of the last week's queries."""
    _, predictions = backtest(
        SpillRisk, ParquetLogs(spark, data_dir), get_holdout_cutoff(tick)
    )
    return predictions


def runtime_estimate(
    spark: SparkSession, data_dir: ExportLocations, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Predict runtime from the query plan for each of the last week's queries."""
    _, predictions = backtest(
        RuntimeEstimate, ParquetLogs(spark, data_dir), get_holdout_cutoff(tick)
    )
    return predictions


def queue_load(
    spark: SparkSession,
    data_dir: ExportLocations,
    tick: datetime = DEFAULT_TICK,
    training_weeks: int = 3,
) -> DataFrame:
    """Return forecast and actual hourly query counts per queue for the last full week, Monday to Sunday."""
    today = clock.start_of_day(clock.to_naive_utc(tick))
    week_start = today - today.weekday() * DAY - WEEK
    queue_log = ParquetLogs(spark, data_dir)["queue_log"]
    return (
        forecast.forecast_week(queue_log, week_start, training_weeks)
        .join(
            forecast.hourly_load(queue_log, week_start, week_start + WEEK),
            ["service_class", "hour_start"],
            "left",
        )
        .selectExpr(
            "service_class",
            "hour_start",
            "coalesce(queries, 0) AS actual_queries",
            "forecast_queries",
        )
    )


def statement_classes(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Cluster all logged statements into workload classes."""
    logs = ParquetLogs(spark, data_dir)
    return workload_classes.cluster_profiles(
        workload_classes.build_statement_profiles(logs["query_log"], logs["step_log"])
    )
