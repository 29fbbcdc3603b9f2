"""Forecast each queue's hourly load for capacity planning."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from loadledger.functions import clock
from loadledger.functions.clock import HOUR, WEEK
from loadledger.operators.ticks import between

# Prior strength: above roughly this many queries in a slot, a queue's own count outweighs the cluster-wide prior.
_PRIOR_QUERIES = 50

# Seasonal slot: the hour of day, offset by 24 on weekends to separate them from weekdays.
_SLOT = "hour(hour_start) + if(weekday(date(hour_start)) >= 5, 24, 0)"


def hourly_load(queue_log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count the distinct `queries` entering each queue per hour in [start, end). Empty hours are omitted."""
    queue_entries = between(
        queue_log.filter("service_class IS NOT NULL"), "queue_start_time", start, end
    )
    return (
        queue_entries.withColumn("hour_start", clock.hour_start("queue_start_time"))
        .groupBy("service_class", "hour_start")
        .agg(count_distinct("query_id").alias("queries"))
    )


def forecast_week(
    queue_log: DataFrame, week_start: datetime, training_weeks: int
) -> DataFrame:
    """Compute `forecast_queries` for each hour of the week and each queue seen in the training period.

    The prior is the cluster-wide seasonal pattern, scaled by the queue's share of the load. It is then
    updated per slot with the queue's observed counts (a gamma-Poisson estimate), so high-volume queues
    follow their own pattern while low-volume queues avoid overfitting.
    """
    observed_counts = (
        hourly_load(queue_log, week_start - training_weeks * WEEK, week_start)
        .groupBy("service_class", expr(f"{_SLOT} AS slot"))
        .agg(F.sum("queries").alias("seen"))
    )
    hourly_grid = (
        observed_counts.select("service_class")
        .distinct()
        .withColumn("hour_no", expr(f"explode(sequence(0, {WEEK // HOUR - 1}))"))
        .withColumn(
            "hour_start",
            clock.timestamp_literal(week_start) + expr("INTERVAL 1 HOUR * hour_no"),
        )
        .withColumn("slot", expr(_SLOT))
        .withColumn("slot_hours", expr(f"if(slot >= 24, 2, 5) * {training_weeks:d}"))
        .join(observed_counts, ["service_class", "slot"], "left")
        .fillna(0, "seen")
    )
    hour_window = Window.partitionBy("hour_no")
    queue_window = Window.partitionBy("service_class")
    mean_load = expr("sum(seen / slot_hours)")
    queue_share = mean_load.over(queue_window) / F.sum("cluster_load").over(
        queue_window
    )
    return (
        hourly_grid.withColumn("cluster_load", mean_load.over(hour_window))
        .withColumn("expected", col("cluster_load") * queue_share)
        .selectExpr(
            "service_class",
            "hour_start",
            f"expected * (seen + {_PRIOR_QUERIES}) / (expected * slot_hours + {_PRIOR_QUERIES}) AS forecast_queries",
        )
    )
