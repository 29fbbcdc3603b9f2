"""Hourly concurrency of time intervals.

Concurrency within an hour is the number of intervals carried into it, adjusted by the starts and ends
during that hour. Each hour is therefore computed independently, without a global sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from loadledger.functions import clock
from loadledger.functions.clock import MICROS_PER_HOUR, MICROS_PER_SECOND
from loadledger.operators.combine import union_by_name
from loadledger.operators.ordered import preceding_window


def hourly_occupancy(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute concurrency per `keys` and `tick`, for each hour with at least one open interval.

    `intervals` has `start` and `end` in microseconds, as returned by `clock.to_units`. Intervals must be
    half-open and of positive length. The result has the maximum concurrency (`peak`), the number of
    intervals open at the tick (`at_tick`) and their total duration within the hour (`busy_sec`).
    """
    metric_cols = ("carried_in", "carried_out", "rise", "busy_micros")
    hourly_df = (
        union_by_name(
            [
                _count_boundary_crossings(intervals, keys),
                _changes_within_hours(intervals, keys),
            ]
        )
        .groupBy(*keys, "hour")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols))
    )
    return hourly_df.select(
        clock.from_units("hour + 1", "HOUR").alias("tick"),
        *keys,
        expr("carried_in + greatest(rise, 0) AS peak"),
        expr("carried_out AS at_tick"),
        expr(
            f"double(carried_in * {MICROS_PER_HOUR}BD + busy_micros) / 1e6 AS busy_sec"
        ),
    )


def _count_boundary_crossings(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the intervals that cross the start of each hour and those that cross its end."""
    return (
        intervals.selectExpr(
            *keys,
            f"start div {MICROS_PER_HOUR} AS first",
            f"(end - 1) div {MICROS_PER_HOUR} AS last",
        )
        .filter("first < last")
        .groupBy(*keys, "first", "last")
        .agg(count("*").alias("alike"))
        .withColumn("hour", expr("explode(sequence(first, last))"))
        .selectExpr(
            *keys,
            "hour",
            "if(hour > first, alike, 0) AS carried_in",
            "if(hour < last, alike, 0) AS carried_out",
        )
    )


def _changes_within_hours(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each hour's maximum `rise` above its initial concurrency and the net busy time its events add."""
    # An interval that ends exactly on the hour is not carried into that hour, so its end event is dropped.
    events = (
        intervals.selectExpr(*keys, "stack(2, start, 1, end, -1) AS (at, change)")
        .filter(f"change = 1 OR at % {MICROS_PER_HOUR} > 0")
        .groupBy(*keys, "at")
        .agg(F.sum("change").alias("change"))
        .selectExpr(
            *keys,
            "at",
            f"at div {MICROS_PER_SECOND} AS second",
            "change",
            "change AS rise",
            f"change * CAST({MICROS_PER_HOUR} - at % {MICROS_PER_HOUR} AS decimal(10)) AS busy_micros",
        )
    )
    per_second_df = _roll_up(events, "at", [*keys, "second"]).withColumn(
        "hour", expr("second div 3600")
    )
    return _roll_up(per_second_df, "second", [*keys, "hour"]).drop("change")


def _roll_up(df: DataFrame, order_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ordered changes per group. Rolling up by second first avoids sending a busy hour to one task."""
    running_total = zeroifnull(
        F.sum("change").over(preceding_window(group_cols, order_col))
    )
    return (
        df.withColumn("rise", running_total + col("rise"))
        .groupBy(*group_cols)
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            F.sum("busy_micros").alias("busy_micros"),
        )
    )
