"""Evaluation times and lookback windows for metrics.

A tick is the timestamp of a collector run. A metric defines its lookback window and a `Ticks` object supplies
the ticks to evaluate, so one metric definition serves a single run, the full history and a stream.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from loadledger.functions import clock
from loadledger.functions.clock import DAY, HOUR, MICROSECOND, WEEK
from loadledger.operators.joins import key_range_filter
from loadledger.operators.reach import (
    VALIDITY_COLUMNS,
    last_tick_of_earlier_rows,
    spread,
    left_join_per_tick,
    with_validity,
)
from loadledger.settings import DAILY_HOUR
from loadledger.sources.schemas import LOG_DATE

# Maps column names to aggregate functions. Each must be safe to reapply to partial results, such as sum or max.
MergeFunctions = Mapping[str, Callable[[str], Column]]


def between(
    df: DataFrame,
    column: str,
    start: datetime | None,
    end: datetime | None,
    date_column: str = LOG_DATE,
) -> DataFrame:
    """Filter to rows with `column` in [start, end). A bound of None is unbounded.

    Parquet statistics do not prune on `timestamp_ntz` columns, so the bounds are also applied to
    the partition column `date_column`, if present.
    """
    is_partitioned = date_column in df.columns
    if start is not None:
        df = df.filter(col(column) >= clock.timestamp_literal(start))
        if is_partitioned:
            df = df.filter(
                f"{date_column} >= DATE '{clock.to_naive_utc(start).date()}'"
            )
    if end is not None:
        df = df.filter(col(column) < clock.timestamp_literal(end))
        if is_partitioned:
            df = df.filter(
                f"{date_column} <= DATE '{clock.to_naive_utc(end - MICROSECOND).date()}'"
            )
    return df


def _week_start(tick: datetime, week: timedelta = WEEK) -> datetime:
    return clock.start_of_day(clock.to_naive_utc(tick)) - week


def _merge_expressions(merge_funcs: MergeFunctions) -> list[Column]:
    return [merge_func(name).alias(name) for name, merge_func in merge_funcs.items()]


@dataclass(frozen=True)
class OneTick:
    """A single run. Lookback windows are plain filters and results have no tick column.

    `hour`, `day` and `week` override the window lengths, e.g. for a collector that runs every ten minutes.
    """

    tick: datetime
    hour: timedelta = HOUR
    day: timedelta = DAY
    week: timedelta = WEEK

    keys = ()
    reach = ()

    def last_hour(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows with `column` in the hour before the tick."""
        return between(df, column, self.tick - self.hour, self.tick)

    def last_day(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows with `column` in the 24 hours before the tick."""
        return between(df, column, self.tick - self.day, self.tick)

    def last_week(
        self, df: DataFrame, column: str, open_start: bool = False
    ) -> DataFrame:
        """Filter to rows from midnight seven days earlier up to the tick. `open_start` makes the start exclusive."""
        start = _week_start(self.tick, self.week)
        return between(
            df, column, start + MICROSECOND if open_start else start, self.tick
        )

    def query_range(self, lookback_df: DataFrame) -> Column:
        """Build a predicate that limits any log to the query ID range of `lookback_df`."""
        return key_range_filter(lookback_df, "query_id")

    def with_week_marks(
        self, queries: DataFrame, values_df: DataFrame, value_col: str
    ) -> DataFrame:
        """Left join each query to its distinct `value_col` values. Both inputs must come from `last_week`."""
        return queries.join(
            values_df.select("query_id", value_col).distinct(), "query_id", "left"
        )

    def week_totals(
        self, df: DataFrame, keys: Sequence[str], merge_funcs: MergeFunctions
    ) -> DataFrame:
        """Aggregate the output of `last_week` by `keys`."""
        return df.groupBy(*keys).agg(*_merge_expressions(merge_funcs))

    def week_totals_with_queries(
        self, df: DataFrame, keys: Sequence[str], merge_funcs: MergeFunctions
    ) -> DataFrame:
        """Like `week_totals`, but also add the distinct query count as `queries`."""
        return df.groupBy(*keys).agg(
            *_merge_expressions(merge_funcs),
            count_distinct("query_id").alias("queries"),
        )


@dataclass(frozen=True)
class EveryTick:
    """All runs from `first` through `last`, defaulting to the log's full range. Results are keyed by `tick`.

    A row falls in the hourly or daily window of exactly one tick, but in the weekly window of up to eight.
    `last_week` only records those ticks in the validity columns (`reach`), which metrics keep until `week_totals`.
    """

    first: datetime | None = None
    last: datetime | None = None
    daily_hour: int = DAILY_HOUR

    keys = ("tick",)
    reach = VALIDITY_COLUMNS

    def last_hour(self, df: DataFrame, column: str) -> DataFrame:
        """Assign each row the hourly `tick` whose window contains `column`."""
        df = between(df, column, self.first and self.first - HOUR, self.last)
        return self._in_range(df.withColumn("tick", clock.hourly_tick(column)))

    def last_day(self, df: DataFrame, column: str) -> DataFrame:
        """Assign each row the daily `tick` whose window contains `column`."""
        df = between(df, column, self.first and self.first - DAY, self.last)
        return self._in_range(
            df.withColumn("tick", clock.daily_tick(column, self.daily_hour))
        )

    def last_week(
        self, df: DataFrame, column: str, open_start: bool = False
    ) -> DataFrame:
        """Add validity columns for the daily ticks whose weekly window contains `column`."""
        latest_start = (
            f"date({column} - INTERVAL 1 MICROSECOND)"
            if open_start
            else f"date({column})"
        )
        df = between(df, column, self.first and _week_start(self.first), self.last)
        return with_validity(
            df,
            clock.daily_tick(column, self.daily_hour),
            f"date_add({latest_start}, {WEEK.days})",
        )

    def query_range(self, lookback_df: DataFrame) -> Column:
        """Like `OneTick.query_range`, but skip computing bounds for the full history, where nothing can be pruned."""
        return (
            key_range_filter(lookback_df, "query_id")
            if self.first or self.last
            else lit(True)
        )

    def with_week_marks(
        self, queries: DataFrame, values_df: DataFrame, value_col: str
    ) -> DataFrame:
        """Like `OneTick.with_week_marks`, evaluated at each tick."""
        return left_join_per_tick(queries, values_df, "query_id", value_col)

    def week_totals(
        self, df: DataFrame, keys: Sequence[str], merge_funcs: MergeFunctions
    ) -> DataFrame:
        """Aggregate the output of `last_week` by tick and `keys`."""
        return (
            self._spread_totals(df, keys, merge_funcs)
            .groupBy("tick", *keys)
            .agg(*_merge_expressions(merge_funcs))
        )

    def week_totals_with_queries(
        self, df: DataFrame, keys: Sequence[str], merge_funcs: MergeFunctions
    ) -> DataFrame:
        """Like `week_totals`, but also add the distinct query count as `queries`.

        Distinct counts are not additive across days. When a query has several rows, each row
        therefore counts it only at the ticks that its earlier rows do not cover.
        """
        counted_through = last_tick_of_earlier_rows([*keys, "query_id"], *merge_funcs)
        counted_df = df.withColumns(
            {"queries": lit(1), "counted_through": counted_through}
        )
        return (
            self._spread_totals(
                counted_df, keys, {**merge_funcs, "queries": F.sum}, "counted_through"
            )
            .groupBy("tick", *keys)
            .agg(
                *_merge_expressions(merge_funcs),
                expr("sum(if(tick <= counted_through, 0, queries)) AS queries"),
            )
        )

    def _spread_totals(
        self,
        df: DataFrame,
        keys: Sequence[str],
        merge_funcs: MergeFunctions,
        *extra_keys: str,
    ) -> DataFrame:
        # A group has only a few totals per day, so it fits in one task and its exploded rows need no shuffle.
        daily_totals = df.groupBy(*keys, *self.reach, *extra_keys).agg(
            *_merge_expressions(merge_funcs)
        )
        return self._in_range(spread(daily_totals.repartition(*keys)))

    def _in_range(self, df: DataFrame) -> DataFrame:
        return between(
            df.drop(LOG_DATE), "tick", self.first, self.last and self.last + MICROSECOND
        )


Ticks = OneTick | EveryTick


def hourly_ticks(bounds: DataFrame) -> DataFrame:
    """Generate one `tick` per hour for the hour indexes `first_hour` through `last_hour`."""
    hours = bounds.selectExpr("explode(sequence(first_hour, last_hour)) AS hour_no")
    return hours.select(clock.from_units("hour_no", "HOUR").alias("tick"))


def ticks_spanning(df: DataFrame, column: str) -> DataFrame:
    """Generate the hourly ticks that cover the earliest through the latest value of `column`."""
    time_range = df.agg(F.min(column).alias("earliest"), F.max(column).alias("latest"))
    return hourly_ticks(
        time_range.select(
            (clock.to_units("earliest", "HOUR") + 1).alias("first_hour"),
            (clock.to_units("latest", "HOUR") + 1).alias("last_hour"),
        )
    )
