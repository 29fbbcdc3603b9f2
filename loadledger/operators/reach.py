"""Operators for rows that are valid at several daily ticks, without exploding them per tick.

A row's *validity* is its `first_tick` and the bitmask `day_bits`, where bit n means the row is valid n days
after that tick. Joins and partial aggregations use this compact form; only the totals are exploded into ticks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bit_or, col, expr, row_number, when

from loadledger.operators.ordered import preceding_window

VALIDITY_COLUMNS = ("first_tick", "day_bits")

_MAX_DAYS = 8


def with_validity(df: DataFrame, first_tick: Column, last_date: str) -> DataFrame:
    """Mark each row as valid at every daily tick from `first_tick` through the tick on `last_date`."""
    day_bits = expr(f"shiftleft(2, datediff({last_date}, date(first_tick))) - 1")
    return df.withColumn("first_tick", first_tick).withColumn("day_bits", day_bits)


def spread(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `tick` at which it is valid."""
    return (
        df.withColumn("day_no", expr(f"explode(sequence(0, {_MAX_DAYS - 1}))"))
        .filter("getbit(day_bits, day_no) = 1")
        .withColumn("tick", expr("first_tick + INTERVAL 1 DAY * day_no"))
        .drop("day_no", *VALIDITY_COLUMNS)
    )


def last_tick_of_earlier_rows(keys: Sequence[str], *tiebreakers: str) -> Column:
    """Return the latest tick at which any preceding row with the same keys is valid. Validity must be contiguous.

    Rows with equal validity are ordered by `tiebreakers`, so results are deterministic across task retries.
    """
    return expr("max(first_tick + INTERVAL 1 DAY * (bit_count(day_bits) - 1))").over(
        preceding_window(keys, *VALIDITY_COLUMNS, *tiebreakers)
    )


def left_join_per_tick(
    left_df: DataFrame, right_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Left join to the deduplicated `right_df` at each tick. `left_df` must have one row per `key`.

    A left row appears once per matching `value_col` value, for the ticks at which both sides are valid,
    and once with a null value for the ticks at which it has no match.
    """
    right_df = right_df.selectExpr(
        key, value_col, "first_tick AS marked_from", "day_bits AS marked_bits"
    ).distinct()
    day_offset = "datediff(date(marked_from), date(first_tick))"
    aligned_bits = (
        f"shiftright(shiftleft(marked_bits, {_MAX_DAYS} + {day_offset}), {_MAX_DAYS})"
    )
    matched_bits = expr(
        f"bit_or(if(abs({day_offset}) < {_MAX_DAYS}, day_bits & {aligned_bits}, 0)) AS shared"
    )
    key_window = Window.partitionBy(key)
    unmatched_bits = col("day_bits") - bit_or("shared").over(key_window)
    is_first = row_number().over(key_window.orderBy(value_col)) == 1
    return (
        left_df.join(right_df, key, "left")
        .groupBy(*left_df.columns, value_col)
        .agg(matched_bits)
        .withColumn("unmarked", when(is_first, unmatched_bits))
        .selectExpr(
            *left_df.drop("day_bits").columns,
            f"stack(2, {value_col}, shared, NULL, unmarked) AS ({value_col}, day_bits)",
        )
        .filter("day_bits > 0")
    )
