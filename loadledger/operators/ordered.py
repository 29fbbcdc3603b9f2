"""Order-dependent aggregates over groups of any size.

A window over a whole group sends that group to one task. To avoid this, the integer ordering column is
bucketed into blocks: one window runs over a group's block totals and another within each block. Their
partition sizes are bounded by the number of blocks and the block size, regardless of the group's size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, shiftright, zeroifnull

# A block spans about four seconds when the ordering column is in microseconds.
_BLOCK_BITS = 22


def preceding_window(keys: Sequence[str], *order_cols: str) -> WindowSpec:
    """Return a window over all preceding rows with the same keys, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_blocks(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    # A later join infers this filter for only one of its two branches. Making it explicit lets them share a shuffle.
    not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in (*keys, order_col, "block")
    )
    return df.withColumn("block", shiftright(order_col, _BLOCK_BITS)).filter(not_null)


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `<column>_before` by combining the aggregates of preceding blocks and of preceding rows in the block."""
    df = _assign_blocks(df, keys, order_col)
    block_keys = [*keys, "block"]
    cross_block_window = preceding_window(keys, "block")
    in_block_window = preceding_window(block_keys, order_col)
    block_prefixes = (
        df.groupBy(*block_keys)
        .agg(*(agg_func(name).alias(name) for name in columns))
        .select(
            *block_keys,
            *(
                agg_func(name).over(cross_block_window).alias(f"{name}_before")
                for name in columns
            ),
        )
    )
    running_aggs = {
        f"{name}_before": combine_func(
            col(f"{name}_before"), agg_func(name).over(in_block_window)
        )
        for name in columns
    }
    return df.join(block_prefixes, block_keys).withColumns(running_aggs).drop("block")


def with_sums_before(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_before`, the running sum over the group's preceding rows (0 for the first row).

    `df` must have one row per combination of `keys` and `order_col`, with no nulls in those columns.
    """
    return _accumulate(
        df, keys, order_col, columns, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def with_max_before(
    df: DataFrame, keys: Sequence[str], order_col: str, column: str
) -> DataFrame:
    """Like `with_sums_before`, but add the running maximum (null for the first row)."""
    return _accumulate(df, keys, order_col, [column], F.max, greatest)


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's `size` and the exact `median` of the integer `value_col`.

    Keys and values must not be null. Per-block counts identify the one or two blocks that contain
    the median, and only those are sorted.
    """
    block_keys = [*keys, "block"]
    value_counts = _assign_blocks(
        df.groupBy(*keys, value_col).agg(count("*").alias("n")), keys, value_col
    )
    contains_median = "below <= size div 2 AND below + n > (size - 1) div 2"
    median_blocks = (
        value_counts.groupBy(*block_keys)
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "below", zeroifnull(F.sum("n").over(preceding_window(keys, "block")))
        )
        .withColumn("size", F.sum("n").over(Window.partitionBy(*keys)))
        .filter(contains_median)
        .drop("n")
    )
    return (
        value_counts.join(median_blocks, block_keys)
        .withColumn(
            "below",
            col("below")
            + zeroifnull(F.sum("n").over(preceding_window(block_keys, value_col))),
        )
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.max("size").alias("size"), avg(value_col).alias("median"))
    )
