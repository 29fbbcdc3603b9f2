"""Join helpers that limit scan size and handle data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    xxhash64,
)

from loadledger.operators.combine import union_by_name
from loadledger.sources.scratch import materialize

# Join keys with more rows than this are treated as hot keys and salted.
ROWS_PER_TASK = 2_000_000

# Maximum row count for broadcasting a table with a few numeric columns.
BROADCAST_ROWS = 500_000

# Keys with more rows than this are pre-aggregated to avoid a large sort in a single task.
SORTED_ROWS_PER_KEY = 100_000

# Maximum number of keys in an IN predicate.
LISTED_KEYS = 1_000


def key_range_filter(other_df: DataFrame, key: str) -> Column:
    """Build a predicate that limits `key` to its min/max range in `other_df`. Rows outside it cannot match.

    Query IDs increase over time. When a job joins one hour or week of a log to the full history of another,
    this lets Parquet statistics, or the database, skip the rest of that other log. The bounds are computed
    eagerly: as subqueries, Spark would merge them into a struct that cannot be pushed down to the scan.
    """
    min_key, max_key = other_df.agg(F.min(key), F.max(key)).first()
    return col(key).between(lit(min_key), lit(max_key))


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within `BROADCAST_ROWS`. Use on narrow, cheap-to-read tables."""
    return broadcast(lookup_df) if lookup_df.count() <= BROADCAST_ROWS else lookup_df


def preaggregate_skewed_keys(
    rows: DataFrame, key: str, agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate the rows of skewed keys with `agg_func`, leaving other rows unchanged.

    Aggregating before a join costs an extra shuffle, which only skewed keys need. They are detected by an
    eager pass over `key`. If there are too many for an IN predicate, all rows are aggregated.
    """
    skewed_keys = (
        rows.groupBy(key)
        .count()
        .filter(col("count") > SORTED_ROWS_PER_KEY)
        .take(LISTED_KEYS + 1)
    )
    if not skewed_keys:
        return rows
    if len(skewed_keys) > LISTED_KEYS:
        return agg_func(rows)
    is_skewed = col(key).isNull() | col(key).isin(
        [value for value, _ in skewed_keys if value is not None]
    )
    return union_by_name([rows.filter(~is_skewed), agg_func(rows.filter(is_skewed))])


def distinct_for_join(
    rows: DataFrame, keys: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows, reusing the shuffle and sort that a join on `keys` already requires.

    The `summed` columns are excluded from the comparison and summed across duplicates. All rows of a key
    go to one task, so pre-aggregate skewed keys first.
    """
    key_window = Window.partitionBy(*keys).orderBy(*rows.drop(*keys, *summed).columns)
    duplicates_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    sums = {name: F.sum(name).over(duplicates_window) for name in summed}
    is_first = row_number().over(key_window) == rank().over(key_window)
    return (
        rows.withColumns(sums | {"is_first": is_first})
        .filter("is_first")
        .drop("is_first")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup_df` with few rows per key, salting hot keys.

    Each hot key gets a number of salts proportional to its row count, and only its lookup rows are
    replicated. Spark's adaptive skew handling does not apply when the lookup was just aggregated on
    the join key, which is the usual case here. The salt is a hash of the row, so remove exact duplicates
    first. Pass `row_count`, if known, to skip hot key detection on small inputs. If `rows` is expensive
    to compute, pass the DataFrame it was aggregated from as `origin` to detect hot keys there instead.
    """
    keys = list(keys)
    if row_count is not None and row_count <= ROWS_PER_TASK:
        return rows.join(lookup_df, keys, how)
    hot_keys = (
        (rows if origin is None else origin)
        .groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {ROWS_PER_TASK}) AS salts"))
        .filter("salts > 1")
    )
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return rows.join(lookup_df, keys, how)
    if hot_key_count <= BROADCAST_ROWS:
        hot_keys = broadcast(hot_keys)
    num_salts = expr("coalesce(salts, 1)")
    salted_df = rows.join(hot_keys, keys, "left").withColumn(
        "salt", pmod(xxhash64(*rows.columns), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [*keys, "salt"], how)
        .drop("salt")
    )


def distinct_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct `rows` that match `keys_df` on all of its columns, which must be numeric.

    If `keys_df` has few enough rows, it is broadcast and only the matches are shuffled. Otherwise
    `rows` is deduplicated first so that hot keys can be salted.
    """
    keys_df = materialize(keys_df.distinct(), "wanted")
    if keys_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(keys_df), keys_df.columns, "semi").distinct()
    return lookup_join(rows.distinct(), keys_df, keys_df.columns, "semi", origin=rows)
