"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    lit,
    row_number,
)

from loadledger.operators.joins import lookup_join
from loadledger.sources.scratch import ScratchFolder

# Maximum row count for broadcasting a lookup table, assuming rows under about 1 KB.
BROADCAST_LOOKUP_ROWS = 20_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ScratchFolder):
    """A scratch folder for jobs whose shuffles are as large as the corpus.

    Once a table is materialized, its upstream shuffle files are no longer needed, so Spark is configured to
    delete them immediately. Peak disk usage then depends on the largest step rather than the sum of all steps.
    """

    def keep(self, rows: DataFrame, name: str = "rows") -> DataFrame:
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(rows, name)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in a separate folder that outlives this workspace."""
        return Workspace(self.spark, "result").keep(rows)


def create_literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[str]]
) -> DataFrame:
    """Create a small DataFrame from string literals, evaluated entirely in the JVM."""
    df = spark.range(1, numPartitions=1).select(
        explode(lit([list(row) for row in rows])).alias("row")
    )
    return df.select(
        *(col("row")[index].alias(name) for index, name in enumerate(columns))
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def has_duplicate_keys(rows: DataFrame, key: str | list[str]) -> bool:
    """Return whether any `key` value occurs more than once. Only the key columns are read."""
    return not rows.groupBy(key).agg(count("*").alias("n")).filter("n > 1").isEmpty()


def deduplicate_by_key(
    rows: DataFrame, key: str | list[str], *order_by: str
) -> DataFrame:
    """Drop rows with a null `key` and keep the first row per key, sorted ascending by `order_by`.

    Nulls sort last. The duplicate check reads only the key columns, so the other columns are not
    shuffled when the keys are already unique.
    """
    rows = rows.dropna(subset=key)
    if not has_duplicate_keys(rows, key):
        return rows
    rank_col = unique_column_name(rows, "rank")
    window = Window.partitionBy(key).orderBy(
        *(asc_nulls_last(name) for name in order_by)
    )
    return (
        rows.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a materialized `lookup` with few rows per key, broadcasting it if small and splitting hot keys otherwise.

    Runs a count on `lookup` unless `lookup_rows` is provided.
    """
    if (
        lookup.count() if lookup_rows is None else lookup_rows
    ) <= BROADCAST_LOOKUP_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return lookup_join(rows, lookup, keys, how)
