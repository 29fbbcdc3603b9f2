"""Persistent deduplication of log rows, so each is counted once no matter how late a duplicate arrives."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    shiftright,
)

from loadledger.sources.scratch import ScratchFolder
from loadledger.sources.tables import Batch, BatchTable, TableState

# Partition by blocks of about 16 million query ids. Ids increase over time, so older partitions soon go cold.
ID_BLOCK, _ID_BLOCK_BITS = "id_block", 24

# Target rows per hash partition of query ids, small enough for one task to deduplicate in memory.
ROWS_PER_RANGE = 250_000

# Skew threshold: queries with more rows than this are deduplicated separately, not partitioned by query id.
CROWDED_ROWS = 10_000

# Number of 64-bit words in the query id bitmap, capping it at 2 MB for any number of queries.
FLAG_WORDS = 1 << 18

# Inclusive (min, max) range of query ids. Empty input yields the empty range (0, -1).
IdRange = tuple[int, int]
_ID_RANGE_EXPRS = (
    "zeroifnull(min(query_id)) AS low",
    "coalesce(max(query_id), -1) AS high",
)


def with_id_block(rows: DataFrame) -> DataFrame:
    """Add the `ID_BLOCK` partition column, derived from `query_id`."""
    return rows.withColumn(ID_BLOCK, shiftright("query_id", _ID_BLOCK_BITS))


def materialize_query_counts(
    rows: DataFrame, scratch: ScratchFolder
) -> tuple[DataFrame, IdRange]:
    """Return a scratch table of row counts (`size`) per `query_id` and the id range, computed in one pass."""
    observation = Observation()
    counts_df = rows.groupBy("query_id").agg(count("*").alias("size"))
    materialized_df = scratch.keep(
        counts_df.observe(observation, *map(expr, _ID_RANGE_EXPRS)), "queries"
    )
    return materialized_df, (observation.get["low"], observation.get["high"])


def filter_by_id_range(
    stored_df: DataFrame, incoming_df: DataFrame, id_range: IdRange | None = None
) -> DataFrame:
    """Filter `stored_df` to the query id range of `incoming_df`, pruning other `ID_BLOCK` partitions.

    Pass a precomputed `id_range` to avoid scanning `incoming_df`.
    """
    min_id, max_id = id_range or incoming_df.selectExpr(*_ID_RANGE_EXPRS).first()
    partition_filter = col(ID_BLOCK).between(
        min_id >> _ID_BLOCK_BITS, max_id >> _ID_BLOCK_BITS
    )
    return stored_df.filter(
        partition_filter & col("query_id").between(min_id, max_id)
    ).drop(ID_BLOCK)


def _sort_by_id(rows: DataFrame) -> DataFrame:
    """Add `ID_BLOCK` and sort. Writes sort by partition anyway; also sorting by id enables Parquet page skipping."""
    return with_id_block(rows).sortWithinPartitions(ID_BLOCK, "query_id")


def _bitmap_join(rows: DataFrame, queries: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on a broadcast `query_id` bitmap without shuffling `rows`. Hash collisions also match."""
    word = expr(f"shiftright(xxhash64(bigint(query_id)), 6) & {FLAG_WORDS - 1}")
    mask = expr("shiftleft(1L, int(xxhash64(bigint(query_id)) & 63))")
    bitmap = queries.groupBy(word.alias("flag_word")).agg(bit_or(mask).alias("flags"))
    return rows.join(
        broadcast(bitmap),
        (word == col("flag_word")) & (mask.bitwiseAND(col("flags")) != 0),
        how,
    )


class DeduplicationStore:
    """A persistent set of distinct rows with the given `columns`, which must include `query_id`.

    Spark's streaming deduplication has no map-side aggregation, so one task would get every copy of a hot key.
    This store keeps its state in Parquet and deduplicates skewed queries with a regular aggregation. Other rows
    are partitioned by query id: a query's rows are similar, so they compress well in shuffles and on disk.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self.columns = list(columns)
        self.table = BatchTable(spark, path, {**columns, ID_BLOCK: "bigint"}, ID_BLOCK)

    def covering(
        self, queries: DataFrame, id_range: IdRange | None = None
    ) -> DataFrame:
        """Return stored rows for the ids in `queries`, with only a few false positives even if the ids are sparse."""
        if not self.table.batches():
            return self.table.read().select(self.columns)
        return _bitmap_join(
            filter_by_id_range(self.table.read(), queries, id_range), queries, "semi"
        ).select(self.columns)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the distinct rows that are not already in the store."""
        return self._compare(rows)[0]

    def stage(self, rows: DataFrame) -> tuple[TableState, Batch] | None:
        """Stage the unseen rows, if any. They remain unseen until the result is committed with `remember`."""
        with ScratchFolder(self.table.spark, "sightings") as scratch:
            unseen_df, has_new_queries = self._compare(rows, scratch)
            return (
                self.table.stage(_sort_by_id(unseen_df))
                if has_new_queries or not unseen_df.isEmpty()
                else None
            )

    def remember(self, state: TableState, batch: Batch) -> Batch:
        """Commit a staged batch, marking its rows as seen."""
        self.table.commit(state, [*state.batches, batch])
        return batch

    def add(self, rows: DataFrame, label: str) -> DataFrame:
        """Store and return the unseen rows. Retrying with the latest label returns the same rows."""
        batch = self.table.labelled(label) or self.remember(
            *self.table.stage(_sort_by_id(self.unseen(rows)), label)
        )
        return self.table.scan([batch]).select(self.columns)

    def _compare(
        self, rows: DataFrame, scratch: ScratchFolder | None = None
    ) -> tuple[DataFrame, bool]:
        """Return the unseen rows and whether any query is new, which is determined from the ids alone.

        The lookup of stored rows uses the incoming ids several times. Pass `scratch` to materialize them once.
        """
        queries_df = rows.selectExpr("query_id", "1L AS size")
        id_range = None
        if scratch and self.table.batches():
            queries_df, id_range = materialize_query_counts(rows, scratch)
        stored_df = self.covering(queries_df, id_range).withColumn("known", lit(True))
        union_df = rows.select(*self.columns, lit(False).alias("known")).union(
            stored_df
        )
        counts_df = (
            queries_df.withColumn("known", lit(False))
            .union(stored_df.selectExpr("query_id", "1L AS size", "known"))
            .groupBy("query_id")
            .agg(F.sum("size").alias("size"), bool_or("known").alias("known"))
        )
        summary_exprs = (
            "zeroifnull(sum(size))",
            "zeroifnull(max(size))",
            "any(NOT known) IS TRUE",
        )
        total_rows, max_query_rows, has_new_queries = counts_df.selectExpr(
            *summary_exprs
        ).first()
        num_partitions = total_rows // ROWS_PER_RANGE + 1
        # Use hash partitioning because `repartitionByRange` would need an extra scan to sample its bounds.
        if max_query_rows <= CROWDED_ROWS:
            return (
                self._not_known(union_df.repartition(num_partitions, "query_id")),
                has_new_queries,
            )
        hot_keys_df = counts_df.filter(col("size") > CROWDED_ROWS)
        unskewed_df = _bitmap_join(union_df, hot_keys_df, "anti").repartition(
            num_partitions, "query_id"
        )
        return (
            self._not_known(_bitmap_join(union_df, hot_keys_df, "semi")).union(
                self._not_known(unskewed_df)
            ),
            has_new_queries,
        )

    def _not_known(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(self.columns)
            .agg(bool_or("known").alias("known"))
            .filter("NOT known")
            .drop("known")
        )
