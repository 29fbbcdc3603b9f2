"""Maintain runtime totals per statement so that the longest-running statements can be queried at any time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, trim, xxhash64

from loadledger.functions import clock, terms
from loadledger.metrics.daily import TOP_STATEMENTS
from loadledger.operators.joins import broadcast_if_small
from loadledger.sources.logs import LogSource
from loadledger.sources.scratch import ScratchFolder
from loadledger.streaming.job import DistinctJob


class StatementTotals(DistinctJob):
    """Runtime totals per database and statement, deduplicated by query ID however late duplicates arrive."""

    keys = ("db_name", "statement_text")
    columns = {
        "db_name": "string",
        "statement_text": "string",
        "runs": "bigint",
        "total_sec": "bigint",
        "max_sec": "bigint",
        "last_run": "timestamp_ntz",
        "max_query_id": "bigint",
    }
    identity = {"query_id": "bigint"}
    merges = {
        "runs": F.sum,
        "total_sec": F.sum,
        "max_sec": F.max,
        "last_run": F.max,
        "max_query_id": F.max,
    }

    def changes(self, logs: LogSource) -> DataFrame:
        queries_df = logs["query_log"].filter(terms.IS_NOT_SYSTEM_QUERY)
        return queries_df.select(
            "query_id",
            "starttime",
            trim("db_name").alias("db_name"),
            trim("querytxt").alias("statement_text"),
            clock.boundaries_crossed("starttime", "endtime", "SECOND").alias("seconds"),
        )

    def take_in(
        self, batch_df: DataFrame, first_seen_df: DataFrame, label: str
    ) -> None:
        increments_df = (
            batch_df.dropDuplicates(["query_id"])
            .join(first_seen_df, "query_id", "semi")
            .groupBy(*self.keys)
            .agg(
                count("*").alias("runs"),
                F.sum("seconds").alias("total_sec"),
                F.max("seconds").alias("max_sec"),
                F.max("starttime").alias("last_run"),
                F.max("query_id").alias("max_query_id"),
            )
        )
        with ScratchFolder(self.spark, "batch") as scratch:
            # The table holds every statement ever seen, so filter by key hash to avoid shuffling unchanged rows.
            increments_df, key_hash = scratch.keep(increments_df), xxhash64(*self.keys)
            changed_hashes_df = broadcast_if_small(
                increments_df.select(key_hash.alias("changed"))
            )
            existing_df = self.table.read(
                lambda df: df.join(
                    changed_hashes_df, key_hash == col("changed"), "semi"
                )
            )
            self.table.accumulate(increments_df, self.merges, label, existing_df)

    def longest_running(self, top: int = TOP_STATEMENTS) -> DataFrame:
        """Return the `top` statements ranked by cumulative runtime."""
        return self.read().orderBy(desc("total_sec"), desc("max_query_id")).limit(top)
