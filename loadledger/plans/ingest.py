"""Ingest overlapping text exports into a deduplicated query table for later metric runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from loadledger.operators.joins import key_range_filter
from loadledger.sources.delimited import MALFORMED_LINE, read_delimited
from loadledger.sources.schemas import LOG_COLUMNS, LOG_DATE
from loadledger.sources.scratch import ScratchFolder
from loadledger.sources.tables import BatchTable

ACCEPTED = "accepted"

_COLUMNS = LOG_COLUMNS["query_log"]
_VERDICT_SQL = f"""CASE
    WHEN {MALFORMED_LINE} IS NOT NULL OR query_id IS NULL OR starttime IS NULL THEN 'malformed'
    WHEN userid IS NULL THEN 'no_user'
    WHEN endtime IS NULL THEN 'no_end'
    WHEN endtime < starttime THEN 'ends_before_start'
    ELSE '{ACCEPTED}'
END"""


class QueryLogStore:
    """A table of accepted queries, partitioned by start date, and a quarantine table for invalid rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._queries = BatchTable(
            spark, f"{path}/queries", _COLUMNS | {LOG_DATE: "date"}, LOG_DATE
        )
        self._quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            _COLUMNS | {"verdict": "string", MALFORMED_LINE: "string"},
        )

    def ingest(self, input_path: str) -> dict[str, int]:
        """Merge a batch of delimited text files on `query_id` and return the count of new rows per verdict.

        Rows with the same `query_id` are duplicates, so the merge is insert-only. This makes ingestion
        idempotent: a batch can be retried whether or not the first attempt finished.
        """
        with ScratchFolder(self.spark, "ingest") as scratch:
            parsed_df = read_delimited(self.spark, input_path, _COLUMNS).withColumn(
                "verdict", expr(_VERDICT_SQL)
            )
            new_df = scratch.keep(
                self._unknown(scratch.keep(parsed_df, "delivered")), "new"
            )
            counts = dict(new_df.groupBy("verdict").count().collect())
            if ACCEPTED in counts:
                accepted_df = new_df.filter(f"verdict = '{ACCEPTED}'")
                self._queries.append(
                    accepted_df.withColumn(LOG_DATE, expr("date(starttime)"))
                )
            if counts.keys() - {ACCEPTED}:
                self._quarantine.append(
                    new_df.filter(f"verdict <> '{ACCEPTED}'").hint("rebalance")
                )
        return counts

    def queries(self) -> DataFrame:
        """Return the accepted queries, usable in place of `query_log`."""
        return self._queries.read()

    def quarantine(self) -> DataFrame:
        """Return the rows that failed validation, with the reason in `verdict`."""
        return self._quarantine.read()

    def verdicts(self) -> DataFrame:
        """Return all accepted and quarantined rows with their `verdict`."""
        accepted_df = self.queries().selectExpr(*_COLUMNS, f"'{ACCEPTED}' AS verdict")
        return accepted_df.union(self.quarantine().selectExpr(*_COLUMNS, "verdict"))

    def _unknown(self, incoming_df: DataFrame) -> DataFrame:
        """Return the deduplicated incoming rows that are not stored yet.

        Malformed rows are matched on their full content, so they cannot block a valid row with the same `query_id`.
        """
        is_malformed = col("verdict") == "malformed"
        quarantine_df = self.quarantine()
        existing_ids = (
            self.queries()
            .select("query_id")
            .union(quarantine_df.filter(~is_malformed).select("query_id"))
        )
        well_formed_df = (
            incoming_df.filter(~is_malformed)
            .dropDuplicates(["query_id"])
            .join(
                existing_ids.filter(key_range_filter(incoming_df, "query_id")),
                "query_id",
                "anti",
            )
        )
        existing_malformed_df = quarantine_df.filter(is_malformed).select(
            *incoming_df.columns
        )
        return well_formed_df.unionByName(
            incoming_df.filter(is_malformed).distinct().subtract(existing_malformed_df)
        )
