"""Incrementally maintain one profile per query from four logs whose rows arrive at different times."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, first, lit

from loadledger.functions import terms
from loadledger.operators.combine import JobPool, union_by_name
from loadledger.sources.logs import LogSource
from loadledger.sources.schemas import LOG_COLUMNS
from loadledger.sources.scratch import ScratchFolder
from loadledger.sources.sightings import (
    ID_BLOCK,
    DeduplicationStore,
    filter_by_id_range,
    materialize_query_counts,
    with_id_block,
)
from loadledger.sources.tables import KeyedTable

PROFILE_COLUMNS = {
    "query_id": "bigint",
    "userid": "bigint",
    "querytxt": "string",
    "starttime": "timestamp_ntz",
    "endtime": "timestamp_ntz",
    "last_queue": "bigint",
    "wait_sec": "double",
    "scanned_tables": "bigint",
    "scanned_rows": "bigint",
    "sent_packets": "bigint",
    "spilled": "boolean",
    "alerts": "bigint",
}

# The column expressions that each log contributes to a query's profile.
_COLUMNS_BY_LOG = {
    "query_log": ("userid", "querytxt", "starttime", "endtime"),
    "queue_log": (
        "queue_start_time",
        "service_class",
        "greatest(total_queue_time, 0) AS waited_micros",
    ),
    "step_log": (
        f"if({terms.IS_SCAN}, tbl, NULL) AS tbl",
        f"if({terms.IS_SCAN}, row_count, NULL) AS scanned_rows",
        f"if({terms.IS_NETWORK_STEP}, packets, NULL) AS sent_packets",
        f"{terms.IS_SPILL} AS spilled",
    ),
    "alert_log": ("1L AS alerts",),
}

# Legacy schema: older stores hold each row's hash and profile inputs instead of the raw log row.
_DIGESTED_COLUMNS = {
    "query_id": "bigint",
    "row_digest": "binary",
    **{name: PROFILE_COLUMNS[name] for name in _COLUMNS_BY_LOG["query_log"]},
    "queue_start_time": "timestamp_ntz",
    **dict.fromkeys(
        (
            "service_class",
            "waited_micros",
            "tbl",
            "scanned_rows",
            "sent_packets",
            "alerts",
        ),
        "bigint",
    ),
    "spilled": "boolean",
}


class QueryProfiles:
    """A store of query profiles and the deduplicated log rows they are built from.

    The log rows are used to detect duplicates in later batches and to recompute a profile from its query's
    full history, so batch order does not matter. Unlike hashes, they compress as well as the logs do.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._logs = {
            name: DeduplicationStore(spark, f"{path}/seen/{name}", LOG_COLUMNS[name])
            for name in _COLUMNS_BY_LOG
        }
        self._digested = DeduplicationStore(spark, f"{path}/facts", _DIGESTED_COLUMNS)
        columns = PROFILE_COLUMNS | {ID_BLOCK: "bigint"}
        self._profiles = KeyedTable(
            spark, f"{path}/profiles", columns, [ID_BLOCK, "query_id"], ID_BLOCK
        )

    def load(self, source: LogSource) -> int:
        """Upsert the profiles of queries with new rows in `source` and return the number of profiles written."""
        with ScratchFolder(self.spark, "profiles") as scratch, JobPool(
            self.spark
        ) as pool:
            logs = [
                self._undigested(name, source[name], scratch) for name in self._logs
            ]
            stage_results = pool.map(
                DeduplicationStore.stage, self._logs.values(), logs
            )
            staged_writes = {
                name: write for name, write in zip(self._logs, stage_results) if write
            }
            if not staged_writes:
                return 0
            new_logs = {
                name: self._logs[name].table.scan([batch])
                for name, (_, batch) in staged_writes.items()
            }
            # Write profiles before committing the log rows, so a retry after a failure still treats the rows as new.
            profiles = self._profiles.upsert(
                with_id_block(self._renewed(new_logs, scratch))
            )
            for name, write in staged_writes.items():
                self._logs[name].remember(*write)
            return profiles.count()

    def read(self) -> DataFrame:
        """Return all profiles."""
        return self._profiles.read().drop(ID_BLOCK)

    def of_queries(self, query_ids: DataFrame) -> DataFrame:
        """Return the profiles whose `query_id` is in `query_ids`, such as a report's sample queries."""
        return filter_by_id_range(self._profiles.read(), query_ids).join(
            query_ids, "query_id", "semi"
        )

    def _undigested(
        self, log_name: str, log_df: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        """Drop incoming log rows whose hashes are already in the legacy store."""
        if not self._digested.table.batches():
            return log_df
        hashed_df = log_df.withColumn(
            "row_digest",
            terms.hash_texts(
                *(f"string({column})" for column in LOG_COLUMNS[log_name])
            ),
        )
        unmatched_df = hashed_df.join(
            self._digested.covering(log_df), ["query_id", "row_digest"], "anti"
        )
        return scratch.keep(unmatched_df.drop("row_digest"), log_name)

    def _renewed(
        self, new_logs: Mapping[str, DataFrame], scratch: ScratchFolder
    ) -> DataFrame:
        """Recompute the profiles of the queries in `new_logs` from their new and previously stored rows."""
        affected_ids, id_range = (
            union_by_name(log_df.select("query_id") for log_df in new_logs.values()),
            None,
        )
        if any(
            store.table.batches() for store in (*self._logs.values(), self._digested)
        ):
            affected_ids, id_range = materialize_query_counts(affected_ids, scratch)
        legacy_df = self._digested.covering(affected_ids, id_range).withColumn(
            "is_new", lit(False)
        )

        def load_inputs(*log_names: str) -> DataFrame:
            new_dfs = (
                _select_profile_inputs(name, new_logs[name]).withColumn(
                    "is_new", lit(True)
                )
                for name in log_names
                if name in new_logs
            )
            existing_dfs = (
                _select_profile_inputs(
                    name, self._logs[name].covering(affected_ids, id_range)
                )
                for name in log_names
            )
            return union_by_name([*new_dfs, *existing_dfs, legacy_df])

        return _profiles(
            load_inputs("query_log", "queue_log"), load_inputs("step_log", "alert_log")
        )


def _select_profile_inputs(log_name: str, log_df: DataFrame) -> DataFrame:
    return log_df.selectExpr("query_id", *_COLUMNS_BY_LOG[log_name])


def _profiles(query_and_queue_df: DataFrame, step_and_alert_df: DataFrame) -> DataFrame:
    """Build a profile for each query with at least one input row flagged `is_new`.

    Aggregating strings requires a sort, so steps and alerts, which make up most of the input, are pre-aggregated.
    """
    sum_cols = ("scanned_rows", "sent_packets", "alerts")
    flag_cols = ("spilled", "is_new")
    totals = step_and_alert_df.groupBy("query_id").agg(
        expr("count(DISTINCT tbl) AS scanned_tables"),
        *(expr(f"sum({name}) AS {name}") for name in sum_cols),
        *(expr(f"any({name} IS TRUE) AS {name}") for name in flag_cols),
    )
    detail_cols = [
        *_COLUMNS_BY_LOG["query_log"],
        "queue_start_time",
        "service_class",
        "waited_micros",
    ]
    return (
        union_by_name(
            [query_and_queue_df.select("query_id", "is_new", *detail_cols), totals]
        )
        .groupBy("query_id")
        .agg(
            # Query log rows with the same ID are duplicates, so any non-null value can be used.
            *(
                first(name, ignorenulls=True).alias(name)
                for name in _COLUMNS_BY_LOG["query_log"]
            ),
            expr(
                "max(struct(queue_start_time, service_class)).service_class AS last_queue"
            ),
            expr("zeroifnull(sum(waited_micros)) / 1e6 AS wait_sec"),
            *(
                expr(f"zeroifnull(sum({name})) AS {name}")
                for name in ("scanned_tables", *sum_cols)
            ),
            *(expr(f"any({name} IS TRUE) AS {name}") for name in flag_cols),
        )
        .filter("is_new")
        .select(*PROFILE_COLUMNS)
    )
