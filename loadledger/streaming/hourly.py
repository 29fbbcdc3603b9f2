"""Streaming hourly metrics. Once a log is fully ingested, each table matches the batch-computed history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull

from loadledger.functions import terms
from loadledger.metrics import hourly
from loadledger.operators.combine import union_by_name
from loadledger.operators.joins import broadcast_if_small
from loadledger.operators.ticks import EveryTick
from loadledger.sources.logs import LogSource
from loadledger.sources.scratch import ScratchFolder
from loadledger.sources.tables import KeyedTable
from loadledger.streaming.job import DistinctJob, UpsertJob


class QueryRuntime(UpsertJob):
    """Maximum and average query runtime per hour."""

    keys = ("tick",)
    columns = {
        "tick": "timestamp_ntz",
        "lasthour_maxqueryexecutiontime_sec": "double",
        "lasthour_avgqueryexecutiontime_sec": "double",
    }

    def changes(self, logs: LogSource) -> DataFrame:
        return hourly.query_runtime(logs["query_log"], EveryTick())


class QueueWaitByQueue(UpsertJob):
    """Total wait in seconds per hour and user queue, using a stream-static join with the queue configuration."""

    keys = ("tick", "wlm_queue_id")
    columns = {
        "tick": "timestamp_ntz",
        "wlm_queue_id": "bigint",
        "lasthour_wlm_total_queuetime_by_queue": "double",
    }

    def changes(self, logs: LogSource) -> DataFrame:
        waits_df = hourly.filter_user_queues(
            logs["queue_log"].filter(terms.HAS_QUEUE_WAIT),
            broadcast_if_small(logs["cluster_config"]),
        )
        return hourly.sum_wait_by_queue(
            EveryTick().last_hour(waits_df, "queue_start_time"), EveryTick()
        )


class QueueLoad(DistinctJob):
    """Exact distinct query count and maximum and average query duration per hour and queue."""

    keys = ("tick", "wlm_queue_id")
    identity = {"tick": "timestamp_ntz", "wlm_queue_id": "bigint", "query_id": "bigint"}
    merges = {
        "queries": F.sum,
        "timed_rows": F.sum,
        "total_millis": F.sum,
        "max_millis": F.max,
    }
    columns = {"tick": "timestamp_ntz", "wlm_queue_id": "bigint"} | dict.fromkeys(
        merges, "bigint"
    )

    def changes(self, logs: LogSource) -> DataFrame:
        queue_entries_df = EveryTick().last_hour(
            hourly.user_queue_entries(logs["queue_log"]), "queue_start_time"
        )
        return queue_entries_df.select(
            *self.identity, hourly.wait_and_run_millis().alias("millis")
        )

    def take_in(
        self, batch_df: DataFrame, first_seen_df: DataFrame, label: str
    ) -> None:
        durations_df = batch_df.selectExpr(
            *self.keys,
            "bigint(millis IS NOT NULL) AS timed_rows",
            "millis AS total_millis",
            "millis AS max_millis",
        )
        query_counts_df = first_seen_df.selectExpr(*self.keys, "1L AS queries")
        self.table.accumulate(
            union_by_name([query_counts_df, durations_df]), self.merges, label
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.keys,
            "queries AS lasthour_wlm_query_count",
            "max_millis / 1000 AS lasthour_wlm_maxqueryexecutiontime_sec",
            "try_divide(total_millis, timed_rows) / 1000 AS lasthour_wlm_avgqueryexecutiontime_sec",
        )


class AlertsAndSpills(DistinctJob):
    """Exact hourly counts of user queries with alerts and with disk spills, from the alert and step logs."""

    keys = ("tick",)
    identity = {"tick": "timestamp_ntz", "query_id": "bigint", "is_spill": "boolean"}
    merges = {
        "lasthour_perf_alert_count": F.sum,
        "lasthour_queries_spilled_to_disk_count": F.sum,
    }
    columns = {"tick": "timestamp_ntz"} | dict.fromkeys(merges, "bigint")

    def changes(self, logs: LogSource) -> DataFrame:
        alerts_df = EveryTick().last_hour(
            logs["alert_log"].filter(terms.IS_USER_QUERY), "event_time"
        )
        spills_df = EveryTick().last_hour(
            hourly.user_spills(logs["step_log"]), "starttime"
        )
        return alerts_df.selectExpr("tick", "query_id", "false AS is_spill").union(
            spills_df.selectExpr("tick", "query_id", "true AS is_spill")
        )

    def take_in(
        self, batch_df: DataFrame, first_seen_df: DataFrame, label: str
    ) -> None:
        increments_df = first_seen_df.selectExpr(
            "tick", "bigint(NOT is_spill)", "bigint(is_spill)"
        ).toDF(*self.columns)
        self.table.accumulate(increments_df, self.merges, label)


class HeavyDistribution(UpsertJob):
    """Hourly count of redistribution steps in network-heavy queries.

    Spark cannot chain two aggregations in update mode. The stream aggregates by query and hour and upserts
    the few candidates that may exceed the threshold into a table, from which affected hours are re-aggregated.
    """

    keys = ("tick",)
    columns = {"tick": "timestamp_ntz", "lasthour_internal_broadcasting": "bigint"}

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        columns = {
            "day": "date",
            "tick": "timestamp_ntz",
            "query_id": "bigint",
            "steps": "bigint",
            "packets": "bigint",
        }
        self.queries = KeyedTable(
            spark, f"{path}/queries", columns, ["day", "tick", "query_id"], "day"
        )

    def changes(self, logs: LogSource) -> DataFrame:
        # This sum never decreases, so a query is still emitted if a negative count takes it back below the threshold.
        positive_packet_sum = expr("sum(greatest(packets, 0)) AS ever_sent")
        totals_df = hourly.distribution_by_query(
            logs["step_log"], EveryTick(), positive_packet_sum
        )
        return totals_df.filter(f"ever_sent > {hourly.HEAVY_PACKETS}").withColumn(
            "day", expr("date(tick)")
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        with ScratchFolder(self.spark, "batch") as scratch:
            updates_df = scratch.keep(batch_df)
            affected_days = updates_df.agg(collect_set("day")).first()[0]
            if not affected_days:
                return
            self.queries.upsert(updates_df, label)
            heavy_steps = expr(
                f"sum(steps) FILTER (WHERE packets > {hourly.HEAVY_PACKETS})"
            )
            hourly_df = (
                self.queries.read()
                .filter(col("day").isin(affected_days))
                .groupBy("tick")
                .agg(heavy_steps.alias("lasthour_internal_broadcasting"))
                .join(updates_df.select("tick").distinct(), "tick", "semi")
            )
            self.table.upsert(
                hourly_df.withColumn(
                    "deleted", isnull("lasthour_internal_broadcasting")
                ),
                label,
            )
