"""Stream metrics from the queue log into the metric repository."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from loadledger.functions import terms
from loadledger.metrics import hourly
from loadledger.operators.ticks import EveryTick
from loadledger.repository.schema import METRIC_COLUMNS
from loadledger.repository.store import MetricRepository
from loadledger.sources import files
from loadledger.sources.logs import LogSource
from loadledger.streaming.job import UpsertJob


class RepositoryFeed(UpsertJob):
    """Update `queue_wait` and `runtime_by_queue` in a repository, writing each result set exactly once.

    The stream emits only the queues that changed, but a result set covers all queues for its hour.
    The job's own table holds the metrics for every queue and is used to overwrite each affected hour in full.
    """

    keys = ("tick", "wlm_queue_id")
    columns = {
        "tick": "timestamp_ntz",
        "wlm_queue_id": "bigint",
        "waited_micros": "bigint",
        "user_stays": "bigint",
        "lasthour_wlm_maxqueryexecutiontime_sec": "double",
        "lasthour_wlm_avgqueryexecutiontime_sec": "double",
    }

    def __init__(self, spark: SparkSession, path: str, repository: MetricRepository):
        super().__init__(spark, path)
        self.repository = repository

    def changes(self, logs: LogSource) -> DataFrame:
        queue_entries_df = logs["queue_log"].filter(
            f"{terms.HAS_QUEUE_WAIT} OR {terms.IS_NOT_SYSTEM_QUERY}"
        )
        return (
            EveryTick()
            .last_hour(queue_entries_df, "queue_start_time")
            .withColumn(
                "millis",
                when(expr(terms.IS_NOT_SYSTEM_QUERY), hourly.wait_and_run_millis()),
            )
            .groupBy("tick", col("service_class").alias("wlm_queue_id"))
            .agg(
                expr(
                    f"sum(if({terms.HAS_QUEUE_WAIT}, total_queue_time, NULL)) AS waited_micros"
                ),
                expr(f"count_if({terms.IS_NOT_SYSTEM_QUERY}) AS user_stays"),
                *hourly.runtime_aggregates("lasthour_wlm"),
            )
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        affected_ticks_df = self.table.upsert(batch_df, label).select("tick").distinct()
        metrics_df = self.table.read().join(affected_ticks_df, "tick", "semi")
        waits_by_tick = metrics_df.filter("waited_micros > 0").groupBy("tick")
        results = {
            "queue_wait": waits_by_tick.agg(
                expr("sum(waited_micros) / 1e6 AS lasthour_wlm_queuetime")
            ),
            "runtime_by_queue": metrics_df.filter("user_stays > 0").select(
                "tick", *METRIC_COLUMNS["runtime_by_queue"]
            ),
        }
        # The idempotency key needs the stream ID: batch IDs restart, and successive streams may share a repository.
        stream_id = json.loads(
            files.read_text(self.spark, f"{self.progress_path}/metadata")
        )["id"]
        self.repository.replace(results, affected_ticks_df, once=f"{stream_id}-{label}")
