"""Detect congestion episodes in each queue by sessionizing the queue log stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, window

from loadledger.functions.clock import MICROS_PER_SECOND, timestamp_literal
from loadledger.operators.ordered import preceding_window
from loadledger.sources.logs import LogSource
from loadledger.sources.schemas import LOG_COLUMNS
from loadledger.streaming.job import DistinctJob

# Consecutive waits of at least one second belong to the same episode if they start at most ten minutes apart.
_MIN_WAIT_MICROS = MICROS_PER_SECOND
_SESSION_GAP = "10 minutes"


class QueueCongestion(DistinctJob):
    """Maintain one row per congestion episode. A late row may extend an episode or merge two.

    A session window would shuffle all of a queue's rows to one task. Rows in the same ten-minute tumbling
    window always share an episode, so each batch is pre-aggregated to at most 144 rows per queue and
    day. Only those partial aggregates and the stored episodes near them need to be sorted.
    """

    identity = LOG_COLUMNS["queue_log"]
    keys = ("service_class", "first_start")
    columns = {
        "service_class": "bigint",
        "first_start": "timestamp_ntz",
        "last_start": "timestamp_ntz",
        "waits": "bigint",
        "total_wait": "bigint",
        "max_wait": "bigint",
    }

    def changes(self, logs: LogSource) -> DataFrame:
        return logs["queue_log"].filter(
            f"service_class IS NOT NULL AND total_queue_time >= {_MIN_WAIT_MICROS}"
        )

    def take_in(
        self, batch_df: DataFrame, first_seen_df: DataFrame, label: str
    ) -> None:
        min_start, max_start = first_seen_df.agg(
            F.min("queue_start_time"), F.max("queue_start_time")
        ).first()
        if min_start is None:
            return
        partials_df = first_seen_df.groupBy(
            "service_class", window("queue_start_time", _SESSION_GAP)
        ).agg(
            F.min("queue_start_time").alias("first_start"),
            F.max("queue_start_time").alias("last_start"),
            count("*").alias("waits"),
            F.sum("total_queue_time").alias("total_wait"),
            F.max("total_queue_time").alias("max_wait"),
        )
        gap = expr(f"INTERVAL {_SESSION_GAP}")
        within_gap = (col("last_start") >= timestamp_literal(min_start) - gap) & (
            col("first_start") <= timestamp_literal(max_start) + gap
        )
        self.table.upsert(
            _merge(self.table.read().filter(within_gap), partials_df.drop("window")),
            label,
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.keys,
            "last_start",
            "waits",
            "total_wait / 1e6 AS total_wait_sec",
            "max_wait / 1e6 AS max_wait_sec",
        )


def _merge(episodes_df: DataFrame, partials_df: DataFrame) -> DataFrame:
    """Return episodes created or updated by the partial aggregates, plus tombstones for superseded episodes."""
    combined_df = episodes_df.withColumn("is_new", lit(False)).unionByName(
        partials_df.withColumn("is_new", lit(True))
    )
    queue_window = Window.partitionBy("service_class").orderBy("first_start", "is_new")
    max_previous_start = F.max("last_start").over(
        preceding_window(["service_class"], "first_start", "is_new")
    )
    episode_window = Window.partitionBy("service_class", "episode_no")
    episode_aggregates = {
        "last_start": F.max("last_start").over(episode_window),
        "waits": F.sum("waits").over(episode_window),
        "total_wait": F.sum("total_wait").over(episode_window),
        "max_wait": F.max("max_wait").over(episode_window),
        "changed": bool_or("is_new").over(episode_window),
    }
    return (
        combined_df.withColumn("latest_so_far", max_previous_start)
        .withColumn(
            "deleted",
            expr(f"(first_start <= latest_so_far + INTERVAL {_SESSION_GAP}) IS TRUE"),
        )
        .withColumn("episode_no", count_if(~col("deleted")).over(queue_window))
        .withColumns(episode_aggregates)
        .filter("changed AND NOT (deleted AND is_new)")
    )
