"""Attribute disk spills to queues continuously by matching the step stream with the queue stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from loadledger.metrics.hourly import user_spills
from loadledger.operators.combine import union_by_name
from loadledger.operators.ticks import EveryTick
from loadledger.sources.logs import LogSource
from loadledger.sources.tables import Batch, BatchTable
from loadledger.streaming.job import UpsertJob

# Join tolerance: a spill is attributed to every queue its query entered within this many days before or after it.
_MATCH_DAYS = 2

_SPILL_COUNT_COLUMN = "lashour_wlm_queries_spilled_to_disk_count"


class DiskSpillByQueue(UpsertJob):
    """Exact count of user queries that spilled to disk per hour and queue, regardless of log arrival order.

    A stream-stream join would pair every spill of a query with every queue entry, and would have to
    hold both logs in state to accept arbitrarily late rows. Instead, each batch stores time ranges in
    `sightings`: the first and last timestamp of a query's spills per hour, or of its entries per queue and
    day. These ranges are shorter than the join tolerance, so their endpoints alone determine a match.
    """

    output_mode = "append"
    keys = ("tick", "wlm_queue_id")
    columns = {
        "tick": "timestamp_ntz",
        "wlm_queue_id": "bigint",
        _SPILL_COUNT_COLUMN: "bigint",
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        columns = {
            "query_id": "bigint",
            "tick": "timestamp_ntz",
            "wlm_queue_id": "bigint",
            "first": "timestamp_ntz",
            "last": "timestamp_ntz",
            "day": "date",
        }
        self.sightings = BatchTable(spark, f"{path}/sightings", columns, "day")

    def changes(self, logs: LogSource) -> DataFrame:
        spills_df = EveryTick().last_hour(user_spills(logs["step_log"]), "starttime")
        return union_by_name(
            [
                spills_df.selectExpr("query_id", "tick", "starttime AS at"),
                logs["queue_log"].selectExpr(
                    "query_id",
                    "service_class AS wlm_queue_id",
                    "queue_start_time AS at",
                ),
            ]
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        if self.table.has(label):
            return
        ranges_df = batch_df.groupBy(
            "query_id", "tick", "wlm_queue_id", expr("date(at) AS day")
        ).agg(F.min("at").alias("first"), F.max("at").alias("last"))
        new_matches_df = self._new_matches(self.sightings.append_once(ranges_df, label))
        self.table.accumulate(
            new_matches_df.selectExpr(*self.keys, f"1L AS {_SPILL_COUNT_COLUMN}"),
            {_SPILL_COUNT_COLUMN: F.sum},
            label,
        )

    def _new_matches(self, new_batch: Batch) -> DataFrame:
        """Return the tick, queue and query combinations that match only once `new_batch` is included."""
        new_ranges_df = self.sightings.scan([new_batch])
        # Scan twice the tolerance: a new queue entry can match spills that in turn match other queue entries.
        day_offsets = range(-2 * _MATCH_DAYS, 2 * _MATCH_DAYS + 1)
        days = {
            day + timedelta(offset)
            for day in new_ranges_df.agg(collect_set("day")).first()[0]
            for offset in day_offsets
        }
        prior_filter = f"FILTER (WHERE batch < {new_batch.number})"
        ranges_df = (
            self.sightings.scan(self.sightings.batches(), set(map(str, days)))
            .filter(col("day").isin(sorted(days)))
            .join(new_ranges_df, "query_id", "semi")
            .groupBy("query_id", "tick", "wlm_queue_id", "day")
            .agg(
                expr("struct(min(first) AS first, max(last) AS last) AS now"),
                expr(
                    f"struct(min(first) {prior_filter} AS first, max(last) {prior_filter} AS last) AS before"
                ),
            )
        )
        spills_df = ranges_df.filter("tick IS NOT NULL").selectExpr(
            "query_id", "tick", "struct(now, before) AS spill"
        )
        queue_entries_df = ranges_df.filter("tick IS NULL").selectExpr(
            "query_id", "wlm_queue_id", "struct(now, before) AS stay"
        )
        return (
            spills_df.join(queue_entries_df, "query_id")
            .groupBy("query_id", *self.keys)
            .agg(
                _any_match("now").alias("matches_now"),
                _any_match("before").alias("matched_before"),
            )
            .filter("matches_now AND NOT matched_before")
        )


def _any_match(snapshot: str) -> Column:
    """Build an aggregate that checks whether any spill range is within the join tolerance of a queue entry range."""
    spill = f"spill.{snapshot}"
    entry = f"stay.{snapshot}"
    tolerance = f"INTERVAL {_MATCH_DAYS} DAYS"
    within_tolerance = f"{entry}.first - {tolerance} <= {spill}.last AND {spill}.first - {tolerance} <= {entry}.last"
    return expr(f"any({within_tolerance}) IS TRUE")
