"""Cluster-wide and per-queue metrics with a one-hour lookback window ending at a tick.

All metrics use map-side partial aggregation, so a high-volume hour or queue shuffles no more
data than a low-volume one.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lead,
    lit,
    when,
)

from loadledger.functions import clock, terms
from loadledger.operators.ticks import EveryTick, OneTick, Ticks, between

# A query is network-heavy above this many packets in one hour.
HEAVY_PACKETS = 1_000_000

# Queue ids up to and including this value are system queues.
LAST_SYSTEM_QUEUE = 4


def runtime_millis() -> Column:
    """Return the query run time in milliseconds."""
    return clock.boundaries_crossed("starttime", "endtime", "MILLISECOND")


def wait_and_run_millis() -> Column:
    """Return the milliseconds from queue entry to query completion, including wait time."""
    return clock.boundaries_crossed("queue_start_time", "exec_end_time", "MILLISECOND")


def runtime_aggregates(prefix: str) -> list[Column]:
    """Build aggregate expressions for the maximum and average of `millis`, converted to seconds."""
    return [
        expr(f"max(millis) / 1000 AS {prefix}_maxqueryexecutiontime_sec"),
        expr(f"avg(millis) / 1000 AS {prefix}_avgqueryexecutiontime_sec"),
    ]


def user_spills(step_log: DataFrame) -> DataFrame:
    """Return the user query steps that spilled to disk."""
    return step_log.filter(f"{terms.IS_USER_QUERY} AND {terms.IS_SPILL}")


def user_queue_entries(queue_log: DataFrame) -> DataFrame:
    """Return the queue log entries for non-system queries."""
    return queue_log.filter(terms.IS_NOT_SYSTEM_QUERY).withColumnRenamed(
        "service_class", "wlm_queue_id"
    )


def query_runtime(query_log: DataFrame, ticks: Ticks) -> DataFrame:
    """Return the maximum and average run time of the queries that started in the hour."""
    queries = ticks.last_hour(query_log.filter(terms.IS_NOT_SYSTEM_QUERY), "starttime")
    return (
        queries.withColumn("millis", runtime_millis())
        .groupBy(*ticks.keys)
        .agg(*runtime_aggregates("lasthour"))
    )


def queue_wait(queue_log: DataFrame, ticks: Ticks) -> DataFrame:
    """Sum wait time in seconds across all queues."""
    waits = ticks.last_hour(queue_log.filter(terms.HAS_QUEUE_WAIT), "queue_start_time")
    return waits.groupBy(*ticks.keys).agg(
        expr("sum(total_queue_time) / 1e6 AS lasthour_wlm_queuetime")
    )


def distribution_by_query(
    step_log: DataFrame, ticks: Ticks, *extra_aggs: Column
) -> DataFrame:
    """Count the redistribution `steps` and sum the `packets` sent for each query."""
    steps = ticks.last_hour(step_log.filter("kind = 'dist'"), "starttime")
    return steps.groupBy(*ticks.keys, "query_id").agg(
        count("*").alias("steps"), F.sum("packets").alias("packets"), *extra_aggs
    )


def heavy_distribution(
    step_log: DataFrame, ticks: Ticks, heavy_packets: int = HEAVY_PACKETS
) -> DataFrame:
    """Count the redistribution steps of network-heavy queries. The result is null if no query qualifies."""
    heavy_queries = distribution_by_query(step_log, ticks).filter(
        f"packets > {heavy_packets:d}"
    )
    return heavy_queries.groupBy(*ticks.keys).agg(
        F.sum("steps").alias("lasthour_internal_broadcasting")
    )


def alerted_queries(alert_log: DataFrame, ticks: Ticks) -> DataFrame:
    """Count the user queries that raised a performance alert."""
    alerts = ticks.last_hour(alert_log.filter(terms.IS_USER_QUERY), "event_time")
    return alerts.groupBy(*ticks.keys).agg(
        count_distinct("query_id").alias("lasthour_perf_alert_count")
    )


def disk_spill(step_log: DataFrame, ticks: Ticks) -> DataFrame:
    """Count the user queries that spilled to disk."""
    spills = ticks.last_hour(user_spills(step_log), "starttime")
    return spills.groupBy(*ticks.keys).agg(
        count_distinct("query_id").alias("lasthour_queries_spilled_to_disk_count")
    )


def disk_spill_by_queue(
    step_log: DataFrame, queue_log: DataFrame, ticks: Ticks
) -> DataFrame:
    """Count the user queries that spilled to disk per queue. A query counts in every queue it ever entered."""
    steps = ticks.last_hour(step_log, "starttime")
    in_range = ticks.query_range(steps)
    spilled_queries = (
        user_spills(steps.filter(in_range)).select(*ticks.keys, "query_id").distinct()
    )
    entries = queue_log.filter(in_range).selectExpr(
        "query_id", "service_class AS wlm_queue_id"
    )
    return (
        spilled_queries.join(entries.distinct(), "query_id")
        .groupBy(*ticks.keys, "wlm_queue_id")
        .agg(count("*").alias("lashour_wlm_queries_spilled_to_disk_count"))
    )


def runtime_by_queue(queue_log: DataFrame, ticks: Ticks) -> DataFrame:
    """Return the maximum and average time from queue entry to completion, per queue."""
    entries = ticks.last_hour(
        user_queue_entries(queue_log), "queue_start_time"
    ).withColumn("millis", wait_and_run_millis())
    return entries.groupBy(*ticks.keys, "wlm_queue_id").agg(
        *runtime_aggregates("lasthour_wlm")
    )


def queries_by_queue(queue_log: DataFrame, ticks: Ticks) -> DataFrame:
    """Count the distinct queries that entered each queue."""
    entries = ticks.last_hour(user_queue_entries(queue_log), "queue_start_time")
    return entries.groupBy(*ticks.keys, "wlm_queue_id").agg(
        count_distinct("query_id").alias("lasthour_wlm_query_count")
    )


def queue_wait_by_queue_intended(
    queue_log: DataFrame, cluster_config: DataFrame, ticks: Ticks
) -> DataFrame:
    """Sum wait time in seconds per user queue. Unconfigured queues are grouped under a null id."""
    waits = (
        ticks.last_hour(queue_log.filter(terms.HAS_QUEUE_WAIT), "queue_start_time")
        .groupBy(*ticks.keys, "service_class")
        .agg(F.sum("total_queue_time").alias("total_queue_time"))
    )
    return sum_wait_by_queue(filter_user_queues(waits, cluster_config), ticks)


def queue_wait_by_queue(
    queue_log: DataFrame, cluster_config: DataFrame, ticks: OneTick
) -> DataFrame:
    """Return wait time per queue, backward compatible with the values stored in existing repositories.

    For a configured user queue this is the cumulative wait time logged before the tick. Only the
    null id, which groups unconfigured queues, is limited to the last hour. Dashboards that need
    hourly values for every queue should use `queue_wait_by_queue_intended`.
    """
    is_recent_wait = (
        col("queue_start_time") >= clock.timestamp_literal(ticks.tick - clock.HOUR)
    ) & expr(terms.HAS_QUEUE_WAIT)
    waits = (
        between(queue_log, "queue_start_time", None, ticks.tick)
        .groupBy("service_class", is_recent_wait.alias("waited_lately"))
        .agg(F.sum("total_queue_time").alias("total_queue_time"))
    )
    included_waits = filter_user_queues(waits, cluster_config).filter(
        "wlm_queue_id IS NOT NULL OR waited_lately"
    )
    return sum_wait_by_queue(included_waits, ticks)


def queue_wait_totals(
    queue_log: DataFrame, cluster_config: DataFrame, last_tick: datetime | None = None
) -> DataFrame:
    """Compute `queue_wait_by_queue` at every tick, to extend an existing series.

    The result ends at `last_tick`, or at the end of the log if `last_tick` is None.
    """
    waits = (
        EveryTick(last=last_tick)
        .last_hour(queue_log, "queue_start_time")
        .groupBy("tick", "service_class", expr(f"{terms.HAS_QUEUE_WAIT} AS waited"))
        .agg(F.sum("total_queue_time").alias("micros"))
    )
    hourly_waits = (
        filter_user_queues(waits, cluster_config)
        .filter("wlm_queue_id IS NOT NULL OR waited")
        .groupBy(clock.to_units("tick", "HOUR").alias("hour_no"), "wlm_queue_id")
        .agg(F.sum("micros").alias("micros"))
    )
    # Forward-fill each total until the queue's next active hour. The window has one row per hour regardless of load.
    queue_window = Window.partitionBy("wlm_queue_id").orderBy("hour_no")
    final_hour = queue_log.select(
        clock.to_units("max(queue_start_time)", "HOUR") + 1
    ).scalar()
    if last_tick:
        final_hour = lit((clock.to_naive_utc(last_tick) - datetime.min) // clock.HOUR)
    is_configured = col("wlm_queue_id").isNotNull()
    fill_end_hour = coalesce(lead("hour_no").over(queue_window) - 1, final_hour)
    totals = hourly_waits.withColumns(
        {
            "micros": when(is_configured, F.sum("micros").over(queue_window)).otherwise(
                col("micros")
            ),
            "last_hour_no": when(is_configured, fill_end_hour).otherwise(
                col("hour_no")
            ),
        }
    )
    return totals.withColumn(
        "hour_no", expr("explode(sequence(hour_no, last_hour_no))")
    ).select(
        clock.from_units("hour_no", "HOUR").alias("tick"),
        "wlm_queue_id",
        expr("micros / 1e6 AS lasthour_wlm_total_queuetime_by_queue"),
    )


def filter_user_queues(waits: DataFrame, cluster_config: DataFrame) -> DataFrame:
    """Drop waits in system queues and add `wlm_queue_id`, which is null for an unconfigured queue."""
    queues = cluster_config.filter("kind = 'queue'").selectExpr(
        "service_class", "service_class AS wlm_queue_id"
    )
    return waits.join(queues, "service_class", "left").filter(
        f"(wlm_queue_id <= {LAST_SYSTEM_QUEUE}) IS NOT TRUE"
    )


def sum_wait_by_queue(waits: DataFrame, ticks: Ticks) -> DataFrame:
    """Sum wait time in seconds per `wlm_queue_id`."""
    return waits.groupBy(*ticks.keys, "wlm_queue_id").agg(
        expr("sum(total_queue_time) / 1e6 AS lasthour_wlm_total_queuetime_by_queue")
    )
