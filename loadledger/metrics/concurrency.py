"""Query concurrency and queue depth reconstructed from the logs, including peaks between polls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadledger.functions import clock, terms
from loadledger.operators.occupancy import hourly_occupancy


def concurrency_per_tick(query_log: DataFrame) -> DataFrame:
    """Return peak concurrency, concurrency at the tick and busy time for each hour with an active user query."""
    queries = query_log.filter(f"{terms.IS_USER_QUERY} AND endtime > starttime").select(
        "query_id",
        clock.to_units("starttime", "MICROSECOND").alias("start"),
        clock.to_units("endtime", "MICROSECOND").alias("end"),
    )
    occupancy = hourly_occupancy(queries.distinct())
    return occupancy.withColumnsRenamed(
        {"peak": "peak_running", "at_tick": "running_at_tick"}
    )


def queue_depth_per_tick(queue_log: DataFrame) -> DataFrame:
    """Return the peak and average number of waiting and executing queries for each queue and hour.

    A queue whose queries wait while its executing peak stays flat has run out of slots. Each queue entry
    waits and then executes; an entry with no end time contributes only its wait. Rows are deduplicated.
    Every entry occupies a slot, so system queries and queries from unknown users are included.
    """
    queue_entries = (
        queue_log.withColumnRenamed("service_class", "wlm_queue_id")
        .distinct()
        .withColumn("entered", clock.to_units("queue_start_time", "MICROSECOND"))
        .withColumn("admitted", expr("entered + greatest(total_queue_time, 0)"))
        .withColumn("finished", clock.to_units("exec_end_time", "MICROSECOND"))
    )
    phases = queue_entries.selectExpr(
        "wlm_queue_id",
        "stack(2, true, entered, admitted, false, admitted, finished) AS (waiting, start, end)",
    )
    return (
        hourly_occupancy(phases.filter("start < end"), ["wlm_queue_id", "waiting"])
        .groupBy("tick", "wlm_queue_id")
        .agg(
            expr("max(if(waiting, peak, 0)) AS peak_waiting"),
            expr("max(if(waiting, 0, peak)) AS peak_executing"),
            expr("max(if(waiting, busy_sec, 0)) / 3600 AS avg_waiting"),
            expr("max(if(waiting, 0, busy_sec)) / 3600 AS avg_executing"),
        )
    )
