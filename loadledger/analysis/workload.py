"""Workload reports: per-user resource usage, slice skew and queue wait outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    expr,
    hour,
    lit,
    min_by,
    percentile,
    shiftright,
    struct,
)

from loadledger.functions import clock, terms
from loadledger.operators.ticks import EveryTick


def user_daily_workload(
    query_log: DataFrame,
    queue_log: DataFrame,
    step_log: DataFrame,
    alert_log: DataFrame,
) -> DataFrame:
    """Aggregate runtime, queue wait, scanned rows, spills and alerts by user and day.

    Each log is first reduced to one row per query to avoid join fan-out.
    """
    run_micros = clock.elapsed_micros("starttime", "endtime").alias("run_micros")
    queries = query_log.select(
        "query_id", "userid", "starttime", run_micros
    ).dropDuplicates(["query_id"])
    waits = (
        queue_log.filter(terms.HAS_QUEUE_WAIT)
        .distinct()
        .groupBy("query_id")
        .agg(F.sum("total_queue_time").alias("wait_micros"))
    )
    step_metrics = (
        step_log.filter(f"{terms.IS_SCAN} OR {terms.IS_SPILL}")
        .selectExpr(
            *terms.STEP_SLICE_KEY,
            f"if({terms.IS_SCAN}, row_count, 0) AS scanned",
            f"{terms.IS_SPILL} AS spilled",
        )
        .distinct()
        .groupBy("query_id")
        .agg(F.sum("scanned").alias("scanned"), bool_or("spilled").alias("spilled"))
    )
    alerts = alert_log.groupBy("query_id").agg(lit(True).alias("alerted"))
    for metrics in (waits, step_metrics, alerts):
        queries = queries.join(metrics, "query_id", "left")
    return queries.groupBy("userid", expr("date(starttime) AS run_date")).agg(
        expr("count(*) AS queries"),
        expr("sum(greatest(run_micros, 0)) / 1e6 AS run_sec"),
        expr("coalesce(sum(wait_micros), 0) / 1e6 AS wait_sec"),
        expr("coalesce(sum(scanned), 0) AS scanned_rows"),
        expr("count_if(spilled) AS spilled_queries"),
        expr("count_if(alerted) AS alerted_queries"),
    )


def query_slice_skew(step_log: DataFrame) -> DataFrame:
    """Find each query's step with the highest row skew across slices, the runtime counterpart of table skew."""
    # Track distinct slices in 64-bit bitmasks to avoid an extra shuffle to deduplicate the whole log.
    slice_groups = (
        step_log.filter("row_count IS NOT NULL")
        .groupBy(*terms.STEP_KEY, shiftright("slice", 6))
        .agg(
            expr("bit_or(shiftleft(1L, int(slice & 63))) AS seen"),
            expr("max(struct(row_count, -slice AS negated_slice)) AS busiest"),
            expr("min(row_count) AS min_rows"),
        )
    )
    step_skew = (
        slice_groups.groupBy(*terms.STEP_KEY)
        .agg(
            expr("sum(bit_count(seen)) AS slices"),
            expr("-max(busiest).negated_slice AS busiest_slice"),
            expr("max(busiest).row_count AS max_rows"),
            expr("min(min_rows) AS min_rows"),
        )
        .filter("slices >= 2")
        .withColumn("skew_ratio", expr("(max_rows - min_rows) / greatest(min_rows, 1)"))
    )
    most_skewed_step = min_by(
        struct(*step_skew.drop("query_id").columns),
        expr("struct(-skew_ratio, segment, step)"),
    )
    return (
        step_skew.groupBy("query_id")
        .agg(most_skewed_step.alias("worst"))
        .select("query_id", "worst.*")
    )


def queue_wait_outliers(queue_log: DataFrame) -> DataFrame:
    """Score each queue's hourly wait time against the median and median absolute deviation for that hour of day."""
    hourly_waits = (
        EveryTick()
        .last_hour(
            queue_log.filter(f"service_class IS NOT NULL AND {terms.HAS_QUEUE_WAIT}"),
            "queue_start_time",
        )
        .groupBy("service_class", "tick")
        .agg(F.sum("total_queue_time").alias("wait"))
    )
    # Each window partition has at most one row per day of the log, regardless of query volume.
    baseline_window = Window.partitionBy("service_class", "hour_of_day")
    return (
        hourly_waits.withColumn("hour_of_day", hour("tick"))
        .withColumn("usual", percentile("wait", 0.5).over(baseline_window))
        .withColumn(
            "spread", percentile(expr("abs(wait - usual)"), 0.5).over(baseline_window)
        )
        .selectExpr(
            "service_class",
            "tick",
            "wait / 1e6 AS wait_sec",
            "usual / 1e6 AS usual_sec",
            "spread / 1e6 AS spread_sec",
            "try_divide(wait - usual, spread) AS score",
        )
    )
