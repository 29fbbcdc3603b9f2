"""Metrics with a one-day or one-week lookback window ending at a tick.

These metrics join logs that have duplicate join keys on both sides. To avoid many-to-many row
explosion, each side is pre-aggregated to one row per key with a count, and the counts are multiplied.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    first,
    greatest,
    lit,
    row_number,
    trim,
)

from loadledger.functions import clock, terms
from loadledger.operators.joins import (
    distinct_for_join,
    lookup_join,
    preaggregate_skewed_keys,
)
from loadledger.operators.ticks import Ticks

TOP_STATEMENTS = 50

PERFORMANCE_ALERTS_COLUMNS = (
    "alerted_table",
    "alerted_rows",
    "alerted_event",
    "solution",
    "alerted_sample_query",
)

LONGEST_RUNNING_COLUMNS = (
    "longest_database_name",
    "longest_query_count",
    "longest_query_text",
    "longest_min_execution_time",
    "longest_max_execution_time",
    "longest_average_execution_time",
    "longest_total_execution_time",
    "longest_max_query_id",
    "longest_last_run_date",
    "longest_aborted",
    "longest_event",
)

_PLAN_NODE = ["userid", "query_id", "nodeid"]
_PLAN_STEP = ["userid", "query_id", "segment", "step"]


def performance_alerts(
    alert_log: DataFrame, step_log: DataFrame, ticks: Ticks
) -> DataFrame:
    """Aggregate the last week's alerts by table, alert type and solution, with affected row counts.

    An alert counts once per combination of scan, redistribution and broadcast steps in its segment.
    Each combination uses the first non-null row count in the order broadcast, redistribution, scan.
    A missing step type is treated as a single step with a null row count.
    """
    recent_alerts = ticks.last_week(alert_log.filter(terms.IS_USER_QUERY), "event_time")
    alerts = recent_alerts.groupBy(
        *terms.SEGMENT_SLICE_KEY,
        *ticks.reach,
        terms.alert_kind().alias("alerted_event"),
        terms.trim_and_truncate("solution", 60).alias("solution"),
    ).agg(count("*").alias("alerts"))
    steps = step_log.filter(ticks.query_range(recent_alerts))
    segments = (
        alerts.join(_aggregate_step_counts(steps), terms.SEGMENT_SLICE_KEY, "left")
        .fillna("NA", ["alerted_table"])
        .fillna(1, ["scan_steps", "dist_steps", "bcast_steps"])
        .fillna(
            0, ["scan_rows", "dist_rows", "bcast_rows", "dist_counted", "bcast_counted"]
        )
    )
    fallback_rows = "dist_rows * scan_steps + (dist_steps - dist_counted) * scan_rows"
    rows_per_alert = f"bcast_rows * dist_steps * scan_steps + (bcast_steps - bcast_counted) * ({fallback_rows})"
    affected = segments.withColumns(
        {
            "alerted_rows": expr(f"alerts * ({rows_per_alert})"),
            "alerted_sample_query": col("query_id"),
        }
    )
    totals = ticks.week_totals(
        affected,
        ["alerted_table", "alerted_event", "solution"],
        {"alerted_rows": F.sum, "alerted_sample_query": F.max},
    )
    return totals.select(*ticks.keys, *PERFORMANCE_ALERTS_COLUMNS)


def _aggregate_step_counts(step_log: DataFrame) -> DataFrame:
    """Count steps, steps with a row count, and rows for each step type, per segment and scanned table.

    The log is read once. Network steps are grouped under a null table name, then a window copies their
    totals to every row of the segment. Each segment has only a few rows by then.
    """
    aggregations = {
        f"{kind}_{measure}": expr(agg_expr)
        for kind in ("scan", "dist", "bcast")
        for measure, agg_expr in {
            "steps": f"count_if(kind = '{kind}')",
            "counted": f"count_if(kind = '{kind}' AND row_count IS NOT NULL)",
            "rows": f"sum(if(kind = '{kind}', row_count, 0))",
        }.items()
    }
    segment_window = Window.partitionBy(*terms.SEGMENT_SLICE_KEY)
    segment_totals = {
        name: F.sum(name).over(segment_window)
        for name in aggregations
        if not name.startswith("scan")
    }
    return (
        step_log.filter(f"{terms.IS_SCAN} OR {terms.IS_NETWORK_STEP}")
        .groupBy(
            *terms.SEGMENT_SLICE_KEY,
            expr(f"if({terms.IS_SCAN}, trim(perm_table_name), NULL) AS alerted_table"),
        )
        .agg(*(agg_col.alias(name) for name, agg_col in aggregations.items()))
        .withColumns(
            segment_totals | {"segment_scans": F.sum("scan_steps").over(segment_window)}
        )
        .filter("scan_steps > 0 OR segment_scans = 0")
        .withColumns(
            {
                name: greatest(name, lit(1))
                for name in aggregations
                if name.endswith("steps")
            }
        )
    )


def scan_filters(
    explain_log: DataFrame, plan_step_log: DataFrame, step_log: DataFrame, ticks: Ticks
) -> DataFrame:
    """Sum the last week's scan time in seconds by table and filter, to identify sort key candidates."""
    steps = ticks.last_week(step_log, "starttime", open_start=True)
    in_range = ticks.query_range(steps)
    scans = (
        steps.filter(in_range)
        .filter(
            f"{terms.IS_SCAN} AND NOT startswith(perm_table_name, 'Internal Worktable')"
        )
        .withColumn(
            "seconds", clock.boundaries_crossed("starttime", "endtime", "SECOND")
        )
        .groupBy(
            *_PLAN_STEP,
            *ticks.reach,
            trim("perm_table_name").alias("filters_table_name"),
        )
        .agg(expr("sum(if(seconds < 0, 0, seconds)) AS seconds"))
    )
    links = _count_plan_step_links(plan_step_log.filter(in_range))
    filters = (
        explain_log.filter(in_range)
        .filter(terms.IS_FILTER_NODE)
        .groupBy(
            *_PLAN_NODE, terms.trim_and_truncate("info", 100).alias("filters_filter")
        )
        .agg(count("*").alias("filter_copies"))
    )
    filtered_scans = (
        filters.join(links, _PLAN_NODE)
        .withColumn("copies", expr("link_copies * filter_copies"))
        .join(scans, _PLAN_STEP)
        .withColumn("filters_secs", expr("seconds * copies"))
        .withColumn("filters_query", col("query_id"))
    )
    group_by = ["filters_table_name", "filters_filter"]
    totals = ticks.week_totals_with_queries(
        filtered_scans, group_by, {"filters_secs": F.sum, "filters_query": F.max}
    )
    return totals.selectExpr(
        *ticks.keys,
        *group_by,
        "filters_secs",
        "queries AS filters_num",
        "filters_query",
    )


def _count_plan_step_links(plan_step_log: DataFrame) -> DataFrame:
    """Deduplicate node-to-step links for a join on the plan node, counting occurrences in `link_copies`."""
    link_keys = [*_PLAN_STEP, "nodeid"]
    links = preaggregate_skewed_keys(
        plan_step_log.selectExpr(*link_keys, "1L AS link_copies"),
        "query_id",
        lambda skewed_rows: skewed_rows.groupBy(*link_keys).agg(
            count("*").alias("link_copies")
        ),
    )
    return distinct_for_join(links, _PLAN_NODE, summed=["link_copies"])


def longest_running(
    query_log: DataFrame, alert_log: DataFrame, ticks: Ticks, top: int = TOP_STATEMENTS
) -> DataFrame:
    """Return the last week's `top` statements by total run time, broken down by alert type.

    A query that raised several alert types counts under each. For multiple ticks, `position_no`
    is the row's rank within its tick.
    """
    statement_cols = {
        "longest_database_name": trim("db_name"),
        "query_label": col("query_label"),
        "text_digest": terms.hash_texts("trim(querytxt)"),
        "longest_query_text": terms.trim_and_truncate("querytxt", 80),
        "longest_aborted": col("aborted"),
    }
    # Rows with the same query id are duplicates. Grouping by the id alone lets the join reuse the partitioning.
    first_values = (
        first(name).alias(name)
        for name in (*statement_cols, "starttime", "seconds", *ticks.reach)
    )
    runs = (
        ticks.last_week(query_log.filter(terms.IS_NOT_SYSTEM_QUERY), "starttime")
        .withColumns(
            statement_cols
            | {"seconds": clock.boundaries_crossed("starttime", "endtime", "SECOND")}
        )
        .groupBy("query_id")
        .agg(count("*").alias("copies"), *first_values)
    )
    alerts = ticks.last_week(alert_log, "event_time").withColumn(
        "kind", terms.alert_kind()
    )
    # Column name -> (per-query expression, aggregate function).
    measures = {
        "longest_query_count": ("copies", F.sum),
        "timed_runs": ("nvl2(seconds, copies, NULL)", F.sum),
        "longest_min_execution_time": ("double(seconds)", F.min),
        "longest_max_execution_time": ("double(seconds)", F.max),
        "longest_total_execution_time": ("double(seconds * copies)", F.sum),
        "longest_max_query_id": ("query_id", F.max),
        "longest_last_run_date": ("starttime", F.max),
    }
    query_measures = (
        ticks.with_week_marks(runs, alerts, "kind")
        .withColumn("longest_event", terms.alert_short_name("kind"))
        .withColumns(
            {name: expr(value_expr) for name, (value_expr, _) in measures.items()}
        )
    )
    totals = ticks.week_totals(
        query_measures,
        [*statement_cols, "longest_event"],
        {name: agg_func for name, (_, agg_func) in measures.items()},
    ).withColumn(
        "longest_average_execution_time",
        expr("longest_total_execution_time / timed_runs"),
    )
    return _top_statements(totals, ticks, top)


def _top_statements(totals: DataFrame, ticks: Ticks, top: int) -> DataFrame:
    order = [
        desc("longest_total_execution_time"),
        desc("longest_max_query_id"),
        asc_nulls_last("longest_event"),
    ]
    if not ticks.keys:
        return totals.select(*LONGEST_RUNNING_COLUMNS).orderBy(*order).limit(top)
    # Spark applies the per-tick top-N limit within each partition before shuffling for this window.
    position = row_number().over(Window.partitionBy(*ticks.keys).orderBy(*order))
    ranked = totals.select(
        *ticks.keys, position.alias("position_no"), *LONGEST_RUNNING_COLUMNS
    )
    return ranked.filter(f"position_no <= {top:d}")


def vacuum_events(
    vacuum_log: DataFrame, query_log: DataFrame, ticks: Ticks
) -> DataFrame:
    """Return the last day's vacuums with the earliest start and latest end of each transaction's statements."""
    transactions = (
        ticks.last_day(query_log, "starttime")
        .groupBy(*ticks.keys, "xid")
        .agg(
            F.min("starttime").alias("vacuum_starttime"),
            F.max("endtime").alias("vacuum_endtime"),
        )
    )
    vacuums = (
        vacuum_log.filter(terms.IS_FINISHED_VACUUM)
        .select("xid", "table_name", "elapsed_time")
        .distinct()
    )
    return lookup_join(vacuums, transactions, ["xid"]).selectExpr(
        *ticks.keys,
        "elapsed_time / 1e6 AS vacuum_elapsedtime_sec",
        "table_name AS vacuum_table",
        "xid AS vacuum_xid",
        "vacuum_starttime",
        "vacuum_endtime",
    )
