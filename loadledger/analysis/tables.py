"""Table tuning reports: sort keys, distribution styles, VACUUM and ANALYZE candidates, and co-location."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, expr

from loadledger.functions import clock, terms
from loadledger.operators.graph import connected_components
from loadledger.operators.intervals import measure_overlaps, prefilter_spans
from loadledger.operators.joins import (
    distinct_for_join,
    key_range_filter,
    lookup_join,
    preaggregate_skewed_keys,
)
from loadledger.operators.ticks import OneTick, between
from loadledger.sources.scratch import ScratchFolder, materialize

# A scan is misestimated when actual and estimated row counts differ by more than this factor in either direction.
MISESTIMATE_FACTOR = 10


def sort_key_candidates(
    explain_log: DataFrame,
    plan_step_log: DataFrame,
    step_log: DataFrame,
    table_info: DataFrame,
) -> DataFrame:
    """Return each filtered table's current sort key and the filter column with the highest total scan time.

    The column is parsed as the filter's first word. Each scan counts once per column, even if several filters use it.
    """
    filters = (
        explain_log.filter(terms.IS_FILTER_NODE)
        .selectExpr(
            "query_id",
            "nodeid",
            r"regexp_extract(info, r'^Filter:\W*(\w+)') AS filter_column",
        )
        .filter("filter_column <> ''")
        .distinct()
    )
    node_key = ["query_id", "nodeid"]
    node_steps = preaggregate_skewed_keys(
        plan_step_log.select(*terms.STEP_KEY, "nodeid"),
        "query_id",
        lambda df: df.distinct(),
    )
    filtered_steps = filters.join(
        distinct_for_join(node_steps, node_key), node_key
    ).select(*terms.STEP_KEY, "filter_column")
    scans = step_log.filter(f"{terms.IS_SCAN} AND tbl IS NOT NULL").select(
        *terms.STEP_SLICE_KEY,
        "tbl",
        clock.elapsed_micros("starttime", "endtime").alias("micros"),
    )
    top_filter_columns = (
        distinct_for_join(
            preaggregate_skewed_keys(scans, "query_id", _sum_over_slices),
            terms.STEP_KEY,
        )
        .join(distinct_for_join(filtered_steps, terms.STEP_KEY), terms.STEP_KEY)
        .groupBy(col("tbl").alias("table_id"), "filter_column")
        .agg(
            expr("sum(CAST(greatest(micros, 0) AS decimal(19))) AS micros"),
            count_distinct("query_id").alias("queries"),
        )
        .groupBy("table_id")
        .agg(
            expr(
                "min_by(struct(filter_column, micros, queries), struct(-micros, filter_column)) AS best"
            )
        )
    )
    return table_info.join(top_filter_columns, "table_id").selectExpr(
        "table_id",
        "table_name",
        "sortkey1",
        "best.filter_column",
        "double(best.micros) / 1e6 AS scan_sec",
        "best.queries",
        "sortkey1 <=> best.filter_column AS already_sorted",
    )


def _sum_over_slices(scans: DataFrame) -> DataFrame:
    """Deduplicate scans and sum their duration per step and table."""
    return (
        scans.distinct()
        .groupBy(*terms.STEP_KEY, "tbl")
        .agg(expr("sum(greatest(micros, 0)) AS micros"))
    )


def network_traffic(step_log: DataFrame, table_info: DataFrame) -> DataFrame:
    """Return each table's distribution style and the inter-node traffic that follows its scans.

    Heavy redistribution suggests changing the distribution key; a small, frequently broadcast table is
    better replicated to every node. A segment's traffic is attributed in full to each table it scans.
    """
    segment_key = ["query_id", "segment"]
    segment_traffic = (
        step_log.filter(terms.IS_NETWORK_STEP)
        .selectExpr(
            *terms.STEP_SLICE_KEY,
            "kind = 'bcast' AS is_broadcast",
            "row_count",
            "packets",
        )
        .distinct()
        .groupBy(*segment_key)
        .agg(
            expr(
                "sum(if(is_broadcast, 0, greatest(row_count, 0))) AS distributed_rows"
            ),
            expr("sum(if(is_broadcast, greatest(row_count, 0), 0)) AS broadcast_rows"),
            expr("sum(greatest(packets, 0)) AS packets"),
        )
    )
    scanned_tables = (
        step_log.filter(f"{terms.IS_SCAN} AND tbl IS NOT NULL")
        .selectExpr(*segment_key, "tbl AS table_id")
        .distinct()
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("distributed_rows", "broadcast_rows", "packets")
    )
    table_traffic = (
        lookup_join(scanned_tables, segment_traffic, segment_key)
        .groupBy("table_id")
        .agg(count("*").alias("segments"), *sum_exprs)
    )
    return table_info.select("table_id", "table_name", "diststyle", "size_mb").join(
        table_traffic, "table_id"
    )


def planner_misestimates(
    plan_step_log: DataFrame, step_log: DataFrame, table_info: DataFrame
) -> DataFrame:
    """Compare estimated and actual scan row counts per table to identify ANALYZE candidates.

    This detects stale statistics, which the planner does not report. A scan's error is its q-error:
    max(estimate, actual) / min(estimate, actual), with both floored at 1. `typical_error` is the geometric mean.
    """
    estimates = plan_step_log.filter("est_rows IS NOT NULL").groupBy(*terms.STEP_KEY)
    scans = (
        step_log.filter(
            f"{terms.IS_SCAN} AND tbl IS NOT NULL AND row_count IS NOT NULL"
        )
        .select(*terms.STEP_SLICE_KEY, "tbl", "row_count")
        .distinct()
        .groupBy(*terms.STEP_KEY, col("tbl").alias("table_id"))
        .agg(expr("double(greatest(sum(row_count), 1)) AS actual"))
        .join(
            estimates.agg(expr("double(greatest(max(est_rows), 1)) AS estimate")),
            terms.STEP_KEY,
        )
    )
    error_stats = (
        scans.withColumn(
            "error", expr("greatest(actual, estimate) / least(actual, estimate)")
        )
        .groupBy("table_id")
        .agg(
            expr("count(*) AS scans"),
            expr(
                f"count_if(error > {MISESTIMATE_FACTOR} AND estimate < actual) AS underestimates"
            ),
            expr(
                f"count_if(error > {MISESTIMATE_FACTOR} AND estimate > actual) AS overestimates"
            ),
            expr("exp(avg(ln(error))) AS typical_error"),
            expr("max(error) AS worst_error"),
        )
    )
    return table_info.select("table_id", "table_name").join(error_stats, "table_id")


def maintenance_report(
    table_info: DataFrame,
    block_list: DataFrame,
    step_log: DataFrame,
    alert_log: DataFrame,
    vacuum_log: DataFrame,
    tick: datetime,
) -> DataFrame:
    """Return each table's size, its usage and alerts in the week before `tick`, and its last vacuum time."""
    deleted_kind = terms.ALERT_KINDS["Deleted"]
    stats_kind = terms.ALERT_KINDS["Stats"]
    scans = OneTick(tick).last_week(step_log.filter(terms.IS_SCAN), "starttime")
    alerts = (
        alert_log.filter(key_range_filter(scans, "query_id"))
        .withColumn("kind", terms.alert_kind())
        .filter(col("kind").isin(deleted_kind, stats_kind))
        .groupBy(*terms.SEGMENT_SLICE_KEY)
        .agg(
            bool_or(col("kind") == deleted_kind).alias("deleted"),
            bool_or(col("kind") == stats_kind).alias("stats"),
        )
    )
    usage = (
        scans.selectExpr("tbl AS table_id", *terms.SEGMENT_SLICE_KEY)
        .distinct()
        .join(alerts, terms.SEGMENT_SLICE_KEY, "left")
        .groupBy("table_id", "query_id")
        .agg(bool_or("deleted").alias("deleted"), bool_or("stats").alias("stats"))
        .groupBy("table_id")
        .agg(
            count("*").alias("scan_queries"),
            count_if("deleted").alias("deleted_alert_queries"),
            count_if("stats").alias("stats_alert_queries"),
        )
    )
    block_counts = block_list.groupBy(col("tbl").alias("table_id")).agg(
        count("*").alias("blocks")
    )
    latest_vacuums = (
        between(vacuum_log.filter(terms.IS_FINISHED_VACUUM), "eventtime", None, tick)
        .groupBy("table_id")
        .agg(F.max("eventtime").alias("last_vacuum"))
    )
    report = table_info.select("table_id", "table_name")
    for metrics in (block_counts, usage, latest_vacuums):
        report = report.join(metrics, "table_id", "left")
    return report.fillna(0)


def vacuum_impact(vacuum_log: DataFrame, step_log: DataFrame) -> DataFrame:
    """For each finished vacuum, count concurrent scans of the same table and measure the overlap duration."""
    vacuums = (
        vacuum_log.filter(f"{terms.IS_FINISHED_VACUUM} AND elapsed_time > 0")
        .withColumn("end", clock.to_units("eventtime", "MICROSECOND"))
        .selectExpr("xid", "table_id", "end - elapsed_time AS start", "end")
    )
    vacuum_intervals = vacuums.drop("xid").distinct()
    scans = step_log.filter(
        f"{terms.IS_SCAN} AND tbl IS NOT NULL AND endtime > starttime"
    ).select(
        *terms.STEP_SLICE_KEY,
        col("tbl").alias("table_id"),
        clock.to_units("starttime", "MICROSECOND").alias("start"),
        clock.to_units("endtime", "MICROSECOND").alias("end"),
    )
    candidate_scans = (
        prefilter_spans(scans, vacuum_intervals, "table_id")
        .groupBy("table_id", "query_id", "start", "end")
        .agg(count("*").alias("copies"))
    )
    overlaps = measure_overlaps(
        vacuum_intervals,
        materialize(candidate_scans, "scans"),
        key="table_id",
        owner="query_id",
    )
    return (
        vacuums.distinct()
        .join(overlaps, ["table_id", "start", "end"])
        .select(
            "xid",
            "table_id",
            clock.from_units("start", "MICROSECOND").alias("vacuum_start"),
            clock.from_units("end", "MICROSECOND").alias("vacuum_end"),
            expr("spans AS overlapping_scans"),
            expr("owners AS overlapping_queries"),
            expr("double(shared) / 1e6 AS overlap_sec"),
        )
    )


def group_related_tables(step_log: DataFrame, table_info: DataFrame) -> DataFrame:
    """Group tables that are queried together, directly or transitively.

    The groups help with choosing distribution keys or splitting a cluster. Linking each table in a query
    to that query's minimum `table_id` gives the same connected components as linking every pair.
    """
    scanned_tables = (
        step_log.filter(terms.IS_SCAN)
        .selectExpr("query_id", "tbl AS table_id")
        .dropna()
        .distinct()
    )
    with ScratchFolder(step_log.sparkSession, "reads") as scratch:
        scanned_tables = scratch.keep(scanned_tables)
        row_count = scanned_tables.count()
        reads = lookup_join(
            scanned_tables,
            table_info.select("table_id"),
            ["table_id"],
            "semi",
            row_count,
        )
        min_table_ids = reads.groupBy("query_id").agg(F.min("table_id").alias("b"))
        edges = lookup_join(
            reads, min_table_ids, ["query_id"], row_count=row_count
        ).selectExpr("table_id AS a", "b")
        components = connected_components(edges).withColumnRenamed("node", "table_id")
    members = table_info.join(components, "table_id", "left").selectExpr(
        "table_id",
        "coalesce(component, table_id) AS group_id",
        "coalesce(size_mb, 0) AS size_mb",
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_tables"), F.sum("size_mb").alias("group_size_mb")
    )
    return lookup_join(members, group_stats, ["group_id"]).select(
        "table_id", "group_id", "group_tables", "group_size_mb"
    )
