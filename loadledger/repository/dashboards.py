"""Dashboard queries over the wide repository table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    isnotnull,
    lead,
    length,
    max_by,
    min_by,
    row_number,
    size,
)

from loadledger.functions import clock
from loadledger.operators.joins import lookup_join
from loadledger.repository.results import columns_of_type, infer_metric
from loadledger.repository.schema import (
    CLUSTER_WIDE_COLUMNS,
    METRIC_COLUMNS,
    REPOSITORY_COLUMNS,
    STAMP_COLUMNS,
    DISCRIMINATOR_COLUMNS,
)
from loadledger.settings import DAILY_HOUR

_HOURS_PER_BLOCK = 1_024


def metric_view(rows: DataFrame, metric: str) -> DataFrame:
    """Return one metric's rows with only the metadata columns and that metric's columns."""
    if metric in DISCRIMINATOR_COLUMNS:
        matches_metric = col(DISCRIMINATOR_COLUMNS[metric]).isNotNull()
    else:
        matches_metric = (
            col("metric") if "metric" in rows.columns else infer_metric(rows.columns)
        ) == metric
    return rows.filter(matches_metric).selectExpr(
        *STAMP_COLUMNS, *METRIC_COLUMNS[metric]
    )


def get_latest_result_set(rows: DataFrame, metric: str) -> DataFrame:
    """Return all rows with the same guid as the metric's most recently stored row."""
    guid = (
        metric_view(rows, metric).orderBy(desc("id")).limit(1).select("guid").scalar()
    )
    return rows.filter(col("guid") == guid)


def result_sets(rows: DataFrame) -> DataFrame:
    """Summarize each result set, inferring its metric from the populated columns."""
    return rows.groupBy("guid", infer_metric(rows.columns).alias("metric")).agg(
        F.min("ts").alias("ts"),
        count("*").alias("stored_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def daily_inventory(rows: DataFrame) -> DataFrame:
    """Compute per-date totals, including non-null cells and text length in code points, to reconcile a migration."""
    non_null_flags = array(*(isnotnull(name) for name in REPOSITORY_COLUMNS))
    text = concat_ws("", *columns_of_type(REPOSITORY_COLUMNS, "string"))
    sizes_df = rows.withColumns(
        {
            "cells": size(F.filter(non_null_flags, lambda flag: flag)),
            "text": length(text),
        }
    )
    return sizes_df.groupBy(F.expr("date(ts) AS run_date")).agg(
        count("*").alias("stored_rows"),
        count_distinct("guid").alias("result_sets"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("cells").alias("filled_cells"),
        F.sum("text").alias("text_length"),
    )


def unpivot_measures(rows: DataFrame) -> DataFrame:
    """Unpivot the cluster-wide measures into `measure_name` and `value` columns, dropping null values."""
    measures = [name for columns in CLUSTER_WIDE_COLUMNS.values() for name in columns]
    measures_df = rows.filter(" OR ".join(f"{name} IS NOT NULL" for name in measures))
    return measures_df.unpivot(["id", "ts"], measures, "measure_name", "value").filter(
        "value IS NOT NULL"
    )


def daily_trend(rows: DataFrame) -> DataFrame:
    """Return the daily count, minimum, average and maximum of each cluster-wide measure."""
    return (
        unpivot_measures(rows)
        .groupBy(F.expr("date(ts) AS run_date"), "measure_name")
        .agg(
            count("*").alias("readings"),
            F.min("value").alias("min_value"),
            avg("value").alias("avg_value"),
            F.max("value").alias("max_value"),
        )
    )


def latest_values(rows: DataFrame) -> DataFrame:
    """Return the latest and previous values of each cluster-wide measure."""
    # The limit on `age` is pushed down, so each input partition shuffles at most two rows per measure.
    recency_rank = row_number().over(
        Window.partitionBy("measure_name").orderBy(desc("ts"), desc("id"))
    )
    return (
        unpivot_measures(rows)
        .withColumn("age", recency_rank)
        .filter("age <= 2")
        .groupBy("measure_name")
        .agg(
            F.max("ts").alias("ts"),
            F.expr("max(value) FILTER (WHERE age = 1) AS latest_value"),
            F.expr("max(value) FILTER (WHERE age = 2) AS previous_value"),
        )
    )


def queue_dashboard(rows: DataFrame) -> DataFrame:
    """Pivot the latest values of the four per-queue metrics into one row per hour and queue.

    Each value comes only from its own metric's rows, so a default zero is never mistaken for a measurement.
    """
    row_type = F.expr("""CASE
            WHEN lasthour_wlm_query_count IS NOT NULL THEN 'count'
            WHEN lasthour_wlm_maxqueryexecutiontime_sec IS NOT NULL THEN 'runtime'
            WHEN lashour_wlm_queries_spilled_to_disk_count > 0 THEN 'spill'
            ELSE 'wait'
        END""")
    panels = {
        "query_count": ("count", "lasthour_wlm_query_count"),
        "max_sec": ("runtime", "lasthour_wlm_maxqueryexecutiontime_sec"),
        "avg_sec": ("runtime", "lasthour_wlm_avgqueryexecutiontime_sec"),
        "spilled_queries": ("spill", "lashour_wlm_queries_spilled_to_disk_count"),
        "wait_sec": ("wait", "lasthour_wlm_total_queuetime_by_queue"),
    }
    latest_value_exprs = [
        F.expr(
            f"max_by({column}, struct(ts, id)) FILTER (WHERE row_type = '{source_row_type}') AS {panel}"
        )
        for panel, (source_row_type, column) in panels.items()
    ]
    return (
        rows.filter("wlm_queue_id IS NOT NULL")
        .withColumns({"run_hour": clock.hour_start("ts"), "row_type": row_type})
        .groupBy("run_hour", "wlm_queue_id")
        .agg(*latest_value_exprs)
    )


def collection_gaps(rows: DataFrame, daily_hour: int = DAILY_HOUR) -> DataFrame:
    """Return the ranges of hours with no stored rows, for backfilling.

    Hours with data are grouped into blocks of about six weeks. Gaps are found between adjacent entries in a block
    and between the boundaries of adjacent blocks. There are only about nine blocks per year.
    """
    blocks_df = (
        rows.select(clock.to_units("ts", "HOUR").alias("hour"))
        .distinct()
        .groupBy(F.expr(f"hour div {_HOURS_PER_BLOCK}"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(hour AS first, hour AS last))) AS covered"
            )
        )
    )
    bounds_df = blocks_df.selectExpr(
        "sort_array(collect_list(struct(covered[0].first AS first, element_at(covered, -1).last AS last))) AS covered"
    )
    gaps_sql = "transform(covered, (span, i) -> struct(span.last + 1 AS start, get(covered, i + 1).first AS end))"
    gaps_df = (
        blocks_df.select("covered")
        .union(bounds_df)
        .selectExpr(f"inline({gaps_sql})")
        .filter("start < end")
    )
    daily_runs_before = f"({{}} + {23 - daily_hour}) div 24".format
    return gaps_df.select(
        clock.from_units("start", "HOUR").alias("gap_start"),
        clock.from_units("end", "HOUR").alias("gap_end"),
        F.expr("end - start AS missed_runs"),
        F.expr(
            f"{daily_runs_before('end')} - {daily_runs_before('start')} AS missed_daily_runs"
        ),
    )


def table_growth(rows: DataFrame) -> DataFrame:
    """Return each table's current size, daily growth and peak skew, using the latest snapshot per date."""
    snapshot_sql = "struct(skew_tablename AS name, skew_size_in_mb AS size, skew_ratio_across_slices AS skew)"
    return (
        rows.filter("skew_tableid IS NOT NULL AND skew_size_in_mb IS NOT NULL")
        .groupBy("skew_tableid", F.expr("date(ts) AS run_date"))
        .agg(F.expr(f"max_by({snapshot_sql}, struct(ts, id)) AS snapshot"))
        .groupBy("skew_tableid")
        .agg(
            count("*").alias("snapshots"),
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            min_by("snapshot.size", "run_date").alias("first_size"),
            max_by("snapshot", "run_date").alias("newest"),
            F.max("snapshot.skew").alias("peak_skew_ratio"),
        )
        .selectExpr(
            "skew_tableid",
            "newest.name AS skew_tablename",
            "snapshots",
            "first_date",
            "last_date",
            "newest.size AS skew_size_in_mb",
            "try_divide(newest.size - first_size, datediff(last_date, first_date)) AS growth_mb_per_day",
            "peak_skew_ratio",
        )
    )


def finding_episodes(rows: DataFrame) -> DataFrame:
    """Report when each missing-statistics warning and table alert appeared, cleared and recurred.

    A metric's *checks* are the hours in which it reports any finding, so a missed run does not end an episode.
    An episode is a sequence of consecutive checks that report the same finding (gaps and islands).
    Each window partition holds at most one row per hour.
    """
    finding_keys = ["metric", "subject", "alert_kind"]
    findings_df = (
        rows.filter("missingstats_plan_node IS NOT NULL OR alerted_table IS NOT NULL")
        .select(
            F.expr(
                "nvl2(missingstats_plan_node, 'missing_statistics', 'performance_alerts') AS metric"
            ),
            F.expr("coalesce(missingstats_plan_node, alerted_table) AS subject"),
            F.expr("nvl2(missingstats_plan_node, NULL, alerted_event) AS alert_kind"),
            clock.truncate_timestamp("ts", "HOUR").alias("hour"),
        )
        .distinct()
    )
    metric_window = Window.partitionBy("metric").orderBy("hour")
    finding_window = Window.partitionBy(*finding_keys)
    checks_df = (
        findings_df.select("metric", "hour")
        .distinct()
        .withColumns(
            {
                "check_no": row_number().over(metric_window),
                "next_check": lead("hour").over(metric_window),
            }
        )
    )
    aggs = {
        "first_seen": F.min("hour"),
        "last_seen": F.max("hour"),
        "checks": count("*"),
        "cleared_at": max_by("next_check", "hour"),
    }
    return (
        lookup_join(findings_df, checks_df, ["metric", "hour"])
        .withColumn(
            "checks_missed",
            col("check_no") - row_number().over(finding_window.orderBy("hour")),
        )
        .groupBy(*finding_keys, "checks_missed")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .select(
            *finding_keys,
            row_number().over(finding_window.orderBy("first_seen")).alias("episode_no"),
            *aggs,
        )
    )
