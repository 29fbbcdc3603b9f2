"""The repository schema. Each row populates the metadata columns and its own metric's columns; the rest are null."""

from loadledger.metrics.daily import LONGEST_RUNNING_COLUMNS, PERFORMANCE_ALERTS_COLUMNS

REPOSITORY_COLUMNS = {
    "id": "bigint",
    "guid": "string",
    "ts": "timestamp_ntz",
    "current_is_vacuum_in_process": "int",
    "current_queries_running": "bigint",
    "current_transaction_count": "bigint",
    "current_ungranted_locks_on_resources": "bigint",
    "lasthour_internal_broadcasting": "bigint",
    "lasthour_perf_alert_count": "bigint",
    "lasthour_queries_spilled_to_disk_count": "bigint",
    "lasthour_avgqueryexecutiontime_sec": "double",
    "lasthour_userqueryexecutiontime_sec": "double",
    "lasthour_wlm_queuetime": "double",
    "lasthour_maxqueryexecutiontime_sec": "double",
    "longest_last_run_date": "timestamp_ntz",
    "longest_max_execution_time": "double",
    "longest_max_query_id": "bigint",
    "longest_min_execution_time": "double",
    "longest_query_count": "bigint",
    "longest_query_text": "string",
    "longest_aborted": "int",
    "longest_average_execution_time": "double",
    "longest_total_execution_time": "double",
    "longest_database_name": "string",
    "longest_event": "string",
    "solution": "string",
    "filters_table_name": "string",
    "filters_filter": "string",
    "filters_secs": "bigint",
    "filters_num": "bigint",
    "filters_query": "bigint",
    "missingstats_plan_node": "string",
    "skew_schemaname": "string",
    "skew_tablename": "string",
    "skew_tableid": "bigint",
    "skew_size_in_mb": "bigint",
    "skew_has_dist_key": "int",
    "skew_has_sort_key": "int",
    "skew_has_col_encoding": "int",
    "skew_ratio_across_slices": "double",
    "skew_pct_slices_populated": "double",
    "alerted_table": "string",
    "alerted_event": "string",
    "alerted_rows": "bigint",
    "alerted_sample_query": "string",
    "vacuum_elapsedtime_sec": "double",
    "vacuum_table": "string",
    "vacuum_starttime": "timestamp_ntz",
    "vacuum_endtime": "timestamp_ntz",
    "vacuum_xid": "bigint",
    "lasthour_wlm_total_queuetime_by_queue": "double",
    "wlm_queue_id": "bigint",
    "lashour_wlm_queries_spilled_to_disk_count": "bigint",
    "lasthour_wlm_maxqueryexecutiontime_sec": "double",
    "lasthour_wlm_avgqueryexecutiontime_sec": "double",
    "lasthour_wlm_query_count": "bigint",
}

# Metadata columns: `id` identifies the row, `guid` identifies its result set, and `ts` is the collection time.
STAMP_COLUMNS = ("id", "guid", "ts")

# Columns that are missing from older repositories and added by a schema upgrade.
PER_QUEUE_COLUMNS = (
    "wlm_queue_id",
    "lasthour_wlm_total_queuetime_by_queue",
    "lashour_wlm_queries_spilled_to_disk_count",
    "lasthour_wlm_maxqueryexecutiontime_sec",
    "lasthour_wlm_avgqueryexecutiontime_sec",
    "lasthour_wlm_query_count",
)

# These two columns default to 0 instead of null on other metrics' rows.
COLUMN_DEFAULTS = {
    "lasthour_wlm_total_queuetime_by_queue": 0,
    "lashour_wlm_queries_spilled_to_disk_count": 0,
}

# Maximum length of any string column, in code points.
TEXT_LIMIT = 100

# Schema of the metadata table that tracks stored result sets. `loaded` marks imported historical data.
RESULT_SET_COLUMNS = {
    "metric": "string",
    "ts": "timestamp_ntz",
    "guid": "string",
    "stored_rows": "bigint",
    "rejected_rows": "bigint",
    "loaded": "boolean",
}

# Schema of the metadata table that records each metric's outcome in each collector run.
RUN_LOG_COLUMNS = {
    "run_id": "string",
    "tick": "timestamp_ntz",
    "metric": "string",
    "status": "string",
    "error_text": "string",
    "started_at": "timestamp_ntz",
    "finished_at": "timestamp_ntz",
}


def _columns_with_prefix(prefix: str) -> tuple[str, ...]:
    return tuple(name for name in REPOSITORY_COLUMNS if name.startswith(prefix))


# Metrics that write one row per run for the whole cluster, mapped to the columns they populate.
CLUSTER_WIDE_COLUMNS = {
    "queries_running": ("current_queries_running",),
    "query_runtime": (
        "lasthour_maxqueryexecutiontime_sec",
        "lasthour_avgqueryexecutiontime_sec",
    ),
    "queue_wait": ("lasthour_wlm_queuetime",),
    "ungranted_locks": ("current_ungranted_locks_on_resources",),
    "vacuum_in_process": ("current_is_vacuum_in_process",),
    "open_transactions": ("current_transaction_count",),
    "heavy_distribution": ("lasthour_internal_broadcasting",),
    "alerted_queries": ("lasthour_perf_alert_count",),
    "disk_spill": ("lasthour_queries_spilled_to_disk_count",),
}

# All metrics, mapped to the columns they populate.
METRIC_COLUMNS = CLUSTER_WIDE_COLUMNS | {
    "missing_statistics": ("missingstats_plan_node",),
    "queue_wait_by_queue": ("wlm_queue_id", "lasthour_wlm_total_queuetime_by_queue"),
    "queue_wait_by_queue_intended": (
        "wlm_queue_id",
        "lasthour_wlm_total_queuetime_by_queue",
    ),
    "disk_spill_by_queue": (
        "wlm_queue_id",
        "lashour_wlm_queries_spilled_to_disk_count",
    ),
    "runtime_by_queue": (
        "wlm_queue_id",
        "lasthour_wlm_maxqueryexecutiontime_sec",
        "lasthour_wlm_avgqueryexecutiontime_sec",
    ),
    "queries_by_queue": ("wlm_queue_id", "lasthour_wlm_query_count"),
    "performance_alerts": PERFORMANCE_ALERTS_COLUMNS,
    "scan_filters": _columns_with_prefix("filters_"),
    "longest_running": LONGEST_RUNNING_COLUMNS,
    "table_skew": _columns_with_prefix("skew_"),
    "vacuum_events": _columns_with_prefix("vacuum_"),
}

# Older rows do not store their metric. It is inferred from the first of these columns that is non-null.
DISCRIMINATOR_COLUMNS = {
    metric: columns[0] for metric, columns in CLUSTER_WIDE_COLUMNS.items()
} | {
    "missing_statistics": "missingstats_plan_node",
    "runtime_by_queue": "lasthour_wlm_maxqueryexecutiontime_sec",
    "queries_by_queue": "lasthour_wlm_query_count",
    "performance_alerts": "alerted_table",
    "scan_filters": "filters_table_name",
    "longest_running": "longest_query_count",
    "table_skew": "skew_tableid",
    "vacuum_events": "vacuum_xid",
}
