"""Embedded Derby databases used as test doubles for the warehouse and the relational repository."""

_STEP = "query_id AS query, userid, slice, segment, step, row_count AS rows"

# Maps each warehouse system view to its (source table, filter predicate, select list).
VIEWS = {
    "stl_query": (
        "query_log",
        "true",
        "query_id AS query, userid, xid, pid, query_label AS label, db_name AS database, querytxt, starttime, endtime, "
        "aborted",
    ),
    "stl_wlm_query": (
        "queue_log",
        "true",
        "query_id AS query, userid, service_class, queue_start_time, total_queue_time, exec_end_time",
    ),
    "stl_scan": (
        "step_log",
        "kind = 'scan'",
        f"{_STEP}, starttime, endtime, tbl, perm_table_name",
    ),
    "stl_dist": ("step_log", "kind = 'dist'", f"{_STEP}, starttime, endtime, packets"),
    "stl_bcast": (
        "step_log",
        "kind = 'bcast'",
        f"{_STEP}, starttime, endtime, packets",
    ),
    "svl_query_report": (
        "step_log",
        "true",
        f"{_STEP}, starttime AS start_time, endtime AS end_time, step_label AS label, is_diskbased",
    ),
    "stl_alert_event_log": (
        "alert_log",
        "true",
        "query_id AS query, userid, slice, segment, event_text AS event, solution, event_time",
    ),
    "stl_explain": (
        "explain_log",
        "true",
        "query_id AS query, userid, nodeid, parentid, plannode, info",
    ),
    "stl_plan_info": (
        "plan_step_log",
        "true",
        "query_id AS query, userid, nodeid, segment, step, est_rows AS rows, est_width AS bytes, totalcost",
    ),
    "stl_vacuum": ("vacuum_log", "true", "xid, table_id, status, eventtime"),
    "svv_vacuum_summary": (
        "vacuum_log",
        "status = 'Finished'",
        "xid, table_name, elapsed_time",
    ),
    "stv_recents": (
        "live_state",
        "kind = 'statement'",
        "pid, userid, starttime, status",
    ),
    "svv_transactions": (
        "live_state",
        "kind = 'lock'",
        "pid, starttime AS txn_start, xid, lockable_object_type, relation_id AS relation, is_granted AS granted",
    ),
    "svv_table_info": (
        "table_info",
        "true",
        "table_id, schema_name AS schema, table_name AS table, size_mb AS size, diststyle, sortkey1, encoded",
    ),
    "stv_blocklist": ("block_list", "true", "tbl, slice, col, blocknum, num_values"),
    "stv_wlm_service_class_config": (
        "cluster_config",
        "kind = 'queue'",
        "service_class, queue_name AS name",
    ),
    "stv_slices": ("cluster_config", "kind = 'slice'", "slice, node"),
}
