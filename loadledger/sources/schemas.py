"""Declared schemas for the warehouse's logs and state views."""

from collections.abc import Mapping

# Append-only logs.
LOG_COLUMNS = {
    "query_log": {
        "query_id": "bigint",
        "userid": "bigint",
        "xid": "bigint",
        "pid": "bigint",
        "query_label": "string",
        "db_name": "string",
        "querytxt": "string",
        "starttime": "timestamp_ntz",
        "endtime": "timestamp_ntz",
        "aborted": "int",
    },
    "queue_log": {
        "query_id": "bigint",
        "userid": "bigint",
        "service_class": "bigint",
        "queue_start_time": "timestamp_ntz",
        "total_queue_time": "bigint",
        "exec_end_time": "timestamp_ntz",
    },
    "step_log": {
        "query_id": "bigint",
        "userid": "bigint",
        "slice": "bigint",
        "segment": "int",
        "step": "int",
        "kind": "string",
        "step_label": "string",
        "tbl": "bigint",
        "perm_table_name": "string",
        "row_count": "bigint",
        "packets": "bigint",
        "is_diskbased": "string",
        "starttime": "timestamp_ntz",
        "endtime": "timestamp_ntz",
    },
    "alert_log": {
        "query_id": "bigint",
        "userid": "bigint",
        "slice": "bigint",
        "segment": "int",
        "event_text": "string",
        "solution": "string",
        "event_time": "timestamp_ntz",
    },
    "explain_log": {
        "query_id": "bigint",
        "userid": "bigint",
        "nodeid": "bigint",
        "parentid": "bigint",
        "plannode": "string",
        "info": "string",
    },
    "plan_step_log": {
        "query_id": "bigint",
        "userid": "bigint",
        "nodeid": "bigint",
        "segment": "int",
        "step": "int",
        "est_rows": "bigint",
        "est_width": "int",
        "totalcost": "double",
    },
    "vacuum_log": {
        "xid": "bigint",
        "table_id": "bigint",
        "table_name": "string",
        "status": "string",
        "elapsed_time": "bigint",
        "eventtime": "timestamp_ntz",
    },
}

# Current-state views, which have no history to replay.
STATE_COLUMNS = {
    "live_state": {
        "pid": "bigint",
        "kind": "string",
        "userid": "bigint",
        "starttime": "timestamp_ntz",
        "status": "string",
        "xid": "bigint",
        "lockable_object_type": "string",
        "relation_id": "bigint",
        "is_granted": "boolean",
    },
    "table_info": {
        "table_id": "bigint",
        "schema_name": "string",
        "table_name": "string",
        "size_mb": "bigint",
        "diststyle": "string",
        "sortkey1": "string",
        "encoded": "string",
    },
    "block_list": {
        "tbl": "bigint",
        "slice": "bigint",
        "col": "int",
        "blocknum": "bigint",
        "num_values": "int",
    },
    "cluster_config": {
        "kind": "string",
        "service_class": "bigint",
        "queue_name": "string",
        "slice": "bigint",
        "node": "int",
    },
}

SOURCE_COLUMNS = LOG_COLUMNS | STATE_COLUMNS

# Event-time column used to bucket each log's rows by hour or day. The two plan logs have none.
EVENT_TIMES = {
    "query_log": "starttime",
    "queue_log": "queue_start_time",
    "step_log": "starttime",
    "alert_log": "event_time",
    "vacuum_log": "eventtime",
}

# Optional partition column holding the date of each log row's event time.
# When it is present, jobs that process a time range use it for partition pruning.
LOG_DATE = "log_date"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
