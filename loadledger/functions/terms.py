"""Shared SQL predicates, keys and column expressions for the warehouse logs."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# User 1 is the warehouse's system user and user 0 is also internal. A null userid fails both predicates.
IS_USER_QUERY = "userid > 1"
IS_NOT_SYSTEM_QUERY = "userid <> 1"

IS_SCAN = "kind = 'scan'"
IS_NETWORK_STEP = "kind IN ('dist', 'bcast')"
IS_SPILL = "is_diskbased = 't' AND (step_label LIKE 'hash%' OR step_label LIKE 'sort%' OR step_label LIKE 'aggr%')"
IS_FILTER_NODE = "nodeid > 0 AND info LIKE 'Filter:%'"
IS_FINISHED_VACUUM = "status = 'Finished'"
IS_LOCK = "kind = 'lock'"
HAS_QUEUE_WAIT = "total_queue_time > 0"

# A query consists of segments, each made up of steps. Each step runs on one or more slices.
STEP_KEY = ["query_id", "segment", "step"]
SEGMENT_SLICE_KEY = ["query_id", "slice", "segment"]

# Deduplication key for the step log.
STEP_SLICE_KEY = [*STEP_KEY, "slice"]

# Maps warehouse alert types to the short names shown in reports.
ALERT_SHORT_NAMES = {
    "Very selective query filter": "Filter",
    "Scanned a large number of deleted rows": "Deleted",
    "Nested Loop Join in the query plan": "Nested Loop",
    "Distributed a large number of rows across the network": "Distributed",
    "Broadcasted a large number of rows across the network": "Broadcast",
    "Missing query planner statistics": "Stats",
}
ALERT_KINDS = {short_name: kind for kind, short_name in ALERT_SHORT_NAMES.items()}


def alert_kind() -> Column:
    """Extract the alert type, which is the part of `event_text` before the first colon."""
    return expr("trim(substring_index(event_text, ':', 1))")


def alert_short_name(column: str) -> Column:
    """Map known alert types to their short names, leaving other values unchanged."""
    when_clauses = " ".join(
        f"WHEN '{alert_type}' THEN '{short_name}'"
        for alert_type, short_name in ALERT_SHORT_NAMES.items()
    )
    return expr(f"CASE {column} {when_clauses} ELSE {column} END")


def trim_and_truncate(column: str, max_length: int) -> Column:
    """Trim surrounding spaces and truncate to `max_length` code points for display in reports."""
    return expr(f"left(trim({column}), {max_length})")


def hash_texts(*columns: str) -> Column:
    """Hash text columns to a 32-byte SHA-256 digest so joins and aggregations avoid shuffling the full text.

    Each value is length-prefixed to distinguish nulls, empty strings and different splits of the same text.
    """
    prefixed_values = ", ".join(
        f"string(coalesce(octet_length({column}), -1)), {column}" for column in columns
    )
    return expr(f"unhex(sha2(concat_ws(':', {prefixed_values}), 256))")
