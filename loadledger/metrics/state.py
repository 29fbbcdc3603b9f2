"""Metrics for the warehouse's current state. They have no lookback window and therefore no history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loadledger.functions import terms
from loadledger.settings import COLLECTOR_PID


def queries_running(live_state: DataFrame) -> DataFrame:
    """Count running user queries. The status column is padded with trailing spaces."""
    running = live_state.filter(
        f"kind = 'statement' AND {terms.IS_USER_QUERY} AND rtrim(status) = 'Running'"
    )
    return running.selectExpr("count(*) AS current_queries_running")


def ungranted_locks(
    live_state: DataFrame, own_pid: int | None = COLLECTOR_PID
) -> DataFrame:
    """Count pending lock requests."""
    pending_locks = other_session_locks(live_state, own_pid).filter("NOT is_granted")
    return pending_locks.selectExpr("count(*) AS current_ungranted_locks_on_resources")


def open_transactions(
    live_state: DataFrame, own_pid: int | None = COLLECTOR_PID
) -> DataFrame:
    """Count open transactions using the lock that each holds on its own transaction id."""
    transactions = other_session_locks(live_state, own_pid).filter(
        "lockable_object_type = 'transactionid'"
    )
    return transactions.selectExpr("count(*) AS current_transaction_count")


def other_session_locks(live_state: DataFrame, own_pid: int | None) -> DataFrame:
    """Return all locks except the collector session's. Pass `own_pid=None` if the source already excludes them."""
    locks = live_state.filter(terms.IS_LOCK)
    return locks if own_pid is None else locks.filter(col("pid") != own_pid)


def vacuum_in_process(live_state: DataFrame, vacuum_log: DataFrame) -> DataFrame:
    """Return a flag that is 1 if the latest vacuum's transaction still has a lock, otherwise 0."""
    latest_vacuum_xid = vacuum_log.selectExpr("max(xid)").scalar()
    vacuum_locks = live_state.filter(terms.IS_LOCK).filter(
        col("xid") == latest_vacuum_xid
    )
    return vacuum_locks.selectExpr("int(count(*) > 0) AS current_is_vacuum_in_process")


def statistics_notes(explain_log: DataFrame) -> DataFrame:
    """Return query plan warnings about missing statistics, excluding the warehouse's internal health checks."""
    return explain_log.filter(
        "contains(plannode, 'missing statistics') AND plannode NOT LIKE '%auto_health_check_%'"
    )


def missing_statistics(explain_log: DataFrame) -> DataFrame:
    """Return the distinct missing-statistics warnings.

    Warnings are deduplicated on their full text before truncation, so the output may contain duplicates.
    """
    plan_warnings = statistics_notes(explain_log).select("plannode").distinct()
    return plan_warnings.select(
        terms.trim_and_truncate("plannode", 100).alias("missingstats_plan_node")
    )


def table_skew(
    table_info: DataFrame, block_list: DataFrame, cluster_config: DataFrame
) -> DataFrame:
    """Return each table's block skew across its populated slices, along with its physical layout."""
    block_stats = (
        block_list.groupBy(col("tbl").alias("table_id"), "slice")
        .agg(count("*").alias("blocks"))
        .groupBy("table_id")
        .agg(
            F.min("blocks").alias("fewest"),
            F.max("blocks").alias("most"),
            count("*").alias("occupied"),
        )
    )
    cluster_slices = (
        cluster_config.filter("kind = 'slice'")
        .selectExpr("count(DISTINCT slice)")
        .scalar()
    )
    return (
        table_info.join(block_stats, "table_id")
        .withColumn("cluster_slices", cluster_slices)
        .selectExpr(
            "schema_name AS skew_schemaname",
            "table_name AS skew_tablename",
            "table_id AS skew_tableid",
            "size_mb AS skew_size_in_mb",
            "if(diststyle NOT IN ('EVEN', 'ALL'), 1, 0) AS skew_has_dist_key",
            "if(sortkey1 IS NOT NULL, 1, 0) AS skew_has_sort_key",
            "if(encoded = 'Y', 1, 0) AS skew_has_col_encoding",
            "(most - fewest) / fewest AS skew_ratio_across_slices",
            "try_divide(100 * occupied, cluster_slices) AS skew_pct_slices_populated",
        )
    )
