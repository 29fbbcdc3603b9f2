"""Data quality checks for the exported logs: duplicates, invalid timestamps and orphaned rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from loadledger.functions import terms
from loadledger.operators.combine import union_by_name
from loadledger.sources.logs import LogSource
from loadledger.sources.schemas import EVENT_TIMES, LOG_COLUMNS

_CHECK_NAMES = ("no_user", "no_end", "ends_before_start")
_COUNT_COLUMNS = ("log_rows", "repeats", *_CHECK_NAMES)

# Failure conditions per log, in `_CHECK_NAMES` order. Vacuums have no user and record a duration instead of an end time.
_CHECK_CONDITIONS = {
    "query_log": ("userid IS NULL", "endtime IS NULL", "endtime < starttime"),
    "queue_log": (
        "userid IS NULL",
        "exec_end_time IS NULL",
        "exec_end_time < queue_start_time",
    ),
    "step_log": ("userid IS NULL", "endtime IS NULL", "endtime < starttime"),
    "alert_log": ("userid IS NULL", "false", "false"),
    "explain_log": ("userid IS NULL", "false", "false"),
    "plan_step_log": ("userid IS NULL", "false", "false"),
    "vacuum_log": (
        "false",
        f"{terms.IS_FINISHED_VACUUM} AND elapsed_time IS NULL",
        "elapsed_time < 0",
    ),
}

# Keys used to detect duplicates. Logs not listed here are compared on all columns.
_UNIQUE_KEYS = {"query_log": ["query_id"], "step_log": terms.STEP_SLICE_KEY}


def daily_log_quality(logs: LogSource) -> DataFrame:
    """Count total rows and each type of data quality issue per date for all seven logs.

    Most metrics count every logged row, so duplicates (`repeats`) inflate them. Per-query reports exclude
    `orphans`, rows whose query (or transaction, for vacuums) is missing from the query log. An increase in
    either suggests a broken export. Plan rows have no timestamp, so they use their query's date, or null if orphaned.
    """
    query_counts = union_by_name(
        _count_quality_issues(name, logs[name], "query_id")
        for name in _CHECK_CONDITIONS
        if name != "vacuum_log"
    )
    vacuum_counts = _count_quality_issues("vacuum_log", logs["vacuum_log"], "xid")
    query_date = expr("date(min(starttime)) AS query_date")
    joined_counts = (
        counts.join(
            logs["query_log"].groupBy(join_key).agg(query_date), join_key, "left"
        )
        for counts, join_key in ((query_counts, "query_id"), (vacuum_counts, "xid"))
    )
    run_date = when(col("log_name").isin(*EVENT_TIMES), col("own_date")).otherwise(
        col("query_date")
    )
    orphan_count = expr("sum(nvl2(query_date, 0, log_rows)) AS orphans")
    by_date = union_by_name(joined_counts).groupBy(
        "log_name", run_date.alias("run_date")
    )
    return by_date.agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS), orphan_count
    )


def _count_quality_issues(log_name: str, log: DataFrame, key: str) -> DataFrame:
    """Count rows, duplicates and failed checks per `key` and date."""
    checks = {
        check_name: expr(condition)
        for check_name, condition in zip(_CHECK_NAMES, _CHECK_CONDITIONS[log_name])
    }
    return (
        log.withColumns(
            checks | {"own_date": expr(f"date({EVENT_TIMES.get(log_name, 'NULL')})")}
        )
        .groupBy(
            *_UNIQUE_KEYS.get(log_name, LOG_COLUMNS[log_name]),
            "own_date",
            *_CHECK_NAMES,
        )
        .agg(count("*").alias("copies"))
        .groupBy(key, "own_date")
        .agg(
            expr("sum(copies) AS log_rows"),
            expr("sum(copies - 1) AS repeats"),
            *(
                expr(f"sum(if({check_name}, copies, 0)) AS {check_name}")
                for check_name in _CHECK_NAMES
            ),
        )
        .withColumn("log_name", lit(log_name))
    )
