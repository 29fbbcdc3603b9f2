"""Reports built on mergeable sketches, whose size does not grow with the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    hll_sketch_agg,
    percentile_approx,
    spark_partition_id,
)

from loadledger.functions import clock, terms
from loadledger.functions.clock import WEEK
from loadledger.sources.scratch import materialize
from loadledger.sources.tables import BatchTable

# A percentile's rank error is at most 1 / accuracy of the group's row count.
_PERCENTILE_ACCURACY = 2_000

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 kB.
_DISTINCT_SKETCH_BITS = 14

# Frequent-item sketches are merged in this many independent groups rather than in one task.
_SKETCH_GROUPS = 64


def queue_percentiles(queue_log: DataFrame) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency per queue, which the max and average metrics do not capture."""
    return (
        queue_log.filter(
            f"{terms.IS_NOT_SYSTEM_QUERY} AND exec_end_time >= queue_start_time"
        )
        .withColumn(
            "seconds", clock.elapsed_micros("queue_start_time", "exec_end_time") / 1e6
        )
        .groupBy(expr("date(queue_start_time) AS run_date"), "service_class")
        .agg(
            count("*").alias("log_rows"),
            percentile_approx("seconds", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "run_date",
            "service_class",
            "log_rows",
            "at[0] AS p50_sec",
            "at[1] AS p95_sec",
            "at[2] AS p99_sec",
        )
    )


class TableAccessSketches:
    """Stored HyperLogLog sketches of the queries and users that scanned each table per day.

    Sketches for the same table and day are merged on read, so late-arriving or duplicate steps are safe to append.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark,
            path,
            {"tbl": "bigint", "day": "date", "queries": "binary", "users": "binary"},
        )

    def add(self, step_log: DataFrame) -> None:
        """Build and append daily sketches for the scans in `step_log`."""
        self.table.append(
            step_log.filter(
                f"{terms.IS_SCAN} AND tbl IS NOT NULL AND starttime IS NOT NULL"
            )
            .groupBy("tbl", expr("date(starttime) AS day"))
            .agg(
                hll_sketch_agg("query_id", _DISTINCT_SKETCH_BITS).alias("queries"),
                hll_sketch_agg("userid", _DISTINCT_SKETCH_BITS).alias("users"),
            )
        )

    def rolling(self, days: int = WEEK.days) -> DataFrame:
        """Estimate distinct queries and users over the trailing `days` days, for each table and day with a scan."""
        return (
            self.table.read()
            .withColumn("age", expr(f"explode(sequence(0, {days - 1:d}))"))
            .groupBy("tbl", expr("date_add(day, age) AS run_date"))
            .agg(
                F.min("age").alias("youngest"),
                expr("hll_sketch_estimate(hll_union_agg(queries)) AS approx_queries"),
                expr("hll_sketch_estimate(hll_union_agg(users)) AS approx_users"),
            )
            .filter("youngest = 0")
            .drop("youngest")
        )


def find_frequent_statements(query_log: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the statements that account for at least 1 / `one_in` of the query log's rows.

    Most statements are rare, and counting them all would shuffle their full text. Instead, frequent-item
    sketches select candidates and only those are counted. A globally frequent statement must be frequent
    in at least one group of input partitions, so there are no false negatives.
    """
    if not 1 <= one_in <= 5_000:
        raise ValueError(
            "one_in must be between 1 and 5000, which keeps the broadcast candidates under 640,000"
        )
    runs = query_log.filter(
        f"{terms.IS_NOT_SYSTEM_QUERY} AND querytxt IS NOT NULL"
    ).selectExpr(
        "trim(querytxt) AS statement_text", "xxhash64(statement_text) AS fingerprint"
    )
    top_k_by_group = materialize(
        runs.withColumn("sketch_group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(
            count("*").alias("runs"),
            expr(f"approx_top_k(fingerprint, {2 * one_in}, {20 * one_in}) AS top"),
        ),
        "frequent",
    )
    candidates = top_k_by_group.selectExpr("explode(top.item) AS fingerprint")
    return (
        runs.join(broadcast(candidates), "fingerprint", "semi")
        .groupBy("statement_text")
        .agg(count("*").alias("approx_runs"))
        .withColumn("total_runs", top_k_by_group.selectExpr("sum(runs)").scalar())
        .filter(f"approx_runs * {one_in} >= total_runs")
    )
