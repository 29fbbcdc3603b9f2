"""Publish each hour exactly once, and store late rows separately for a batch backfill."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from loadledger.functions import clock, terms
from loadledger.metrics.hourly import runtime_millis, wait_and_run_millis
from loadledger.operators.combine import union_by_name
from loadledger.operators.ticks import EveryTick
from loadledger.sources.logs import LogSource
from loadledger.sources.schemas import EVENT_TIMES, LOG_COLUMNS
from loadledger.sources.tables import BatchTable
from loadledger.streaming.job import StreamJob

_EVENT_TIMES = {log: EVENT_TIMES[log] for log in ("query_log", "queue_log")}

# Partial aggregates stored per log, hour and queue, each with its data type and merge function.
_TOTALS = {
    "newest": ("timestamp_ntz", F.max),
    "log_rows": ("bigint", F.sum),
    "timed_rows": ("bigint", F.sum),
    "total_millis": ("bigint", F.sum),
    "max_millis": ("bigint", F.max),
    "waited_micros": ("bigint", F.sum),
}


class HourlyPublisher(StreamJob):
    """Publish immutable hourly runtime and queue wait metrics for the cluster and for each queue.

    An hour is published once event time in both logs is `allowed_lateness` past its end. Spark's watermark
    would close hours the same way but silently drop late rows, so the job tracks its own watermark:
    each batch stores the totals for the hours that were still open, with each log's latest event time.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, path: str, allowed_lateness: timedelta = clock.HOUR
    ):
        super().__init__(spark, path)
        self.allowance = allowed_lateness
        base_schema = {"log": "string", "tick": "timestamp_ntz"}
        totals_schema = (
            base_schema
            | {"wlm_queue_id": "bigint"}
            | {name: dtype for name, (dtype, _) in _TOTALS.items()}
        )
        self._pending = BatchTable(spark, f"{path}/pending", totals_schema)
        self._published = BatchTable(spark, f"{path}/published", totals_schema)
        self._late = BatchTable(
            spark,
            f"{path}/late",
            base_schema | LOG_COLUMNS["query_log"] | LOG_COLUMNS["queue_log"],
        )

    def changes(self, logs: LogSource) -> DataFrame:
        return union_by_name(
            EveryTick()
            .last_hour(logs[log_name], time_col)
            .withColumn("log", lit(log_name))
            for log_name, time_col in _EVENT_TIMES.items()
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        previous_df = self._pending.scan(
            [batch for batch in self._pending.batches() if batch.label != label][-1:]
        )
        was_closed = self._closed(previous_df)
        self._late.append_once(batch_df.filter(was_closed), label)
        open_df = _merge_totals(
            union_by_name(
                [previous_df.drop("batch"), _to_partial_totals(batch_df)]
            ).filter(~was_closed)
        )
        updated_df = self._pending.scan(
            [self._pending.append_once(open_df, label, keep_last=1)]
        )
        self._published.append_once(updated_df.filter(self._closed(updated_df)), label)

    def read(self) -> DataFrame:
        """Return cluster-wide metrics for the published hours."""
        return _compute_metrics(self._published.read())

    def read_by_queue(self) -> DataFrame:
        """Return per-queue metrics for the published hours."""
        return (
            self._published.read()
            .filter("log = 'queue_log'")
            .groupBy("tick", "wlm_queue_id")
            .agg(
                *_runtime_aggregates("queue_log", "lasthour_wlm"),
                expr("sum(waited_micros) / 1e6 AS wait_sec"),
            )
        )

    def open_hours(self) -> DataFrame:
        """Return provisional metrics for the hours not yet published."""
        latest_df = self._pending.scan(self._pending.batches()[-1:])
        return _compute_metrics(latest_df.filter(~self._closed(latest_df)))

    def late_rows(self, log_name: str) -> DataFrame:
        """Return a log's rows that arrived after their hour had closed, each with its `tick`."""
        return (
            self._late.read()
            .filter(col("log") == log_name)
            .select("tick", *LOG_COLUMNS[log_name])
        )

    def repaired(self) -> DataFrame:
        """Recompute metrics for the closed hours with late rows included."""
        return _compute_metrics(
            union_by_name(
                [self._published.read(), _to_partial_totals(self._late.read())]
            )
        )

    def status(self) -> DataFrame:
        """Return the metrics, `closed` flag and late row count for every hour seen so far."""
        hourly_df = union_by_name(
            [self.read(), self.open_hours().withColumn("closed", lit(False))]
        )
        late_counts_df = (
            self._late.read().groupBy("tick").agg(count("*").alias("late_rows"))
        )
        return hourly_df.join(late_counts_df, "tick", "full").fillna(
            {"log_rows": 0, "closed": True, "late_rows": 0}
        )

    def _closed(self, totals_df: DataFrame) -> Column:
        """Build a predicate for ticks closed by the watermark of `totals_df`. An empty log keeps all hours open."""
        max_event_times = list(
            totals_df.selectExpr(
                *(
                    f"max(newest) FILTER (WHERE log = '{log_name}')"
                    for log_name in _EVENT_TIMES
                )
            ).first()
        )
        if None in max_event_times:
            return lit(False)
        return col("tick") <= clock.timestamp_literal(
            min(max_event_times) - self.allowance
        )


def _to_partial_totals(df: DataFrame) -> DataFrame:
    """Convert each row to a partial aggregate. Input rows have nulls in the other log's columns."""
    millis = when(
        expr(terms.IS_NOT_SYSTEM_QUERY),
        coalesce(runtime_millis(), wait_and_run_millis()),
    )
    return df.withColumn("millis", millis).selectExpr(
        "log",
        "tick",
        "service_class AS wlm_queue_id",
        f"coalesce({', '.join(_EVENT_TIMES.values())}) AS newest",
        "1L AS log_rows",
        "bigint(millis IS NOT NULL) AS timed_rows",
        "millis AS total_millis",
        "millis AS max_millis",
        f"if({terms.HAS_QUEUE_WAIT}, total_queue_time, NULL) AS waited_micros",
    )


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    agg_exprs = (agg_func(name).alias(name) for name, (_, agg_func) in _TOTALS.items())
    return totals_df.groupBy("log", "tick", "wlm_queue_id").agg(*agg_exprs)


def _runtime_aggregates(log_name: str, prefix: str) -> list[Column]:
    log_filter = f"FILTER (WHERE log = '{log_name}')"
    avg_millis = (
        f"try_divide(sum(total_millis) {log_filter}, sum(timed_rows) {log_filter})"
    )
    return [
        expr(
            f"max(max_millis) {log_filter} / 1000 AS {prefix}_maxqueryexecutiontime_sec"
        ),
        expr(f"{avg_millis} / 1000 AS {prefix}_avgqueryexecutiontime_sec"),
    ]


def _compute_metrics(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("tick").agg(
        expr("sum(log_rows) AS log_rows"),
        *_runtime_aggregates("query_log", "lasthour"),
        expr("sum(waited_micros) / 1e6 AS lasthour_wlm_queuetime"),
    )
