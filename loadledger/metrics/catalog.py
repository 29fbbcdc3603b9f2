"""Catalog of metrics by name, with their collection cadence and source tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import wraps

from pyspark.sql import DataFrame

from loadledger.functions import clock, terms
from loadledger.metrics import daily, hourly, state
from loadledger.operators.ticks import OneTick, Ticks
from loadledger.settings import COLLECTOR_PID, DAILY_HOUR
from loadledger.sources.logs import LogSource

HOURLY = "hourly"
DAILY = "daily"


@dataclass(frozen=True)
class Metric:
    """A metric function, with the source tables it takes positionally and the `settings` it takes by keyword."""

    definition: Callable[..., DataFrame]
    cadence: str
    sources: tuple[str, ...]
    settings: tuple[str, ...] = ("ticks",)

    @property
    def name(self) -> str:
        return self.definition.__name__

    def evaluate(
        self, logs: LogSource, ticks: Ticks, own_pid: int | None = COLLECTOR_PID
    ) -> DataFrame:
        """Compute the metric at `ticks`."""
        available_settings = {"ticks": ticks, "own_pid": own_pid}
        tables = [logs[name] for name in self.sources]
        return self.definition(
            *tables, **{name: available_settings[name] for name in self.settings}
        )


# Metrics stored by a collector run.
COLLECTED_METRICS = (
    Metric(state.queries_running, HOURLY, ("live_state",), settings=()),
    Metric(state.ungranted_locks, HOURLY, ("live_state",), settings=("own_pid",)),
    Metric(state.open_transactions, HOURLY, ("live_state",), settings=("own_pid",)),
    Metric(state.vacuum_in_process, HOURLY, ("live_state", "vacuum_log"), settings=()),
    Metric(state.missing_statistics, HOURLY, ("explain_log",), settings=()),
    Metric(hourly.query_runtime, HOURLY, ("query_log",)),
    Metric(hourly.queue_wait, HOURLY, ("queue_log",)),
    Metric(hourly.heavy_distribution, HOURLY, ("step_log",)),
    Metric(hourly.alerted_queries, HOURLY, ("alert_log",)),
    Metric(hourly.disk_spill, HOURLY, ("step_log",)),
    Metric(hourly.queue_wait_by_queue, HOURLY, ("queue_log", "cluster_config")),
    Metric(hourly.disk_spill_by_queue, HOURLY, ("step_log", "queue_log")),
    Metric(hourly.runtime_by_queue, HOURLY, ("queue_log",)),
    Metric(hourly.queries_by_queue, HOURLY, ("queue_log",)),
    Metric(daily.performance_alerts, DAILY, ("alert_log", "step_log")),
    Metric(daily.scan_filters, DAILY, ("explain_log", "plan_step_log", "step_log")),
    Metric(daily.longest_running, DAILY, ("query_log", "alert_log")),
    Metric(daily.vacuum_events, DAILY, ("vacuum_log", "query_log")),
    Metric(
        state.table_skew,
        DAILY,
        ("table_info", "block_list", "cluster_config"),
        settings=(),
    ),
)


@dataclass(frozen=True)
class SharedSubset:
    """A subset of `source` that `metrics` would otherwise read repeatedly. `cut` extracts it once per run."""

    source: str
    metrics: tuple[str, ...]
    cut: Callable[[DataFrame, OneTick], DataFrame]


def _steps_of_the_hour(step_log: DataFrame, tick: OneTick) -> DataFrame:
    steps = tick.last_hour(
        step_log.filter(f"kind = 'dist' OR {terms.IS_SPILL}"), "starttime"
    )
    return steps.select(
        "query_id",
        "userid",
        "kind",
        "step_label",
        "packets",
        "is_diskbased",
        "starttime",
    )


def _stays_of_the_hour(queue_log: DataFrame, tick: OneTick) -> DataFrame:
    return tick.last_hour(queue_log, "queue_start_time")


def _scans_of_the_week(step_log: DataFrame, tick: OneTick) -> DataFrame:
    scans = tick.last_week(step_log.filter(terms.IS_SCAN), "starttime")
    return scans.select(
        *terms.STEP_KEY, "userid", "kind", "perm_table_name", "starttime", "endtime"
    )


SHARED_SUBSETS = (
    SharedSubset(
        "step_log",
        ("heavy_distribution", "disk_spill", "disk_spill_by_queue"),
        _steps_of_the_hour,
    ),
    SharedSubset(
        "queue_log",
        ("queue_wait", "runtime_by_queue", "queries_by_queue"),
        _stays_of_the_hour,
    ),
    SharedSubset("step_log", ("scan_filters",), _scans_of_the_week),
)

# By default, backfills store this variant of the per-queue wait metric, which covers exactly one hour.
_HOURLY_WAIT_BY_QUEUE = Metric(
    hourly.queue_wait_by_queue_intended, HOURLY, ("queue_log", "cluster_config")
)

METRICS_BY_NAME = {
    metric.name: metric for metric in (*COLLECTED_METRICS, _HOURLY_WAIT_BY_QUEUE)
}


def _get_metrics(*names: str) -> tuple[Metric, ...]:
    return tuple(METRICS_BY_NAME[name] for name in names)


# Metrics that can be recomputed from the logs for any past tick. Cluster-wide metrics produce exactly
# one row per run, even for an idle hour.
CLUSTER_WIDE_METRICS = _get_metrics(
    "query_runtime", "queue_wait", "heavy_distribution", "alerted_queries", "disk_spill"
)
PER_QUEUE_METRICS = _get_metrics(
    "queue_wait_by_queue_intended",
    "disk_spill_by_queue",
    "runtime_by_queue",
    "queries_by_queue",
)
DAILY_LOG_METRICS = _get_metrics(
    "performance_alerts", "scan_filters", "longest_running", "vacuum_events"
)
METRICS_WITH_HISTORY = (*CLUSTER_WIDE_METRICS, *PER_QUEUE_METRICS, *DAILY_LOG_METRICS)


def get_due_metrics(tick: datetime, daily_hour: int = DAILY_HOUR) -> list[Metric]:
    """Return the metrics due for collection at `tick`."""
    return [
        metric
        for metric in COLLECTED_METRICS
        if metric.cadence == HOURLY or clock.to_naive_utc(tick).hour == daily_hour
    ]


def use_stored_notes(
    metric: Metric, load_notes: Callable[[], DataFrame] | None
) -> Metric:
    """Make `missing_statistics` read only from `load_notes`, if provided. Other metrics are returned unchanged."""
    if not load_notes or metric.definition is not state.missing_statistics:
        return metric
    return replace(
        metric,
        definition=wraps(metric.definition)(lambda: metric.definition(load_notes())),
        sources=(),
    )
