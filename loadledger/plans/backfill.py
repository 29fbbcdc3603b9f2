"""Backfill a range of missed hourly runs from the logs in a single job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadledger.functions import clock
from loadledger.metrics import catalog, hourly
from loadledger.operators.ticks import EveryTick, between, hourly_ticks
from loadledger.repository.base import Repository
from loadledger.sources.logs import LogSource
from loadledger.sources.scratch import ScratchFolder


def backfill(
    logs: LogSource,
    repository: Repository,
    first_tick: datetime,
    last_tick: datetime,
    daily_hour: int | None = None,
    running_totals: bool = False,
) -> None:
    """Compute and store the hourly log metrics for every hour from `first_tick` through `last_tick`.

    If `daily_hour` is set, the daily log metrics are also stored for ticks at that hour. Existing results
    for those metrics and ticks are overwritten; other ticks and metrics are unaffected.
    Current-state snapshot metrics cannot be rebuilt from the logs.

    Wait time per queue is stored per hour or, with `running_totals`, cumulatively as the collector stores it.
    Enable this for a repository that the collector also writes to, so the column's semantics stay consistent.
    """
    ticks = _whole_hours(repository.spark, first_tick, last_tick)
    hourly_range = EveryTick(first_tick, last_tick)
    results = {
        metric.name: ticks.join(metric.evaluate(logs, hourly_range), "tick", "left")
        for metric in catalog.CLUSTER_WIDE_METRICS
    }
    results |= {
        metric.name: metric.evaluate(logs, hourly_range)
        for metric in catalog.PER_QUEUE_METRICS
    }
    if running_totals:
        del results["queue_wait_by_queue_intended"]
        totals = hourly.queue_wait_totals(
            logs["queue_log"], logs["cluster_config"], last_tick
        )
        results["queue_wait_by_queue"] = between(totals, "tick", first_tick, None)
    repository.replace(results, ticks)

    if daily_hour is not None:
        daily_range = EveryTick(first_tick, last_tick, daily_hour)
        # Materialize these results: they have text columns, so they are read twice, for valid and for rejected rows.
        with ScratchFolder(repository.spark, "backfill") as scratch:
            results = {
                metric.name: scratch.keep(
                    metric.evaluate(logs, daily_range).drop("position_no"), metric.name
                )
                for metric in catalog.DAILY_LOG_METRICS
            }
            repository.replace(results, ticks.filter(f"hour(tick) = {daily_hour:d}"))


def _whole_hours(
    spark: SparkSession, first_tick: datetime, last_tick: datetime
) -> DataFrame:
    (first_hour, first_remainder), (last_hour, last_remainder) = (
        divmod(clock.to_naive_utc(tick) - datetime.min, clock.HOUR)
        for tick in (first_tick, last_tick)
    )
    if first_remainder or last_remainder or first_hour > last_hour:
        raise ValueError(
            f"a backfill runs from one whole hour to the same or a later one, not from {first_tick} to {last_tick}"
        )
    return hourly_ticks(
        spark.sql(f"SELECT {first_hour}L AS first_hour, {last_hour}L AS last_hour")
    )
