import pytest

from loadledger.functions.clock import HOUR
from loadledger.plans.backfill import backfill
from loadledger.plans.repair import HourlyRuntimes
from loadledger.repository.store import MetricRepository
from loadledger.settings import DEFAULT_TICK
from loadledger.sources.logs import ParquetLogs
from tests.expected_rows import assert_repository_rows, snapshot_rows
from tests.support import at, make_df, collect_records, values


@pytest.mark.parametrize("compacted", [False, True])
def test_backfill_overwrites_migrated_history_for_target_hour(
    spark, empty_dir, tmp_path, compacted
):
    times = ["14:59:59", "15:00:07", "15:30:00", "16:00:07"]
    rows = [
        {"ts": at(f"2024-01-30 {time}"), "lasthour_wlm_queuetime": 9.0}
        for time in times
    ]
    rows.append({"ts": rows[1]["ts"], "current_queries_running": 3})
    repository = MetricRepository.create(spark, str(tmp_path))
    repository.load(
        make_df(
            spark,
            "metric_archive",
            [row | {"id": n, "guid": str(n)} for n, row in enumerate(rows)],
        )
    )
    if compacted:
        repository.compact()

    backfill(ParquetLogs(spark, empty_dir), repository, DEFAULT_TICK, DEFAULT_TICK)

    assert sorted(values(repository.read().filter("id < 5").select("id"))) == [
        (0,),
        (3,),
        (4,),
    ]
    hour_df = repository.result_sets(DEFAULT_TICK, DEFAULT_TICK + HOUR)
    assert {count for _, count in values(hour_df.groupBy("metric").count())} == {1}


def test_backfilled_running_totals_match_collector_output(spark, awkward_dir, tmp_path):
    repository = MetricRepository.create(spark, str(tmp_path))
    backfill(
        ParquetLogs(spark, awkward_dir),
        repository,
        DEFAULT_TICK,
        DEFAULT_TICK,
        running_totals=True,
    )
    queue_waits_df = repository.read().filter("metric LIKE 'queue_wait_by_queue%'")
    assert_repository_rows(
        queue_waits_df, snapshot_rows(["queue_wait_by_queue"], awkward_dir)
    )


@pytest.mark.parametrize(
    "first, last", [("2024-01-02", "2024-01-01"), ("2024-01-01 00:30", "2024-01-02")]
)
def test_backfill_requires_ordered_hour_aligned_range(
    spark, empty_dir, tmp_path, first, last
):
    with pytest.raises(ValueError):
        backfill(
            ParquetLogs(spark, empty_dir),
            MetricRepository.create(spark, str(tmp_path)),
            at(first),
            at(last),
        )


def test_repair_is_idempotent_and_writes_only_affected_ticks(spark, tmp_path):
    def make_query_log(*intervals):
        rows = [
            {
                "userid": 2,
                "starttime": at(f"2024-01-01 {start}"),
                "endtime": at(f"2024-01-01 {end}"),
            }
            for start, end in intervals
        ]
        return make_df(spark, "query_log", rows)

    runtimes = HourlyRuntimes(spark, str(tmp_path))
    runtimes.add(
        make_query_log(("00:10", "00:11"), ("01:10", "01:11"), ("01:20", "01:21")),
        "first",
    )
    for _ in range(2):
        runtimes.repair(
            make_query_log(("01:58", "02:02"), ("02:59", "03:01")), "second"
        )

    _, repair_batch = runtimes.table.versions.batches()
    assert runtimes.table.versions.scan([repair_batch]).count() == 2
    hourly_rows = collect_records(runtimes.read())
    metrics = {
        row["tick"].hour: (row["lasthour_avgqueryexecutiontime_sec"], row["outcome"])
        for row in hourly_rows
    }
    assert metrics == {1: (60, "kept"), 2: (120, "updated"), 3: (120, "inserted")}
