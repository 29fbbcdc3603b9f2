"""Compare streaming jobs with batch and brute-force results under out-of-order input, restarts and batch replays."""

import os
import time
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadledger.cli import menu
from loadledger.functions.clock import HOUR
from loadledger.metrics import history, snapshots
from loadledger.repository.store import MetricRepository
from loadledger.sources.logs import StreamingLogs
from loadledger.sources.schemas import LOG_COLUMNS
from loadledger.sources.sightings import DeduplicationStore
from loadledger.streaming import hourly
from loadledger.streaming.congestion import QueueCongestion
from loadledger.streaming.cutoff import HourlyPublisher
from loadledger.streaming.notes import MissingStatistics
from loadledger.streaming.repository_feed import RepositoryFeed
from loadledger.streaming.spills import DiskSpillByQueue
from loadledger.streaming.statements import StatementTotals
from tests.awkward import generate_edge_case_tables
from tests.expected_rows import assert_repository_rows, history_rows
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    physical_plan,
    collect_records,
    settings,
)

TABLES = generate_edge_case_tables(seed=1)


class Inbox:
    """Streaming source directories, one per log, that tests write input files to."""

    def __init__(self, spark, base_dir: Path, static_dir: str):
        self.folder = base_dir
        self.job_path = str(base_dir / "job")
        self.deliveries = 0
        for name in LOG_COLUMNS:
            (base_dir / name).mkdir()
        self.logs = StreamingLogs(
            spark, static_dir, {name: str(base_dir / name) for name in LOG_COLUMNS}
        )

    def deliver(self, **rows_by_log: list[dict]) -> None:
        """Write one file per log, backdating the mtime by 30 more days per call to simulate late-arriving exports."""
        self.deliveries += 1
        mtime = time.time() - self.deliveries * timedelta(days=30).total_seconds()
        for name, rows in rows_by_log.items():
            path = self.folder / name / f"{self.deliveries}.parquet"
            pq.write_table(arrow_table(LOG_COLUMNS[name], rows), path)
            os.utime(path, (mtime, mtime))

    def feed_everything(self, job_factory):
        """Process all test data in three runs. The second fails after storing its batch, so the third replays it."""
        for chunk in range(3):
            self.deliver(**{name: TABLES[name][chunk::3] for name in LOG_COLUMNS})
            job = job_factory()
            if chunk == 1:
                self._crash_after_storing(job)
            else:
                job.catch_up(self.logs)
        return job

    def _crash_after_storing(self, job) -> None:
        original_store = job.store

        def store_then_fail(batch_df, label):
            original_store(batch_df, label)
            raise OSError("died before the batch was acknowledged")

        job.store = store_then_fail
        with pytest.raises(StreamingQueryException, match="died before"):
            job.catch_up(self.logs)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    """Limit state partitions: each writes files for every micro-batch, which dominates runtime on small inputs."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def inbox(spark, tmp_path, awkward_dir) -> Inbox:
    return Inbox(spark, tmp_path, awkward_dir)


def tick_for(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0) + HOUR


def distinct(rows: list[dict]) -> list[dict]:
    return list({tuple(row.values()): row for row in rows}.values())


def query(query_id: int, start: str, duration_sec: int = 1) -> dict:
    end = at(start) + timedelta(seconds=duration_sec)
    return {"query_id": query_id, "userid": 2, "starttime": at(start), "endtime": end}


def stay(query_id: int, start: str) -> dict:
    one_second_wait = {"userid": 2, "service_class": 5, "total_queue_time": 10**6}
    return one_second_wait | {"query_id": query_id, "queue_start_time": at(start)}


BATCH_FORMS = {
    hourly.QueryRuntime: history.query_runtime,
    hourly.QueueWaitByQueue: history.queue_wait_by_queue,
    hourly.HeavyDistribution: history.heavy_distribution,
    hourly.AlertsAndSpills: lambda *args: (
        history.alerted_queries(*args)
        .join(history.disk_spill(*args), "tick", "full")
        .fillna(0)
    ),
    hourly.QueueLoad: lambda *args: (
        history.queries_by_queue(*args)
        .fillna(-1, "wlm_queue_id")
        .join(
            history.runtime_by_queue(*args).fillna(-1, "wlm_queue_id"),
            ["tick", "wlm_queue_id"],
        )
        .replace(-1, None, "wlm_queue_id")
    ),
}


@pytest.mark.parametrize("job_class", BATCH_FORMS)
def test_hourly_stream_matches_batch_history(spark, inbox, awkward_dir, job_class):
    job = inbox.feed_everything(lambda: job_class(spark, inbox.job_path))
    assert_same_rows(job.read(), BATCH_FORMS[job_class](spark, awkward_dir))


def test_missing_statistics_stream_matches_batch_snapshot(spark, inbox, awkward_dir):
    job = inbox.feed_everything(lambda: MissingStatistics(spark, inbox.job_path))
    assert_same_rows(job.read(), snapshots.missing_statistics(spark, awkward_dir))


@pytest.mark.parametrize(
    "job_class, log, column",
    [
        (hourly.QueueWaitByQueue, "queue_log", "total_queue_time"),
        (hourly.QueryRuntime, "query_log", "endtime"),
        (hourly.AlertsAndSpills, "step_log", "is_diskbased"),
    ],
)
def test_stream_fails_on_missing_required_column_until_file_is_replaced(
    spark, inbox, awkward_dir, job_class, log, column
):
    job = job_class(spark, inbox.job_path)
    for chunk in range(2):
        inbox.deliver(**{name: TABLES[name][chunk::2] for name in LOG_COLUMNS})
    # Simulate an export that is missing a required column.
    path = inbox.folder / log / "2.parquet"
    export = pq.read_table(path)
    pq.write_table(export.drop_columns(column), path)
    with pytest.raises(
        StreamingQueryException, match=f"{column} is missing in .*{log}/2.parquet"
    ):
        job.catch_up(inbox.logs)
    assert job.read().isEmpty()

    pq.write_table(export, path)
    job.catch_up(inbox.logs)
    assert_same_rows(job.read(), BATCH_FORMS[job_class](spark, awkward_dir))


def test_stream_tolerates_missing_unused_column(spark, inbox):
    export = arrow_table(LOG_COLUMNS["query_log"], [query(1, "2024-01-01 00:10", 5)])
    pq.write_table(
        export.drop_columns("querytxt"), inbox.folder / "query_log" / "1.parquet"
    )
    job = hourly.QueryRuntime(spark, inbox.job_path)
    job.catch_up(inbox.logs)
    assert [
        row["lasthour_maxqueryexecutiontime_sec"] for row in collect_records(job.read())
    ] == [5]


def test_state_store_uses_rocksdb_and_default_parallelism_without_leaking_session_config(
    spark, inbox
):
    spark.conf.unset("spark.sql.shuffle.partitions")
    inbox.deliver(query_log=[query(1, "2024-01-01 00:10")])
    stream = hourly.QueryRuntime(spark, inbox.job_path).start(
        inbox.logs, availableNow=True
    )
    stream.awaitTermination()
    assert (
        stream.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert any(
        name.startswith("rocksdb")
        for name in stream.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("job_class", menu.STREAMS.values())
def test_stream_plan_has_no_python_udfs_or_watermarks(spark, inbox, job_class):
    plan = (
        job_class(spark, inbox.job_path)
        .changes(inbox.logs)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert not any(node in plan for node in ("Arrow", "Pandas", "Python", "Watermark"))


def test_hot_keys_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    dedup_store = DeduplicationStore(spark, str(tmp_path), {"query_id": "bigint"})
    duplicates_df = spark.range(100_000, numPartitions=4).selectExpr(
        "id % 2 AS query_id"
    )
    assert (
        "partial_"
        in physical_plan(dedup_store.unseen(duplicates_df)).partition("Exchange")[2]
    )
    assert [
        dedup_store.add(duplicates_df, label).count()
        for label in ("first", "first", "second")
    ] == [2, 2, 0]


def test_hour_is_deleted_when_its_only_heavy_query_falls_below_threshold(spark, inbox):
    job = hourly.HeavyDistribution(spark, inbox.job_path)
    batch_results = []
    for packets in (1_000_000, 1, -1):
        inbox.deliver(
            step_log=[
                {
                    "query_id": 1,
                    "kind": "dist",
                    "starttime": at("2024-01-01"),
                    "packets": packets,
                }
            ]
        )
        job.catch_up(inbox.logs)
        batch_results.append(
            [
                row["lasthour_internal_broadcasting"]
                for row in collect_records(job.read())
            ]
        )
    assert batch_results == [[], [2], []]


def test_spills_join_queue_entries_within_two_days(spark, inbox):
    matches = {
        (tick_for(step["starttime"]), entry["service_class"], step["query_id"])
        for step in TABLES["step_log"]
        if (step["userid"] or 0) > 1
        and step["starttime"]
        and step["is_diskbased"] == "t"
        if (step["step_label"] or "").startswith(("hash", "sort", "aggr"))
        for entry in TABLES["queue_log"]
        if entry["query_id"] == step["query_id"]
        and abs(entry["queue_start_time"] - step["starttime"]) <= 48 * HOUR
    }
    expected = [
        {
            "tick": tick,
            "wlm_queue_id": queue,
            "lashour_wlm_queries_spilled_to_disk_count": count,
        }
        for (tick, queue), count in Counter(match[:2] for match in matches).items()
    ]
    assert_same_rows(
        inbox.feed_everything(lambda: DiskSpillByQueue(spark, inbox.job_path)).read(),
        expected,
    )


def test_spill_matching_both_join_window_boundaries_counts_once(spark, inbox):
    spill = {
        "userid": 2,
        "is_diskbased": "t",
        "step_label": "sort",
        "starttime": at("2024-01-05 12:00"),
    }
    job = DiskSpillByQueue(spark, inbox.job_path)
    inbox.deliver(
        step_log=[spill | {"query_id": 1}, spill | {"query_id": 2}],
        queue_log=[stay(1, "2024-01-03 12:00")],
    )
    job.catch_up(inbox.logs)
    inbox.deliver(
        queue_log=[stay(1, "2024-01-07 12:00"), stay(2, "2024-01-07 12:00:00.000001")]
    )
    job.catch_up(inbox.logs)
    assert [
        row["lashour_wlm_queries_spilled_to_disk_count"]
        for row in collect_records(job.read())
    ] == [1]


def test_congestion_episodes_match_sessionized_queue_log(spark, inbox):
    waits = sorted(
        (row["service_class"], row["queue_start_time"], row["total_queue_time"])
        for row in distinct(TABLES["queue_log"])
        if row["service_class"] and (row["total_queue_time"] or 0) >= 10**6
    )
    episodes = []
    for queue, start, wait_micros in waits:
        episode = episodes[-1] if episodes else {}
        if episode.get("service_class") != queue or start - episode[
            "last_start"
        ] > timedelta(minutes=10):
            episode = {
                "service_class": queue,
                "first_start": start,
                "waits": 0,
                "total_wait_sec": 0,
                "max_wait_sec": 0,
            }
            episodes.append(episode)
        episode["last_start"] = start
        episode["waits"] += 1
        episode["total_wait_sec"] += wait_micros / 1e6
        episode["max_wait_sec"] = max(episode["max_wait_sec"], wait_micros / 1e6)
    assert_same_rows(
        inbox.feed_everything(lambda: QueueCongestion(spark, inbox.job_path)).read(),
        episodes,
    )


def test_late_arriving_wait_merges_two_episodes(spark, inbox):
    job = QueueCongestion(spark, inbox.job_path)
    inbox.deliver(queue_log=[stay(1, "2024-01-01 23:50"), stay(2, "2024-01-02 00:10")])
    job.catch_up(inbox.logs)
    assert job.read().count() == 2
    inbox.deliver(queue_log=[stay(3, "2024-01-02 00:00"), stay(1, "2024-01-01 23:50")])
    job.catch_up(inbox.logs)
    assert [
        (row["first_start"], row["waits"]) for row in collect_records(job.read())
    ] == [(at("2024-01-01 23:50"), 3)]


def test_statement_totals_count_each_query_once(spark, inbox):
    runs = defaultdict(list)
    for row in distinct(TABLES["query_log"]):
        if row["userid"] not in (None, 1):
            runs[
                tuple(
                    text and text.strip(" ")
                    for text in (row["db_name"], row["querytxt"])
                )
            ].append(row)
    expected = []
    for (db_name, text), rows in runs.items():
        ended = [row for row in rows if row["endtime"]]
        durations = [
            row["endtime"].replace(microsecond=0)
            - row["starttime"].replace(microsecond=0)
            for row in ended
        ]
        durations_sec = [int(duration.total_seconds()) for duration in durations]
        expected.append(
            {
                "db_name": db_name,
                "statement_text": text,
                "runs": len(rows),
                "total_sec": sum(durations_sec) if durations_sec else None,
                "max_sec": max(durations_sec, default=None),
                "last_run": max(row["starttime"] for row in rows),
                "max_query_id": max(row["query_id"] for row in rows),
            }
        )
    job = inbox.feed_everything(lambda: StatementTotals(spark, inbox.job_path))
    assert_same_rows(job.read(), expected)
    assert job.longest_running(1).first().total_sec == max(
        row["total_sec"] or 0 for row in expected
    )


def test_repository_feed_stores_each_hourly_result_exactly_once(
    spark, inbox, awkward_dir, tmp_path
):
    repository = MetricRepository.create(spark, str(tmp_path / "repository"))
    inbox.feed_everything(lambda: RepositoryFeed(spark, inbox.job_path, repository))
    expected = history_rows("queue_wait", awkward_dir) + history_rows(
        "runtime_by_queue", awkward_dir
    )
    assert_repository_rows(repository.read(), expected)
    assert len(list(tmp_path.glob("repository/rows/batch=*"))) == 3


def test_hour_is_published_after_both_logs_pass_allowed_lateness(spark, inbox):
    job = HourlyPublisher(spark, inbox.job_path)

    def ingest_and_read(**rows_by_log) -> dict:
        inbox.deliver(**rows_by_log)
        job.catch_up(inbox.logs)
        return {
            row["tick"].hour: row["lasthour_maxqueryexecutiontime_sec"]
            for row in collect_records(job.read())
        }

    initial_queries = [query(1, "2024-01-01 00:10", 5), query(2, "2024-01-01 09:00")]
    assert (
        ingest_and_read(
            query_log=initial_queries, queue_log=[stay(1, "2024-01-01 01:59:59")]
        )
        == {}
    )
    on_time_queries = [query(3, "2024-01-01 00:20", 7)]
    assert ingest_and_read(
        query_log=on_time_queries, queue_log=[stay(3, "2024-01-01 02:00")]
    ) == {1: 7}
    assert ingest_and_read(
        query_log=[query(4, "2024-01-01 00:30", 9), query(5, "2024-01-01 01:00")]
    ) == {1: 7}

    assert [row["query_id"] for row in collect_records(job.late_rows("query_log"))] == [
        4
    ]
    assert [
        row["lasthour_maxqueryexecutiontime_sec"]
        for row in collect_records(job.repaired())
    ] == [9]
    assert sorted(row["tick"].hour for row in collect_records(job.open_hours())) == [
        2,
        3,
        10,
    ]


def test_published_late_and_open_rows_reconcile_with_batch_history(
    spark, inbox, awkward_dir
):
    job = inbox.feed_everything(lambda: HourlyPublisher(spark, inbox.job_path))
    status = collect_records(job.status())
    assert len({row["tick"] for row in status}) == len(status)
    assert sum(row["log_rows"] + row["late_rows"] for row in status) == len(
        TABLES["query_log"] + TABLES["queue_log"]
    )

    all_hours_df = job.repaired().union(job.open_hours()).drop("log_rows")
    expected_df = history.query_runtime(spark, awkward_dir).join(
        history.queue_wait(spark, awkward_dir), "tick", "full"
    )
    assert_same_rows(all_hours_df.dropna(thresh=2), expected_df.dropna(thresh=2))


def test_published_queue_metrics_match_batch_history_without_late_rows(
    spark, inbox, awkward_dir
):
    job = HourlyPublisher(spark, inbox.job_path)
    inbox.deliver(query_log=TABLES["query_log"], queue_log=TABLES["queue_log"])
    job.catch_up(inbox.logs)

    expected = collect_records(
        history.runtime_by_queue(spark, awkward_dir)
        .join(job.read(), "tick", "semi")
        .dropna(thresh=3)
    )
    assert expected
    assert_same_rows(job.read_by_queue().drop("wait_sec").dropna(thresh=3), expected)
