import shutil

import pytest

from loadledger.repository import archive, dashboards
from loadledger.repository.schema import (
    METRIC_COLUMNS,
    PER_QUEUE_COLUMNS,
    REPOSITORY_COLUMNS,
    RUN_LOG_COLUMNS,
)
from loadledger.repository.store import MetricRepository
from loadledger.sources import tables
from loadledger.sources.delimited import write_delimited
from loadledger.sources.tables import BatchTable
from tests.expected_rows import fits
from tests.support import assert_same_rows, at, make_df, collect_records, values

NOON = at("2024-01-05 12:00")


def make_repository_row(row_id, **overrides) -> dict:
    return {"id": row_id, "guid": "g", "ts": NOON, **overrides}


def vacuums_at_noon(spark, *table_names: str) -> tuple:
    """Build the `append` or `replace` arguments for one vacuum_events result set at noon."""
    rows = [{"tick": NOON, "vacuum_table": table_name} for table_name in table_names]
    result_df = make_df(
        spark, {"tick": "timestamp_ntz", "vacuum_table": "string"}, rows
    )
    return {"vacuum_events": result_df}, make_df(
        spark, {"tick": "timestamp_ntz"}, [{"tick": NOON}]
    )


def test_new_repository_is_empty_and_missing_repository_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        MetricRepository(spark, str(tmp_path))
    df = MetricRepository.create(spark, str(tmp_path)).read().drop("metric")
    assert df.dtypes == list(REPOSITORY_COLUMNS.items()) and len(df.columns) == 56
    assert df.isEmpty()


def test_load_dump_preserves_valid_rows_and_rejects_oversized_text(
    spark, awkward_dir, tmp_path
):
    archive_df = archive.read_archive(spark, awkward_dir)
    write_delimited(archive_df, str(tmp_path / "dump"))
    repository = MetricRepository.create(spark, str(tmp_path / "repository"))
    repository.load_dump(str(tmp_path / "dump"))

    assert_same_rows(
        repository.read().drop("metric"),
        [row for row in collect_records(archive_df) if fits(row)],
    )
    too_long_df = (
        repository.rejects().filter("reason = 'too_long'").select(*REPOSITORY_COLUMNS)
    )
    assert_same_rows(
        too_long_df, [row for row in collect_records(archive_df) if not fits(row)]
    )


def test_invalid_rows_are_rejected_with_reason(spark, tmp_path):
    repository = MetricRepository.create(spark, str(tmp_path / "repository"))
    repository.load(make_df(spark, "metric_archive", [make_repository_row(1)]))
    rows = [
        make_repository_row(1),
        make_repository_row(2),
        make_repository_row(3),
        make_repository_row(3),
        make_repository_row(None),
        make_repository_row(4, guid=None),
        make_repository_row(5, ts=None),
    ]
    repository.load(make_df(spark, "metric_archive", rows))
    # Simulate a truncated dump line.
    (tmp_path / "dump").write_text("6\tg\t2024-01-05 12:00:00\n")
    repository.load_dump(str(tmp_path / "dump"))

    assert sorted(row["id"] for row in collect_records(repository.read())) == [1, 2]
    reasons = [
        (1, "duplicate_id"),
        (3, "duplicate_id"),
        (3, "duplicate_id"),
        (6, "malformed"),
    ]
    reasons += [(row_id, "no_stamp") for row_id in (None, 4, 5)]
    assert_same_rows(
        repository.rejects().select("id", "reason"),
        [{"id": i, "reason": code} for i, code in reasons],
    )


def test_schema_upgrade_applies_defaults_to_old_rows_only_without_rewriting_files(
    spark, tmp_path
):
    old_columns = {
        name: dtype
        for name, dtype in REPOSITORY_COLUMNS.items()
        if name not in PER_QUEUE_COLUMNS
    }
    repository = MetricRepository.create(spark, str(tmp_path), old_columns)
    repository.load(
        make_df(
            spark, old_columns, [make_repository_row(1, lasthour_wlm_queuetime=2.5)]
        )
    )
    data_files = sorted(tmp_path.rglob("*.parquet"))

    assert set(repository.upgrade()) == set(PER_QUEUE_COLUMNS)
    assert repository.upgrade() == []
    assert sorted(tmp_path.rglob("*.parquet")) == data_files

    repository.load(
        make_df(spark, "metric_archive", [make_repository_row(2, wlm_queue_id=7)])
    )
    nulls = dict.fromkeys(REPOSITORY_COLUMNS)
    defaults = {
        "lasthour_wlm_total_queuetime_by_queue": 0.0,
        "lashour_wlm_queries_spilled_to_disk_count": 0,
    }
    expected = [
        nulls | make_repository_row(1, lasthour_wlm_queuetime=2.5, **defaults),
        nulls | make_repository_row(2, wlm_queue_id=7),
    ]
    assert_same_rows(
        MetricRepository(spark, str(tmp_path)).read().drop("metric"), expected
    )


def test_reads_by_time_and_guid_prune_date_partitions(spark, tmp_path):
    repository = MetricRepository.create(spark, str(tmp_path))
    rows = [
        make_repository_row(1),
        make_repository_row(2, guid="h"),
        make_repository_row(3, guid="i", ts=at("2024-01-06")),
    ]
    repository.load(make_df(spark, "metric_archive", rows))
    (other_partition_file,) = tmp_path.glob("rows/*/*/run_date=2024-01-06/*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    other_partition_file.write_bytes(b"unreadable")

    assert sorted(
        row["id"]
        for row in collect_records(repository.read(at("2024-01-05"), at("2024-01-06")))
    ) == [1, 2]
    assert [row["id"] for row in collect_records(repository.result_set("h"))] == [2]
    assert repository.result_set("unknown").isEmpty()


def test_time_range_is_half_open_and_preserves_oversized_text(spark, awkward_dir):
    start = at("2024-01-23")
    end = at("2024-03-10 02:30")
    expected = [
        row
        for row in collect_records(archive.read_archive(spark, awkward_dir))
        if start <= row["ts"] < end
    ]
    assert not all(map(fits, expected))
    assert_same_rows(archive.time_range(spark, awkward_dir, start, end), expected)


def test_metric_view_row_counts_sum_to_archive_row_count(spark, sample_dir):
    df = archive.read_archive(spark, sample_dir)
    assert (
        sum(dashboards.metric_view(df, metric).count() for metric in METRIC_COLUMNS)
        == df.count()
    )


def test_compaction_preserves_read_results(spark, tmp_path):
    old_columns = {
        name: dtype
        for name, dtype in REPOSITORY_COLUMNS.items()
        if name not in PER_QUEUE_COLUMNS
    }
    stale_handle = MetricRepository.create(spark, str(tmp_path), old_columns)
    stale_handle.load(
        make_df(
            spark,
            old_columns,
            [
                make_repository_row(1, lasthour_wlm_queuetime=2.5),
                make_repository_row(None),
            ],
        )
    )
    repository = MetricRepository(spark, str(tmp_path))
    repository.upgrade()
    repository.load(
        make_df(spark, "metric_archive", [make_repository_row(2, wlm_queue_id=7)])
    )
    repository.append(*vacuums_at_noon(spark, "a", "b"))
    max_id = max(row["id"] for row in collect_records(repository.read()))
    repository.replace(*vacuums_at_noon(spark, "x" * 101))
    for run_id in ("first", "second"):
        repository.log_run(make_df(spark, RUN_LOG_COLUMNS, [{"run_id": run_id}]))
    readers = (
        repository.read,
        repository.rejects,
        repository.result_sets,
        repository.run_log,
    )
    results_before = [collect_records(read()) for read in readers]

    stale_handle.compact()
    for unreferenced_dir in stale_handle.unread_folders():
        shutil.rmtree(unreferenced_dir)

    for read, rows in zip(readers, results_before):
        assert_same_rows(read(), rows)
    assert repository.stored_metrics(NOON) == {"vacuum_events"}
    assert repository.compact() == (1, 1, 2, 2) and repository.unread_folders() == []
    repository.replace(*vacuums_at_noon(spark, "c"))
    assert values(
        repository.read().filter(f"id > {max_id}").select("vacuum_table")
    ) == [("c",)]
    assert values(repository.rejects().select("reason")) == [("no_stamp",)]


def test_compaction_atomically_rewrites_only_fragmented_or_partly_deleted_partitions(
    spark, tmp_path, monkeypatch
):
    repository = MetricRepository.create(spark, str(tmp_path))
    ts_by_id = {
        1: "2024-01-01",
        2: "2024-01-02",
        3: "2024-01-03",
        99: "2024-01-03 12:00",
    }
    repository.load(
        make_df(
            spark,
            "metric_archive",
            [make_repository_row(row_id, ts=at(ts)) for row_id, ts in ts_by_id.items()],
        )
    )
    repository.load(
        make_df(spark, "metric_archive", [make_repository_row(4, ts=at("2024-01-02"))])
    )
    repository.withdraw(at("2024-01-03 12:00"))
    rows_before = collect_records(repository.read())
    assert sorted(row["id"] for row in rows_before) == [1, 2, 3, 4]

    def fail_commit(*_, **__):
        raise OSError("died before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTable, "commit", fail_commit)
        repository.compact()
    assert_same_rows(repository.read(), rows_before)

    assert repository.compact() == (4, 3, 4, 4)
    assert_same_rows(repository.read(), rows_before)
    assert [
        "label=loaded" in path for path in sorted(repository.read().inputFiles())
    ] == [True, False, False]
    files = sorted(tmp_path.rglob("*"))
    assert repository.compact() == (3, 3, 4, 4) and sorted(tmp_path.rglob("*")) == files

    repository.load_with_new_ids(
        make_df(spark, "metric_archive", [make_repository_row(99, ts=at(ts_by_id[99]))])
    )
    assert [
        row["id"] > 99 for row in collect_records(repository.read(at(ts_by_id[99])))
    ] == [True]


def test_writes_remain_idempotent_after_auto_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_AFTER", 2)
    repository = MetricRepository.create(spark, str(tmp_path))
    for idempotency_key in "abca":
        repository.replace(
            *vacuums_at_noon(spark, idempotency_key), once=idempotency_key
        )
    assert values(repository.read().select("vacuum_table")) == [("c",)]
    assert f"{tmp_path}/rows/batch=1" in repository.unread_folders()


def test_write_is_rejected_after_concurrent_commit(spark, tmp_path, monkeypatch):
    repository = MetricRepository.create(spark, str(tmp_path))
    original_write = BatchTable.write

    def write_with_concurrent_commit(table, df, batch):
        original_write(table, df, batch)
        if table.path.endswith("rows") and batch.number == 1:
            MetricRepository(spark, str(tmp_path)).append(
                *vacuums_at_noon(spark, "faster")
            )

    monkeypatch.setattr(BatchTable, "write", write_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        repository.append(*vacuums_at_noon(spark, "slower"))
    assert values(repository.read().select("vacuum_table")) == [("faster",)]
