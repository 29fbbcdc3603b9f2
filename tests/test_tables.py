import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from loadledger.sources import files, tables
from loadledger.sources.commits import CommitLog
from loadledger.sources.scratch import ScratchFolder
from loadledger.sources.tables import Batch, BatchTable, KeyedTable
from tests.support import make_df, collect_records, values

COLUMNS = {"key": "bigint", "value": "string"}


def test_failed_write_is_not_visible_and_batch_number_is_not_reused(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COLUMNS)
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id = 7, raise_error('lost'), 'x') AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.append_once(failing_df, "once")
    assert table.read().isEmpty()

    for _ in range(2):
        batch = table.append_once(make_df(spark, COLUMNS, [{"key": 1}]), "once")
    assert batch.number == 2
    assert collect_records(table.read()) == [{"key": 1, "value": None}]


def test_batch_label_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError):
        BatchTable(spark, str(tmp_path), COLUMNS).next_batch("../elsewhere")


def test_upserts_and_deletions_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_AFTER", 2)
    table, expected = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"]), {}
    change_batches = (
        {1: "a", None: "b", 2: "c"},
        {1: None},
        {2: "gone"},
        {None: "d"},
        {2: "back", 1: "gone"},
    )
    for batch_index, changes in enumerate(change_batches):
        rows = [
            {"key": key, "value": value, "deleted": value == "gone"}
            for key, value in changes.items()
        ]
        table.upsert(
            make_df(spark, COLUMNS | {"deleted": "boolean"}, rows),
            f"change-{batch_index}",
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert {
            row["key"]: row["value"] for row in collect_records(table.read())
        } == expected
    assert all(
        "=merged/" in path or "=change-4/" in path for path in table.read().inputFiles()
    )
    assert table.has("change-0") and not table.has("change-5")


def test_merge_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COLUMNS, "key")
    for keys in ([1, 2, None], [2, None]):
        table.append(
            make_df(spark, COLUMNS, [{"key": key, "value": "x"} for key in keys])
        )
        table.merge()
    assert [(batch.number, len(batch.parts)) for batch in table.batches()] == [
        (2, 1),
        (4, 2),
    ]
    assert dict(values(table.read().groupBy("key").count())) == {1: 1, 2: 2, None: 2}


def test_commit_and_read_filesystem_cost_does_not_grow_with_commit_history(
    spark, tmp_path, monkeypatch
):
    def measure_fs_cost(num_compacted: int) -> tuple[int, int]:
        # Simulate the directories and commit records left behind by batches that have all been compacted.
        path = tmp_path / str(num_compacted)
        for batch_number in range(1, num_compacted + 1):
            commit_path = Path(CommitLog(spark, str(path)).location(batch_number))
            for directory in (
                commit_path.parent,
                path / Batch(batch_number, "rows").folder,
            ):
                directory.mkdir(parents=True, exist_ok=True)
            commit_path.write_text(
                json.dumps({"batches": [], "last_number": batch_number, "notes": {}})
            )
        calls = []
        listing_sizes = []
        resolve = files.resolve
        glob = files._glob
        with monkeypatch.context() as patch:
            patch.setattr(
                files, "resolve", lambda *args: calls.append(1) or resolve(*args)
            )
            patch.setattr(
                files,
                "_glob",
                lambda *args: listing_sizes.append(len(matches := glob(*args)))
                or matches,
            )
            batch = BatchTable(spark, str(path), COLUMNS).append_once(
                make_df(spark, COLUMNS, [{"key": 1}]), "new"
            )
            assert (
                batch.number == num_compacted + 1
                and BatchTable(spark, str(path), COLUMNS).read().count() == 1
            )
        return len(calls), max(listing_sizes)

    (short_history_calls, _), (long_history_calls, max_listing_size) = measure_fs_cost(
        10
    ), measure_fs_cost(10_000)
    assert short_history_calls == long_history_calls and max_listing_size <= 100


def test_commit_log_skips_empty_directory_left_by_failed_commit(spark, tmp_path):
    CommitLog(spark, str(tmp_path)).add(98, {"kept": True})
    Path(CommitLog(spark, str(tmp_path)).location(100)).parent.mkdir()
    assert CommitLog(spark, str(tmp_path)).newest() == (99, {"kept": True})


def test_legacy_table_without_commit_log_is_migrated(spark, tmp_path):
    for number, label in [(1, "rows"), (2, "whole-table"), (3, "rows")]:
        make_df(spark, COLUMNS, [{"key": number}]).write.parquet(
            str(tmp_path / Batch(number, label).folder)
        )
    BatchTable(spark, str(tmp_path), COLUMNS).append(
        make_df(spark, COLUMNS, [{"key": 4}])
    )
    assert sorted(
        values(BatchTable(spark, str(tmp_path), COLUMNS).read().select("key"))
    ) == [(2,), (3,), (4,)]


def test_scratch_folder_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "foreign").touch()
    with ScratchFolder(spark, "test") as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == checkpoint_dir
    assert not Path(scratch.path).exists() and (checkpoint_dir / "foreign").exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(mock_spark, "test")
