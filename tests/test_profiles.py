"""Test query profiles built from overlapping, out-of-order and replayed batches."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from loadledger.functions import terms
from loadledger.plans.profiles import QueryProfiles
from loadledger.sources import sightings
from loadledger.sources.logs import ParquetLogs, OverlaySource
from loadledger.sources.schemas import LOG_COLUMNS
from loadledger.sources.sightings import DeduplicationStore
from loadledger.sources.tables import KeyedTable
from tests.support import at, make_df, values, write_tables

START = at("2024-01-05 12:00")
END = at("2024-01-05 12:01")
FAR_ID = 2**40

SCAN = {
    "query_id": 1,
    "segment": 0,
    "step": 0,
    "slice": 0,
    "kind": "scan",
    "tbl": 7,
    "row_count": 10,
}
DIST_STEP = SCAN | {
    "step": 1,
    "kind": "dist",
    "packets": 4,
    "is_diskbased": "t",
    "step_label": "hash",
}
QUEUE_ENTRY = {
    "query_id": 1,
    "service_class": 6,
    "queue_start_time": START,
    "total_queue_time": 2_000_000,
}
ALERT = {"query_id": FAR_ID, "event_time": START}

EARLY = {
    "step_log": [SCAN, SCAN],
    "queue_log": [QUEUE_ENTRY],
    "alert_log": [ALERT, ALERT, ALERT | {"solution": ""}],
}
LATE = {
    "query_log": [
        {
            "query_id": 1,
            "userid": 2,
            "querytxt": " select 1",
            "starttime": START,
            "endtime": END,
        }
    ],
    "step_log": [SCAN, SCAN | {"slice": 1}, DIST_STEP],
    "queue_log": [
        QUEUE_ENTRY,
        QUEUE_ENTRY
        | {"service_class": 5, "queue_start_time": END, "total_queue_time": -1},
    ],
}


@pytest.mark.parametrize(
    "deliveries, written", [([EARLY, LATE], [2, 1]), ([LATE, EARLY], [1, 1])]
)
def test_batches_accumulate_and_upsert_only_queries_with_new_rows(
    spark, tmp_path, deliveries, written
):
    store_dir = tmp_path / "profiles"
    sources = [
        ParquetLogs(spark, write_tables(tmp_path / str(n), tables))
        for n, tables in enumerate(deliveries)
    ]
    assert [
        QueryProfiles(spark, str(store_dir)).load(source) for source in sources
    ] == written

    profiles = QueryProfiles(spark, str(store_dir))
    files_before = sorted(store_dir.rglob("*"))
    assert (
        profiles.load(sources[0]) == 0 and sorted(store_dir.rglob("*")) == files_before
    )
    alerts_only_row = (FAR_ID, None, None, None, None, None, 0.0, 0, 0, 0, False, 2)
    assert sorted(values(profiles.read())) == [
        (1, 2, " select 1", START, END, 5, 2.0, 1, 20, 4, True, 0),
        alerts_only_row,
    ]
    assert values(
        profiles.of_queries(
            make_df(spark, {"query_id": "bigint"}, [{"query_id": FAR_ID}])
        )
    ) == [alerts_only_row]


def parquet_bytes(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_store_size_is_less_than_twice_log_size(spark, tmp_path):
    steps = [
        SCAN
        | {"query_id": n // 100, "step": n // 10 % 10, "slice": n % 10, "row_count": n}
        for n in range(20_000)
    ]
    logs = ParquetLogs(spark, write_tables(tmp_path / "logs", {"step_log": steps}))
    assert QueryProfiles(spark, str(tmp_path / "store")).load(logs) == 200
    assert parquet_bytes(tmp_path / "store") < 2 * parquet_bytes(tmp_path / "logs")


def test_late_rows_with_sparse_ids_do_not_shuffle_unrelated_rows(
    spark, tmp_path, capsys
):
    store = DeduplicationStore(spark, str(tmp_path), {"query_id": "bigint"})
    store.add(spark.range(5_000).toDF("query_id"), "first")
    new_df = store.unseen(spark.range(0, 5_001, 2_500).toDF("query_id"))
    assert values(new_df) == [(5_000,)]
    new_df.explain("formatted")
    assert (
        max(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
                ),
            )
        )
        < 10
    )


def test_skewed_queries_and_flag_collisions_do_not_affect_profiles(
    spark, tmp_path, monkeypatch
):
    for name, value in {
        "ROWS_PER_RANGE": 100,
        "CROWDED_ROWS": 3,
        "FLAG_WORDS": 1,
    }.items():
        monkeypatch.setattr(sightings, name, value)
    early = [SCAN | {"query_id": n} for n in range(300)] * 2
    late = [
        SCAN | {"query_id": n, "slice": slice_id}
        for n in range(0, 300, 10)
        for slice_id in range(2 + n % 3)
    ]
    profiles = QueryProfiles(spark, str(tmp_path / "store"))
    batch_dirs = [
        write_tables(tmp_path / str(n), {"step_log": steps})
        for n, steps in enumerate([early, late, late])
    ]
    assert [
        profiles.load(ParquetLogs(spark, batch_dir)) for batch_dir in batch_dirs
    ] == [300, 30, 0]
    scanned_rows = dict(values(profiles.read().select("query_id", "scanned_rows")))
    assert scanned_rows == {n: 10 if n % 10 else 10 * (2 + n % 3) for n in range(300)}


def test_rows_are_deduplicated_against_legacy_digest_store(spark, tmp_path):
    digest = terms.hash_texts(
        *(f"string({column})" for column in LOG_COLUMNS["alert_log"])
    ).alias("row_digest")
    facts_df = (
        make_df(spark, "alert_log", [ALERT])
        .select("query_id", digest)
        .selectExpr("*", "1L AS alerts")
    )
    DeduplicationStore(spark, f"{tmp_path}/store/facts", dict(facts_df.dtypes)).add(
        facts_df, "rows"
    )
    profiles = QueryProfiles(spark, f"{tmp_path}/store")
    batches = [[ALERT], EARLY["alert_log"]]
    batch_dirs = [
        write_tables(tmp_path / str(n), {"alert_log": alerts})
        for n, alerts in enumerate(batches)
    ]
    assert [
        profiles.load(ParquetLogs(spark, batch_dir)) for batch_dir in batch_dirs
    ] == [0, 1]
    assert values(profiles.read().select("query_id", "alerts")) == [(FAR_ID, 2)]


def test_log_rows_are_written_first_but_committed_only_after_profile_upsert(
    spark, tmp_path, monkeypatch
):
    def fail_upsert(*args):
        raise OSError("disk full")

    store_dir = tmp_path / "store"
    logs = ParquetLogs(spark, write_tables(tmp_path / "logs", EARLY))
    profiles = QueryProfiles(spark, str(store_dir))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        profiles.load(logs)
    assert parquet_bytes(store_dir / "seen") and profiles.read().isEmpty()
    assert profiles.load(logs) == 2
    assert sorted(
        values(profiles.read().select("query_id", "scanned_rows", "alerts"))
    ) == [(1, 10, 0), (FAR_ID, 0, 2)]


def test_batch_is_scanned_once_for_ids_and_once_for_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sightings, "ROWS_PER_RANGE", 50)
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(query_id):
        rows_read.add(1)
        return True

    profiles = QueryProfiles(spark, str(tmp_path / "store"))
    scan_counts = []
    for first_id, num_written in ((0, 100), (60, 60), (60, 0)):
        steps = [SCAN | {"query_id": n} for n in range(first_id, first_id + 100)]
        logs = ParquetLogs(
            spark, write_tables(tmp_path / str(num_written), {"step_log": steps})
        )
        rows_read.value = 0
        assert (
            profiles.load(
                OverlaySource(
                    logs, {"step_log": logs["step_log"].filter(count_row("query_id"))}
                )
            )
            == num_written
        )
        scan_counts.append(rows_read.value / len(steps))
    assert scan_counts == [2, 2, 2]


def test_stored_rows_are_sorted_by_query_id(spark, tmp_path):
    DeduplicationStore(spark, str(tmp_path), {"query_id": "bigint"}).add(
        spark.range(99, -1, -1).toDF("query_id"), "first"
    )
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.ParquetFile(file).read()["query_id"].to_pylist() == list(range(100))


def test_rows_with_null_id_or_null_values_get_a_profile(spark, tmp_path):
    id_only = {
        name: [{"query_id": n}] * 2
        for n, name in enumerate(["query_log", "queue_log", "step_log", "alert_log"])
    }
    null_id = {
        "step_log": [SCAN | {"query_id": None}] * 2,
        "queue_log": [QUEUE_ENTRY | {"query_id": None}],
    }
    batch_dirs = [
        write_tables(tmp_path / str(n), tables)
        for n, tables in enumerate([{}, id_only, null_id, {}])
    ]
    profiles = QueryProfiles(spark, str(tmp_path / "store"))
    assert [
        profiles.load(ParquetLogs(spark, batch_dir)) for batch_dir in batch_dirs
    ] == [0, 4, 1, 0]
    default_rows = [
        (n, None, None, None, None, None, 0.0, 0, 0, 0, False, alerts)
        for n, alerts in enumerate([0, 0, 0, 1])
    ]
    assert set(values(profiles.read())) == {
        *default_rows,
        (None, None, None, None, None, 6, 2.0, 1, 10, 0, False, 0),
    }
