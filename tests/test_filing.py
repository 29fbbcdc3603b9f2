import os
import shutil

import pyarrow.parquet as pq
import pytest

from loadledger.metrics import hourly
from loadledger.operators.ticks import EveryTick, OneTick
from loadledger.settings import DEFAULT_TICK
from loadledger.sources.logs import StreamingLogs, ParquetLogs, SourceError
from loadledger.sources.schemas import EVENT_TIMES, LOG_DATE
from loadledger.streaming.filing import partition_by_date, partitioned_locations
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def filed(spark, awkward_dir, tmp_path_factory) -> ParquetLogs:
    output_dir = str(tmp_path_factory.mktemp("filed"))
    partition_by_date(StreamingLogs(spark, awkward_dir), output_dir)
    return ParquetLogs(spark, awkward_dir, partitioned_locations(output_dir))


@pytest.mark.parametrize("name", EVENT_TIMES)
def test_partitioning_preserves_all_rows(spark, awkward_dir, filed, name):
    filed.check(name)
    assert_same_rows(filed[name].drop(LOG_DATE), ParquetLogs(spark, awkward_dir)[name])


def test_exports_are_ingested_once_and_reads_prune_date_partitions(
    spark, awkward_dir, empty_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "filed")
    input_dir.mkdir()
    for filename, mtime in (
        ("first", 1_700_000_000),
        ("dated_a_month_earlier", 1_697_400_000),
    ):
        shutil.copyfile(f"{awkward_dir}/queue_log.parquet", input_dir / filename)
        os.utime(input_dir / filename, (mtime, mtime))
        partition_by_date(
            StreamingLogs(spark, empty_dir, {"queue_log": str(input_dir)}), output_dir
        )
    source_df = spark.read.parquet(str(input_dir))
    partitioned_df = ParquetLogs(spark, output_dir)["queue_log"]
    assert partitioned_df.count() == source_df.count()

    # Deliberately corrupt another date's partition so that any read of it fails.
    for partition_file in tmp_path.glob(
        "filed/queue_log.parquet/log_date=2024-01-29/*.parquet"
    ):
        partition_file.write_bytes(b"unreadable")
    for ticks in (OneTick(DEFAULT_TICK), EveryTick(DEFAULT_TICK, DEFAULT_TICK)):
        assert_same_rows(
            hourly.queue_wait(partitioned_df, ticks),
            hourly.queue_wait(source_df, ticks),
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        hourly.queue_wait(partitioned_df, EveryTick()).count()


def test_export_with_missing_column_is_rejected(spark, awkward_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{awkward_dir}/queue_log.parquet").drop(["userid"]),
        tmp_path / "stays",
    )
    with pytest.raises(SourceError, match="userid"):
        partition_by_date(
            StreamingLogs(spark, awkward_dir, {"queue_log": str(tmp_path / "stays")}),
            str(tmp_path / "filed"),
        )
    assert not (tmp_path / "filed").exists()
