"""Test the narrow dashboard tables against a reference implementation that selects each hour's latest result set."""

from collections import defaultdict

import pytest

from loadledger.repository import archive
from loadledger.repository.publication import SET_ASIDE, Publication
from loadledger.repository.results import infer_metric
from loadledger.repository.schema import METRIC_COLUMNS
from loadledger.sources.commits import CommitLog
from tests.support import assert_same_rows, at, make_df, collect_records, values


def published_values(rows: list[dict]) -> list[dict]:
    """Unpivot the latest result set per metric and hour to long format. Each row must include `metric`."""
    groups, result = defaultdict(list), []
    for row in rows:
        groups[
            row["metric"], row["ts"].replace(minute=0, second=0, microsecond=0)
        ].append(row)
    for (metric, hour), group in groups.items():
        latest = max(group, key=lambda row: (row["ts"], row["id"]))
        for row in (
            row
            for row in group
            if (row["ts"], row["guid"]) == (latest["ts"], latest["guid"])
        ):
            for column in METRIC_COLUMNS.get(metric, ()):
                number = (
                    float(row[column]) if isinstance(row[column], int | float) else None
                )
                text, time = (
                    row[column] if isinstance(row[column], dtype) else None
                    for dtype in (str, type(hour))
                )
                cell = {
                    "column_name": column,
                    "number_value": number,
                    "text_value": text,
                    "time_value": time,
                }
                result.append(
                    {"metric": metric, "run_hour": hour, "id": row["id"]} | cell
                )
    return result


def make_waits_df(spark, *rows: tuple):
    columns = "id", "guid", "ts", "lasthour_wlm_queuetime"
    return make_df(
        spark,
        "metric_archive",
        [dict(zip(columns, (n, guid, at(ts), wait))) for n, guid, ts, wait in rows],
    )


def test_incremental_refreshes_match_full_recomputation(spark, awkward_dir, tmp_path):
    archive_df = archive.read_archive(spark, awkward_dir)
    publication = Publication(spark, str(tmp_path))
    assert publication.values().isEmpty()
    first_count = publication.refresh(archive_df.filter("id % 3 = 0"))
    assert (
        first_count + Publication(spark, str(tmp_path)).refresh(archive_df)
        == archive_df.count()
    )
    expected = published_values(
        collect_records(
            archive_df.withColumn("metric", infer_metric(archive_df.columns))
        )
    )
    assert_same_rows(publication.values(), expected)


def test_rerun_replaces_its_hour_atomically_without_rewriting_other_weeks(
    spark, tmp_path, monkeypatch
):
    publication = Publication(spark, str(tmp_path))
    publication.refresh(
        make_waits_df(
            spark, (1, "a", "2024-01-01", 1.0), (2, "b", "2024-01-09 05:00:07", 2.0)
        )
    )
    first_week_files = [
        path
        for path in publication.table("queue_wait").inputFiles()
        if "2024-01-01" in path
    ]
    rerun_df = make_waits_df(
        spark, (3, "c", "2024-01-09 05:30", 3.0), (4, "d", "2024-01-09 05:30", None)
    )

    def fail_commit(*_):
        raise OSError("died before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "add", fail_commit)
        publication.refresh(rerun_df)
    assert sorted(values(publication.table("queue_wait").select("id"))) == [(1,), (2,)]

    assert publication.refresh(rerun_df) == 2
    table_df = publication.table("queue_wait")
    files_before = sorted(tmp_path.rglob("*"))
    assert table_df.columns == [
        "id",
        "guid",
        "ts",
        "run_hour",
        "lasthour_wlm_queuetime",
        "run_week",
    ]
    assert sorted(values(table_df.select("id"))) == [(1,), (3,)] and set(
        first_week_files
    ) < set(table_df.inputFiles())
    assert sorted(values(publication.table(SET_ASIDE).select("id", "metric"))) == [
        (2, "queue_wait"),
        (4, "unknown"),
    ]
    assert (
        publication.refresh(rerun_df) == 0
        and sorted(tmp_path.rglob("*")) == files_before
    )
