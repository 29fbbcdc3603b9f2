"""Expected repository rows, computed in plain Python from the metrics' SQL."""

import uuid
from collections import defaultdict
from datetime import datetime

from loadledger import plain_sql
from loadledger.functions.clock import HOUR
from loadledger.metrics import catalog
from loadledger.repository.schema import METRIC_COLUMNS, REPOSITORY_COLUMNS
from loadledger.settings import DEFAULT_TICK
from tests.support import assert_same_rows, collect_records, run_sql

SQL = plain_sql.statements()


def to_repository_row(metric: str, ts: datetime, result_row: dict) -> dict:
    row = dict.fromkeys(REPOSITORY_COLUMNS) | {
        "metric": metric,
        "ts": ts,
        "lasthour_wlm_total_queuetime_by_queue": 0.0,
        "lashour_wlm_queries_spilled_to_disk_count": 0,
    }
    for name, value in result_row.items():
        dtype = REPOSITORY_COLUMNS.get(name)
        if dtype == "timestamp_ntz":
            row[name] = value and value.replace(microsecond=0)
        elif dtype == "string":
            row[name] = "0" if value is None else str(value).replace("'", '"')
        elif dtype:
            row[name] = (float if dtype == "double" else int)(value or 0)
    return row


def fits(row: dict) -> bool:
    return all(len(value) <= 100 for value in row.values() if isinstance(value, str))


def snapshot_rows(metrics, data_dir: str) -> list[dict]:
    """Return the named metrics' rows at the default tick, including rows that exceed the string length limit."""
    return [
        to_repository_row(name, DEFAULT_TICK, row)
        for name in metrics
        for row in collect_records(run_sql(SQL[name], data_dir))
    ]


def history_rows(metric: str, data_dir: str) -> list[dict]:
    """Return a metric's rows for every tick that has data."""
    sql = SQL["history_" + metric.removesuffix("_intended")]
    return [
        to_repository_row(metric, row["tick"], row)
        for row in collect_records(run_sql(sql, data_dir))
    ]


def backfilled_rows(
    data_dir,
    first_tick,
    last_tick,
    metrics=(*catalog.CLUSTER_WIDE_METRICS, *catalog.PER_QUEUE_METRICS),
) -> list[dict]:
    """Return the rows for an inclusive tick range, zero-filling cluster-wide metrics for idle hours."""
    ticks = {
        first_tick + HOUR * offset
        for offset in range((last_tick - first_tick) // HOUR + 1)
    }
    rows = []
    for metric in metrics:
        active_rows = [
            row for row in history_rows(metric.name, data_dir) if row["ts"] in ticks
        ]
        idle_ticks = (
            ticks - {row["ts"] for row in active_rows}
            if metric in catalog.CLUSTER_WIDE_METRICS
            else ()
        )
        rows += active_rows + [
            to_repository_row(
                metric.name, tick, dict.fromkeys(METRIC_COLUMNS[metric.name])
            )
            for tick in idle_ticks
        ]
    return rows


def assert_repository_rows(actual, expected: list[dict]) -> None:
    """Assert that rows match on the columns in `actual`, ids are unique and each (metric, ts) has its own GUID."""
    actual = collect_records(actual)
    assert len({row["id"] for row in actual} - {None}) == len(actual)
    guids = defaultdict(set)
    for row in actual:
        assert str(uuid.UUID(row["guid"])) == row["guid"]
        guids[row["metric"], row["ts"]].add(row["guid"])
    assert all(len(result_set_guids) == 1 for result_set_guids in guids.values())
    assert len({row["guid"] for row in actual}) == len(guids)

    columns = [
        name
        for name in (actual[0] if actual else ["metric"])
        if name not in ("id", "guid")
    ]
    assert_same_rows(
        *(
            [{name: row[name] for name in columns} for row in rows]
            for rows in (actual, expected)
        )
    )
