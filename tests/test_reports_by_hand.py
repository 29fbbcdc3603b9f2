"""Tests for the tuning reports, using small inputs and hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from loadledger.analysis import quality, statements, tables, workload
from loadledger.metrics.concurrency import queue_depth_per_tick
from loadledger.operators import joins
from loadledger.repository import dashboards
from loadledger.sources.logs import ParquetLogs
from tests.support import at, make_df, values, write_tables

NOON = at("2024-01-05 12:00")
DAY = date(2024, 1, 5)
ORDERS = {
    "table_id": 1,
    "table_name": "orders",
    "sortkey1": "day",
    "diststyle": "EVEN",
    "size_mb": 9,
}


def after_noon(seconds: float):
    return NOON + timedelta(seconds=seconds)


def step(query_id: int, kind: str = "scan", seconds: int = 1, **overrides) -> dict:
    base_row = {
        "query_id": query_id,
        "segment": 0,
        "step": 0,
        "slice": 0,
        "kind": kind,
        "tbl": 1,
    }
    return base_row | {"starttime": NOON, "endtime": after_noon(seconds)} | overrides


def stay(
    query_id: int,
    userid: int | None,
    start_sec: int,
    wait_sec: int,
    end_sec: int | None,
) -> dict:
    times = {
        "queue_start_time": after_noon(start_sec),
        "exec_end_time": end_sec and after_noon(end_sec),
    }
    return {
        "query_id": query_id,
        "userid": userid,
        "service_class": 5,
        "total_queue_time": wait_sec * 10**6,
    } | times


def test_sort_key_candidate_is_column_with_most_scan_time(spark):
    filters = {
        1: "Filter: (day > 1)",
        2: "Filter: ((shop = 2))",
        3: "Filter: (shop < 9)",
    }
    nodes = [
        {"query_id": query_id, "nodeid": 1, "info": info}
        for query_id, info in filters.items()
    ]
    plan_steps = [
        {"query_id": query_id, "nodeid": 1, "segment": 0, "step": 0}
        for query_id in filters
    ]
    scans = [step(1, seconds=5)] * 2 + [
        step(2, seconds=2),
        step(2, seconds=1, slice=1),
        step(3, seconds=3),
    ]
    logs = {
        "explain_log": nodes * 2,
        "plan_step_log": plan_steps,
        "step_log": scans,
        "table_info": [ORDERS],
    }
    result = tables.sort_key_candidates(
        *(make_df(spark, name, rows) for name, rows in logs.items())
    )
    assert values(result) == [(1, "orders", "day", "shop", 6.0, 2, False)]


@pytest.mark.parametrize("crowded_above", [2, 100])
def test_sort_key_candidates_count_each_distinct_scan_once(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_KEY", crowded_above)
    node = {"info": "Filter: (day > 1)", "segment": 0, "step": 0}
    nodes = [
        node | {"query_id": query_id, "nodeid": n}
        for query_id, n in [(1, 1), (1, 2), (2, 1), (None, 1)]
    ] * 2
    valid = [
        step(1),
        step(1, slice=1),
        step(1, slice=None),
        step(1, seconds=4),
        step(2, endtime=None),
    ]
    invalid = [
        step(1, seconds=-8, slice=2),
        step(1, tbl=None),
        step(1, segment=None),
        step(None),
    ]
    logs = {
        "explain_log": nodes,
        "plan_step_log": nodes,
        "step_log": valid * 2 + invalid,
        "table_info": [ORDERS],
    }
    result = tables.sort_key_candidates(
        *(make_df(spark, name, rows) for name, rows in logs.items())
    )
    assert values(result) == [(1, "orders", "day", "day", 7.0, 2, True)]


def test_network_traffic_is_attributed_to_tables_scanned_in_same_segment(spark):
    sent = [step(1, "dist", step=1, row_count=100, packets=3)] * 2 + [
        step(2, "bcast", step=1, row_count=7, packets=1)
    ]
    excluded = [
        step(1, "dist", segment=1, row_count=999, packets=9),
        step(2, "dist", step=2, row_count=-5),
        step(3),
    ]
    steps_df = make_df(
        spark, "step_log", [step(1), step(1, slice=1), step(2), *sent, *excluded]
    )
    result = tables.network_traffic(steps_df, make_df(spark, "table_info", [ORDERS]))
    assert values(result) == [(1, "orders", "EVEN", 9, 2, 100, 7, 4)]


def test_planner_misestimates_compare_estimate_with_row_count_across_slices(spark):
    estimates = [
        {"query_id": n, "segment": 0, "step": 0, "est_rows": rows}
        for n, rows in enumerate([2, 80, 10, None])
    ]
    scans = [step(n, row_count=rows) for n, rows in enumerate([15, 0, 50, None])] + [
        step(0, row_count=25, slice=1)
    ]
    logs = {"plan_step_log": estimates, "step_log": scans * 2, "table_info": [ORDERS]}
    result = tables.planner_misestimates(
        *(make_df(spark, name, rows) for name, rows in logs.items())
    )
    # The estimates are off by factors of 20, 80 and 5.
    assert values(result) == [(1, "orders", 3, 1, 1, pytest.approx(20), 80.0)]


def test_maintenance_report_counts_past_week_queries_and_same_segment_alerts(spark):
    alert = {
        "segment": 0,
        "slice": 0,
        "event_text": " Scanned a large number of deleted rows: 9",
    }
    other_segment = {
        "query_id": 2,
        "segment": 1,
        "event_text": "Missing query planner statistics",
    }
    vacuums = [("Finished", -9), ("Failed", -5), ("Finished", 9)]
    logs = {
        "table_info": [ORDERS, {"table_id": 2, "table_name": "idle"}],
        "block_list": [{"tbl": 1}] * 3,
        "step_log": [
            step(1),
            step(1, slice=1),
            step(2),
            step(3, starttime=at("2023-12-01")),
        ],
        "alert_log": [alert | {"query_id": 1}] * 2
        + [alert | {"query_id": 3}, alert | other_segment],
        "vacuum_log": [
            {"table_id": 1, "status": status, "eventtime": after_noon(sec)}
            for status, sec in vacuums
        ],
    }
    result = tables.maintenance_report(
        *(make_df(spark, name, rows) for name, rows in logs.items()), after_noon(1)
    )
    assert sorted(values(result)) == [
        (1, "orders", 3, 2, 1, 0, after_noon(-9)),
        (2, "idle", 0, 0, 0, 0, None),
    ]


def test_user_workload_is_not_inflated_by_duplicates_or_join_fanout(spark):
    query = {"userid": 7, "starttime": NOON}
    spill = step(2, "other", is_diskbased="t", step_label="hash", row_count=999)
    logs = {
        "query_log": [
            query | {"query_id": 1, "endtime": after_noon(8)},
            query | {"query_id": 2, "endtime": after_noon(-3)},
        ],
        "queue_log": [stay(1, 7, 0, 2, 3), stay(1, 7, 3, 1, 8), stay(9, 7, 0, 50, 60)],
        "step_log": [step(1, row_count=10), step(1, row_count=20, slice=1), spill],
        "alert_log": [{"query_id": 1}],
    }
    result = workload.user_daily_workload(
        *(make_df(spark, name, rows * 2) for name, rows in logs.items())
    )
    assert values(result) == [(7, DAY, 2, 8.0, 3.0, 30, 1, 1)]


def test_slice_skew_reports_most_skewed_step_and_first_busiest_slice(spark):
    balanced = [step(1, row_count=50), step(1, row_count=60, slice=1)]
    skewed = [
        step(1, step=1, slice=n, row_count=rows)
        for n, rows in [(0, 10), (64, 40), (70, 40), (71, None)]
    ]
    result = workload.query_slice_skew(
        make_df(spark, "step_log", (balanced + skewed + [step(2, row_count=5)]) * 2)
    )
    assert values(result) == [(1, 0, 1, 3, 64, 40, 10, 3.0)]


def test_queue_wait_is_scored_against_same_hour_of_other_days(spark):
    queue_rows = [
        stay(day, 2, day * 86_400, wait_sec, None)
        for day, wait_sec in enumerate([10, 12, 40])
    ]
    queue_rows.append(stay(9, 2, 3_600, 5, None))
    result = workload.queue_wait_outliers(make_df(spark, "queue_log", queue_rows)).drop(
        "service_class", "tick"
    )
    assert sorted(values(result)) == [
        (5, 5, 0, None),
        (10, 12, 2, -1),
        (12, 12, 2, 0),
        (40, 12, 2, 14),
    ]


def test_log_quality_covers_all_seven_logs(spark, tmp_path):
    matched = {"query_id": 1, "userid": 2}
    orphan = {"query_id": 9}
    vacuums = [
        {"xid": 5, "status": "Finished"},
        {"xid": 6, "status": "Finished", "elapsed_time": -1},
    ]
    logs = {
        "query_log": [matched | {"xid": 5, "starttime": NOON}] * 2,
        "queue_log": [stay(1, 2, 0, 0, -1), stay(9, None, 0, 0, 1)],
        "step_log": [step(1, userid=2)] * 3,
        "alert_log": [orphan | {"event_time": after_noon(86_400)}],
        "explain_log": [matched, matched, orphan],
        "plan_step_log": [matched | {"nodeid": 1}, matched | {"nodeid": 2}],
        "vacuum_log": [row | {"eventtime": NOON} for row in [*vacuums, vacuums[0]]],
    }
    # Columns after log name and date: rows, duplicates, missing user, missing end, end before start, orphans.
    assert set(
        values(
            quality.daily_log_quality(ParquetLogs(spark, write_tables(tmp_path, logs)))
        )
    ) == {
        ("query_log", DAY, 2, 1, 0, 2, 0, 0),
        ("queue_log", DAY, 2, 0, 1, 0, 1, 1),
        ("step_log", DAY, 3, 2, 0, 0, 0, 0),
        ("alert_log", date(2024, 1, 6), 1, 0, 1, 0, 0, 1),
        ("explain_log", DAY, 2, 1, 0, 0, 0, 0),
        ("explain_log", None, 1, 0, 1, 0, 0, 1),
        ("plan_step_log", DAY, 2, 0, 0, 0, 0, 0),
        ("vacuum_log", DAY, 3, 1, 0, 2, 1, 1),
    }


def test_queue_depth_includes_system_and_null_users(spark):
    queue_df = make_df(
        spark,
        "queue_log",
        [stay(n, userid, 0, 900, 1_800) for n, userid in enumerate([1, None, 2])],
    )
    assert values(queue_depth_per_tick(queue_df)) == [
        (after_noon(3_600), 5, 3, 3, 0.75, 0.75)
    ]


def test_statements_are_aggregated_by_normalized_text(spark):
    texts = [
        "select a%2 from t where x = 5",
        "SELECT a % 3\nFROM t WHERE x=-.5;",
        "select b from t",
    ]
    query = {"userid": 2, "starttime": NOON}
    queries = [
        query | {"query_id": n, "querytxt": text, "endtime": after_noon(n + 1)}
        for n, text in enumerate(texts)
    ]
    assert sorted(
        values(
            statements.aggregate_by_normalized_statement(
                make_df(spark, "query_log", queries * 2)
            )
        )
    ) == [
        ("select a%? from t where x=?", 2, 2, 3.0, 2.0, 1),
        ("select b from t", 1, 1, 3.0, 3.0, 2),
    ]


def test_finding_clears_only_in_hour_when_same_metric_reports_without_it(spark):
    findings = [(0, "a"), (0.5, "a"), (3, "a"), (4, "b"), (5, "a"), (5, "b")]
    rows = [
        {"ts": after_noon(3_600 * hour), "missingstats_plan_node": plan_node}
        for hour, plan_node in findings
    ]
    rows.append({"ts": after_noon(3_600), "alerted_table": "a"})
    noon, one_pm, three_pm, four_pm, five_pm = (
        after_noon(3_600 * hour) for hour in (0, 1, 3, 4, 5)
    )
    assert set(
        values(dashboards.finding_episodes(make_df(spark, "metric_archive", rows)))
    ) == {
        ("missing_statistics", "a", None, 1, noon, three_pm, 2, four_pm),
        ("missing_statistics", "a", None, 2, five_pm, five_pm, 1, None),
        ("missing_statistics", "b", None, 1, four_pm, five_pm, 2, None),
        ("performance_alerts", "a", None, 1, one_pm, one_pm, 1, None),
    }
