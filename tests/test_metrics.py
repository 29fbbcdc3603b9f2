"""Test metric edge cases on small inputs with hand-computed expected values."""

import pytest

from loadledger.functions.clock import DAY, HOUR, MICROSECOND
from loadledger.metrics import catalog, daily, hourly, state
from loadledger.metrics.concurrency import concurrency_per_tick, queue_depth_per_tick
from loadledger.operators import joins
from loadledger.operators.ticks import EveryTick, OneTick
from loadledger.plans.relational_export import split_numeric_and_text
from loadledger.sources.logs import ParquetLogs
from tests.support import assert_same_rows, at, make_df, collect_records, values

TICK = at("2024-01-30 15:00")
WEEK_START = at("2024-01-23")
NOW = OneTick(TICK)


def query(start: str, end: str | None, **overrides) -> dict:
    return {
        "userid": 2,
        "starttime": at(f"2024-01-30 {start}"),
        "endtime": end and at(f"2024-01-30 {end}"),
        **overrides,
    }


def test_hourly_window_includes_start_and_excludes_end(spark):
    start_times = [TICK - HOUR - MICROSECOND, TICK - HOUR, TICK - MICROSECOND, TICK]
    waits = [
        {"queue_start_time": start, "total_queue_time": 10 ** (6 + n)}
        for n, start in enumerate(start_times)
    ]
    assert values(hourly.queue_wait(make_df(spark, "queue_log", waits), NOW)) == [
        (110,)
    ]


def test_durations_count_unit_boundaries_crossed(spark):
    log_df = make_df(spark, "query_log", [query("14:00:00.900999", "14:00:01.100001")])
    assert values(hourly.query_runtime(log_df, NOW)) == [(0.2, 0.2)]
    longest_df = daily.longest_running(log_df, make_df(spark, "alert_log", []), NOW)
    assert values(longest_df.select("longest_total_execution_time")) == [(1,)]


def test_internal_user_zero_is_included_in_queue_counts_but_not_alerts(spark):
    users = [0, 1, 2, None]
    queue_entries = [
        {"query_id": n, "userid": user, "queue_start_time": TICK - HOUR}
        for n, user in enumerate(users)
    ]
    alerts = [
        {"query_id": n, "userid": user, "event_time": TICK - HOUR}
        for n, user in enumerate(users)
    ]
    assert values(
        hourly.queries_by_queue(make_df(spark, "queue_log", queue_entries), NOW)
    ) == [(None, 2)]
    assert values(hourly.alerted_queries(make_df(spark, "alert_log", alerts), NOW)) == [
        (1,)
    ]


def test_heavy_distribution_requires_more_than_a_million_packets(spark):
    traffic = [
        (1, "dist", 1_000_000),
        (1, "bcast", 5),
        (2, "dist", 1_000_001),
        (2, "dist", None),
    ]
    steps = [
        {"query_id": n, "kind": kind, "packets": packets, "starttime": TICK - HOUR}
        for n, kind, packets in traffic
    ]
    assert values(
        hourly.heavy_distribution(make_df(spark, "step_log", steps), NOW)
    ) == [(2,)]


def test_lookback_and_packet_threshold_are_configurable(spark):
    steps = [
        {"query_id": 1, "kind": "dist", "packets": 6, "starttime": TICK - hours * HOUR}
        for hours in (1, 2, 3)
    ]
    two_hours = OneTick(TICK, hour=2 * HOUR)
    assert values(
        hourly.heavy_distribution(
            make_df(spark, "step_log", steps), two_hours, heavy_packets=10
        )
    ) == [(2,)]


def test_queue_wait_by_queue_is_cumulative_for_configured_queues_only(spark):
    config_df = make_df(
        spark,
        "cluster_config",
        [{"kind": "queue", "service_class": queue} for queue in (4, 5)],
    )
    waits = [
        {"service_class": queue, "queue_start_time": start, "total_queue_time": micros}
        for queue in (4, 5, 14)
        for start, micros in ((WEEK_START, 10_000_000), (TICK - HOUR, 1_000_000))
    ]
    log_df = make_df(spark, "queue_log", waits)
    assert dict(values(hourly.queue_wait_by_queue(log_df, config_df, NOW))) == {
        5: 11,
        None: 1,
    }
    assert dict(
        values(hourly.queue_wait_by_queue_intended(log_df, config_df, NOW))
    ) == {5: 1, None: 1}


def test_only_latest_vacuum_can_be_in_process(spark):
    locks_df = make_df(
        spark,
        "live_state",
        [{"kind": "lock", "xid": 7}, {"kind": "statement", "xid": 8}],
    )
    for xids, expected in (([], 0), ([6, 7], 1), ([7, 8], 0)):
        vacuums_df = make_df(spark, "vacuum_log", [{"xid": xid} for xid in xids])
        assert values(state.vacuum_in_process(locks_df, vacuums_df)) == [(expected,)]


def test_missing_statistics_deduplicates_before_trimming(spark):
    warning = "missing statistics for a"
    plan_nodes = [
        warning,
        warning,
        f" {warning} ",
        warning.upper(),
        "missing statistics autoXhealthXcheckX",
    ]
    result_df = state.missing_statistics(
        make_df(spark, "explain_log", [{"plannode": text} for text in plan_nodes])
    )
    assert values(result_df) == [(warning,), (warning,)]


def test_skew_ignores_slices_without_blocks(spark):
    tables_df = make_df(
        spark, "table_info", [{"table_id": table} for table in (1, 2, 3)]
    )
    blocks_df = make_df(
        spark,
        "block_list",
        [
            {"tbl": tbl, "slice": slice_id}
            for tbl, slice_id in [(1, 0)] * 4 + [(1, 1), (2, 0)]
        ],
    )
    slices_df = make_df(
        spark,
        "cluster_config",
        [{"kind": "slice", "slice": slice_id} for slice_id in range(4)],
    )
    skew_df = state.table_skew(tables_df, blocks_df, slices_df)
    metrics_df = skew_df.select(
        "skew_tableid", "skew_ratio_across_slices", "skew_pct_slices_populated"
    )
    assert sorted(values(metrics_df)) == [(1, 3, 50), (2, 0, 25)]


def test_alert_row_counts_reflect_join_fanout_without_materializing_it(spark):
    segment = {"query_id": 1, "slice": 0, "segment": 0}
    alerts = [
        segment | {"userid": 2, "event_time": WEEK_START, "event_text": "Kind: details"}
    ] * 1_000
    counts = [
        ("scan", 1),
        ("dist", 10),
        ("dist", None),
        ("bcast", 100),
        ("bcast", None),
    ]
    steps = [
        segment | {"kind": kind, "row_count": count, "perm_table_name": "t "}
        for kind, count in counts
    ] * 1_000
    summary_df = daily.performance_alerts(
        make_df(spark, "alert_log", alerts), make_df(spark, "step_log", steps), NOW
    )
    assert values(summary_df) == [
        ("t", (100 + 100 + 10 + 1) * 1_000**4, "Kind", None, 1)
    ]


def test_scan_filters_exclude_window_start_and_negative_durations(spark):
    join_keys = {"userid": 2, "nodeid": 1, "segment": 0, "step": 0}
    intervals = [
        (WEEK_START, TICK),
        (TICK - HOUR, TICK),
        (TICK - HOUR, WEEK_START),
        (TICK - HOUR, None),
    ]
    scan = join_keys | {"kind": "scan", "perm_table_name": "t", "info": "Filter: (a)"}
    rows = [
        scan | {"query_id": n, "starttime": start, "endtime": end}
        for n, (start, end) in enumerate(intervals)
    ]
    log_dfs = (
        make_df(spark, name, rows)
        for name in ("explain_log", "plan_step_log", "step_log")
    )
    assert values(daily.scan_filters(*log_dfs, NOW)) == [
        ("t", "Filter: (a)", 3_600, 3, 3)
    ]


@pytest.mark.parametrize("crowded_above", [2, 100])
def test_duplicates_multiply_filter_time_but_not_query_count(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_KEY", crowded_above)
    join_keys = {"userid": 2, "query_id": 1, "nodeid": 1, "segment": 0, "step": 0}
    scan = join_keys | {"kind": "scan", "perm_table_name": "t", "info": "Filter: (a)"}
    scan |= {"starttime": TICK - HOUR, "endtime": TICK}
    unfinished = scan | {"userid": 4, "starttime": TICK, "endtime": None}
    unmatched = [
        scan | {"query_id": 3 + n} | {key: None} for n, key in enumerate(join_keys)
    ]
    rows = [
        scan,
        scan,
        scan | {"userid": 3},
        unfinished,
        scan | {"query_id": 2},
        *unmatched,
    ]
    log_dfs = (
        make_df(spark, name, rows)
        for name in ("explain_log", "plan_step_log", "step_log")
    )
    expected = [
        (TICK + n * DAY, "t", "Filter: (a)", (2**3 + 1 + 1) * 3_600, 2, 2)
        for n in range(8)
    ]
    assert sorted(values(daily.scan_filters(*log_dfs, EveryTick()))) == expected


def test_longest_running_counts_per_alert_type_and_breaks_ties_by_latest_query(spark):
    queries = [
        query("10:00", "10:01", query_id=n, querytxt="x" * 80 + str(n))
        for n in (1, 2, 3)
    ]
    event_texts = [
        "Nested Loop Join in the query plan: a",
        "Nested Loop Join in the query plan: b",
        "Unheard of",
    ]
    alerts = [
        {"query_id": 3, "event_text": text, "event_time": WEEK_START}
        for text in event_texts
    ]
    top_df = daily.longest_running(
        make_df(spark, "query_log", queries),
        make_df(spark, "alert_log", alerts),
        NOW,
        top=3,
    )
    result_df = top_df.select(
        "longest_max_query_id", "longest_event", "longest_query_count"
    )
    assert values(result_df) == [
        (3, "Nested Loop", 1),
        (3, "Unheard of", 1),
        (2, None, 1),
    ]


def test_back_to_back_queries_do_not_overlap(spark):
    spans = [("10:10", "10:20"), ("10:20", "13:00"), ("10:30", "10:40")]
    log_df = make_df(
        spark, "query_log", [query(*span, query_id=n) for n, span in enumerate(spans)]
    )
    hourly_metrics = [
        (tick.hour, *metrics)
        for tick, *metrics in sorted(values(concurrency_per_tick(log_df)))
    ]
    assert hourly_metrics == [(11, 2, 1, 3_600), (12, 1, 1, 3_600), (13, 1, 0, 3_600)]


def test_single_slot_queue_reports_backlog_with_peak_concurrency_of_one(spark):
    entry = {"userid": 2, "service_class": 5, "queue_start_time": TICK - HOUR}
    entries = [
        entry
        | {
            "query_id": n,
            "total_queue_time": n * 900_000_000,
            "exec_end_time": TICK - HOUR + (n + 1) * HOUR / 4,
        }
        for n in range(3)
    ]
    assert values(queue_depth_per_tick(make_df(spark, "queue_log", entries * 2))) == [
        (TICK, 5, 2, 1, 0.75, 0.75)
    ]


def test_split_numeric_and_text_parses_leading_numbers_and_cleans_timezones_and_quotes(
    spark,
):
    cases = {
        None: (0, None),
        "12abc": (12, None),
        " -3.5x": (-3.5, None),
        "1e3": (1_000, None),
        "1e21": (None, "1e21"),
        "1e999": (None, "1e999"),
        "": (None, ""),
        "it's": (None, 'it"s'),
        "Tue 15:00 gmt+0000 (UTC)\nnext": (None, "Tue 15:00\nnext"),
    }
    df = make_df(
        spark,
        {"given": "string", "value": "string"},
        [{"given": text, "value": text} for text in cases],
    )
    assert {
        raw: (number, text)
        for raw, number, text in values(split_numeric_and_text(df, "value"))
    } == cases


@pytest.mark.parametrize(
    "metric", catalog.METRICS_WITH_HISTORY, ids=lambda metric: metric.name
)
def test_history_matches_snapshot_at_same_tick(spark, sample_dir, metric):
    logs = ParquetLogs(spark, sample_dir)
    tick = TICK - HOUR
    snapshot = collect_records(metric.evaluate(logs, OneTick(tick)))
    assert snapshot
    assert_same_rows(
        metric.evaluate(logs, EveryTick(tick, tick, tick.hour)).drop(
            "tick", "position_no"
        ),
        snapshot,
    )
