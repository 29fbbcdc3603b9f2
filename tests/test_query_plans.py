"""Test the physical plan properties that the jobs need to scale to large logs."""

import re

import pytest

from loadledger.analysis import reports
from loadledger.metrics import history, snapshots
from loadledger.operators import joins
from loadledger.repository import archive
from tests.awkward import generate_edge_case_tables
from tests.expected_rows import SQL
from tests.named_reports import get_report
from tests.support import (
    assert_matches_sql,
    physical_plan,
    settings,
    run_concurrently,
    write_tables,
)


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    """Simulate large inputs by disabling broadcast joins and lowering the hot key threshold."""
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(joins, "ROWS_PER_TASK", 3)
        patch.setattr(joins, "BROADCAST_ROWS", 0)
        yield


@pytest.fixture(scope="module")
def other_awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="module")
def plans_and_rows(spark, other_awkward_dir, request):
    def run_report(name: str):
        result_df = get_report(name)(spark, other_awkward_dir)
        return physical_plan(result_df), result_df.toArrow()

    return run_concurrently(spark, request, run_report)


def find_scans(table: str, plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("name", SQL)
def test_plans_avoid_cross_joins_single_partition_sorts_python_udfs_and_broadcasts(
    plans_and_rows, name
):
    plan, _ = plans_and_rows[name].result()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InArrow|InPandas", plan
    )
    assert not re.search(r"(Window|Sort) \[.*\n.*Exchange SinglePartition", plan)
    assert "BroadcastExchange" not in plan


@pytest.mark.parametrize("name", SQL)
def test_large_input_plan_results_match_sql(plans_and_rows, other_awkward_dir, name):
    _, rows = plans_and_rows[name].result()
    assert_matches_sql(rows, SQL[name], other_awkward_dir)


@pytest.mark.parametrize(
    "report", ["scan_filters", "history_scan_filters", "sort_key_candidates"]
)
def test_skew_handling_preserves_results(spark, other_awkward_dir, monkeypatch, report):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_KEY", 3)
    result_df = get_report(report)(spark, other_awkward_dir)
    assert "Union" in physical_plan(result_df)
    assert_matches_sql(result_df, SQL[report], other_awkward_dir)


def test_metric_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    (scan,) = find_scans(
        "step_log", physical_plan(snapshots.disk_spill(spark, sample_dir))
    )
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: struct<")[2])
    assert columns == ["query_id", "userid", "step_label", "is_diskbased", "starttime"]
    for predicate in (
        "GreaterThan(userid,1)",
        "EqualTo(is_diskbased,t)",
        "StringStartsWith(step_label,hash)",
    ):
        assert predicate in scan


def test_key_range_filter_enables_row_group_skipping(spark, tmp_path):
    spark.range(10_000, numPartitions=10).write.parquet(str(tmp_path / "log"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = spark.read.parquet(str(tmp_path / "log")).where(
            joins.key_range_filter(spark.range(4_500, 5_500), "id")
        )
        assert len(filtered_df.collect()) == 1_000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() == 2_000


def test_full_history_scans_each_log_once(spark, sample_dir):
    plan = physical_plan(history.scan_filters(spark, sample_dir))
    assert [
        len(find_scans(table, plan))
        for table in ("explain_log", "plan_step_log", "step_log")
    ] == [1, 1, 1]
    assert (
        physical_plan(history.runtime_by_queue(spark, sample_dir)).count("Exchange")
        == 1
    )


def count_shuffles_by(column: str, plan: str) -> int:
    return len(re.findall(rf"Exchange hashpartitioning\([^)]*\b{column}#", plan))


def test_scan_filter_history_shuffles_plan_steps_and_joined_rows_once(
    spark, sample_dir
):
    plan = physical_plan(history.scan_filters(spark, sample_dir))
    assert (
        count_shuffles_by("nodeid", plan) == 3
        and count_shuffles_by("query_id", plan) == 7
    )


def test_sort_key_candidates_shuffle_plan_steps_joined_rows_and_scans_once_each(
    spark, sample_dir
):
    plan = physical_plan(reports.sort_key_candidates(spark, sample_dir))
    assert (
        count_shuffles_by("nodeid", plan) == 3 and count_shuffles_by("step", plan) == 2
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject(limit=50" in physical_plan(
        snapshots.longest_running(spark, sample_dir)
    )
    for report in (history.longest_running, archive.latest_values):
        assert re.search(
            "WindowGroupLimit .*Partial", physical_plan(report(spark, sample_dir))
        )
