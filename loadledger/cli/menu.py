"""Registries of the reports, dashboards, models and streams the CLI runs by name. Metrics are in the catalog."""

from loadledger.analysis import reports
from loadledger.learning import backtests, routing
from loadledger.metrics import history
from loadledger.plans import relational_export, schedule
from loadledger.repository import dashboards
from loadledger.streaming import congestion, cutoff, hourly, notes, spills, statements

# Reports that take a Parquet export directory.
REPORTS = {
    "hourly_series": history.spine,
    "concurrency": history.concurrency,
    "queue_depth": history.queue_depth,
    "queue_wait_totals": history.queue_wait_totals,
    "schedule": schedule.schedule_ticks,
    "clean_values": relational_export.clean_values,
    "split_rejects": relational_export.split_rejects,
    "sort_key_candidates": reports.sort_key_candidates,
    "table_network_traffic": reports.table_network_traffic,
    "planner_misestimates": reports.planner_misestimates,
    "vacuum_impact": reports.vacuum_impact,
    "related_table_groups": reports.related_table_groups,
    "user_daily_workload": reports.user_daily_workload,
    "query_slice_skew": reports.query_slice_skew,
    "queue_wait_outliers": reports.queue_wait_outliers,
    "statement_shapes": reports.statement_shapes,
    "queue_wait_attribution": reports.queue_wait_attribution,
    "nested_loop_inputs": reports.nested_loop_inputs,
    "log_quality": reports.log_quality,
    "queue_percentiles": reports.approx_queue_percentiles,
    "weekly_table_readers": reports.approx_weekly_table_readers,
    "frequent_statements": reports.approx_frequent_statements,
    "statement_classes": backtests.statement_classes,
}

# Reports that take a Parquet export directory and a tick.
TICK_REPORTS = {
    "table_maintenance": reports.table_maintenance_report,
    "statement_regressions": reports.statement_regressions,
    "queue_load_backtest": backtests.queue_load,
}

# Reports that take a Parquet export directory and the exporting session's PID.
SESSION_REPORTS = {"lock_wait_chains": reports.lock_wait_chains}

# Dashboards that take a DataFrame of repository rows.
DASHBOARDS = {
    "result_sets": dashboards.result_sets,
    "daily_inventory": dashboards.daily_inventory,
    "daily_trend": dashboards.daily_trend,
    "latest_values": dashboards.latest_values,
    "queue_dashboard": dashboards.queue_dashboard,
    "collection_gaps": dashboards.collection_gaps,
    "table_growth": dashboards.table_growth,
    "finding_episodes": dashboards.finding_episodes,
}

MODELS = {"spill_risk": routing.SpillRisk, "runtime_estimate": routing.RuntimeEstimate}

STREAMS = {
    "query_runtime": hourly.QueryRuntime,
    "queue_wait_by_queue": hourly.QueueWaitByQueue,
    "queue_load": hourly.QueueLoad,
    "alerts_and_spills": hourly.AlertsAndSpills,
    "heavy_distribution": hourly.HeavyDistribution,
    "queue_congestion": congestion.QueueCongestion,
    "statement_totals": statements.StatementTotals,
    "disk_spill_by_queue": spills.DiskSpillByQueue,
    "missing_statistics": notes.MissingStatistics,
    "hourly_publisher": cutoff.HourlyPublisher,
}
