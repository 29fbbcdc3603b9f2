"""Test model accuracy on held-out queries and check for data leakage."""

from datetime import timedelta

import numpy as np
import pytest

from loadledger.learning import backtests, workload_classes
from loadledger.learning.routing import RuntimeEstimate, SpillRisk
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, at, collect_records, run_sql, write_tables

LATER_QUERIES = """SELECT DISTINCT query_id, {} FROM query_log
    WHERE starttime >= TIMESTAMP '2024-01-23' AND query_id IN (SELECT query_id FROM plan_step_log)"""


def test_spill_risk_scores_every_holdout_query(spark, data_dir):
    predictions_df = backtests.spill_risk(spark, data_dir)
    label_expr = """query_id IN (
        SELECT query_id FROM step_log WHERE is_diskbased = 't' AND left(step_label, 4) IN ('hash', 'sort', 'aggr')
    ) AS spilled"""
    assert_same_rows(
        predictions_df.drop("spill_probability"),
        run_sql(LATER_QUERIES.format(label_expr), data_dir),
    )
    assert all(
        0 <= row["spill_probability"] <= 1 for row in collect_records(predictions_df)
    )


def test_spill_risk_meets_auc_threshold(spark, sample_dir):
    predictions_df = backtests.spill_risk(spark, sample_dir)
    pdf = predictions_df.toPandas()
    num_positive = pdf.spilled.sum()
    num_negative = (~pdf.spilled).sum()
    rank_sum = pdf.spill_probability.rank()[pdf.spilled].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert auc >= 0.9
    assert SpillRisk.quality(predictions_df) == {
        "area_under_roc": pytest.approx(auc, abs=1e-3)
    }


def test_saved_model_loads_only_as_its_own_type(spark, tmp_path):
    model = SpillRisk(-1.5, {"peak_cost": 0.1})
    path = str(tmp_path / "model.json")
    model.save(spark, path)
    assert SpillRisk.load(spark, path) == model
    with pytest.raises(ValueError, match="SpillRisk"):
        RuntimeEstimate.load(spark, path)


def test_runtime_estimate_scores_every_holdout_query(spark, data_dir):
    predictions_df = backtests.runtime_estimate(spark, data_dir)
    label_expr = "if(endtime > starttime, (epoch_us(endtime) - epoch_us(starttime)) / 1e6, NULL) AS actual_sec"
    assert_same_rows(
        predictions_df.drop("predicted_sec"),
        run_sql(LATER_QUERIES.format(label_expr), data_dir),
    )
    assert all(
        0 < row["predicted_sec"] < np.inf for row in collect_records(predictions_df)
    )


def test_runtime_estimate_beats_constant_baseline(spark, sample_dir):
    pdf = backtests.runtime_estimate(spark, sample_dir).toPandas().dropna()
    log_rmse = np.sqrt(np.mean(np.log(pdf.predicted_sec / pdf.actual_sec) ** 2))
    assert log_rmse <= 0.75 * np.log(pdf.actual_sec).std()


def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    holdout_ids = {
        row["query_id"]
        for row in tables["query_log"]
        if row["starttime"] >= at("2024-01-23")
    }
    tables["step_log"] = [
        row for row in tables["step_log"] if row["query_id"] not in holdout_ids
    ]
    tables["query_log"] = [
        row | {"endtime": None} if row["query_id"] in holdout_ids else row
        for row in tables["query_log"]
    ]
    tables["queue_log"] = [
        row for row in tables["queue_log"] if row["queue_start_time"] < at("2024-01-22")
    ]
    masked_dir = write_tables(tmp_path, tables)
    for backtest, label_col in (
        (backtests.spill_risk, "spilled"),
        (backtests.runtime_estimate, "actual_sec"),
        (backtests.queue_load, "actual_queries"),
    ):
        assert_same_rows(
            backtest(spark, masked_dir).drop(label_col),
            backtest(spark, awkward_dir).drop(label_col),
        )


@pytest.mark.parametrize("training_queries", [0, 1, 2])
def test_models_handle_empty_or_tiny_training_sets(spark, tmp_path, training_queries):
    start_times = [at("2024-01-25")] + [at("2024-01-02")] * training_queries
    tables = {
        "query_log": [
            {
                "query_id": n,
                "querytxt": f"select {n}",
                "starttime": start,
                "endtime": start + timedelta(seconds=n + 1),
            }
            for n, start in enumerate(start_times)
        ],
        "plan_step_log": [{"query_id": n, "nodeid": 1} for n in range(3)],
        "step_log": [
            {"query_id": 1, "kind": "other", "is_diskbased": "t", "step_label": "sort"}
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert 0 <= backtests.spill_risk(spark, data_dir).first().spill_probability <= 1
    assert 1 <= backtests.runtime_estimate(spark, data_dir).first().predicted_sec <= 3
    assert backtests.statement_classes(spark, data_dir).where(
        "cluster_id BETWEEN 0 AND 5"
    ).count() == len(start_times)


def test_forecast_covers_every_hour_of_every_known_queue(spark, data_dir):
    sql = """SELECT service_class, hour_start, (
            SELECT count(DISTINCT query_id) FROM queue_log q
            WHERE q.service_class = known.service_class AND date_trunc('hour', queue_start_time) = hour_start
        ) AS actual_queries
        FROM (
            SELECT DISTINCT service_class FROM queue_log
            WHERE service_class IS NOT NULL AND queue_start_time >= '2024-01-01' AND queue_start_time < '2024-01-22'
        ) known, range(TIMESTAMP '2024-01-22', TIMESTAMP '2024-01-29', INTERVAL 1 HOUR) hours(hour_start)"""
    forecast_df = backtests.queue_load(spark, data_dir)
    assert_same_rows(forecast_df.drop("forecast_queries"), run_sql(sql, data_dir))
    assert all(
        0 <= row["forecast_queries"] < np.inf for row in collect_records(forecast_df)
    )


def test_forecast_beats_per_queue_mean_baseline(spark, large_dir):
    sql = """SELECT service_class, count(DISTINCT (query_id, date_trunc('hour', queue_start_time))) / 504 AS mean_load
        FROM queue_log WHERE queue_start_time < '2024-01-22' GROUP BY ALL"""
    pdf = (
        backtests.queue_load(spark, large_dir)
        .toPandas()
        .merge(run_sql(sql, large_dir).to_pandas())
    )
    sse = {
        name: ((pdf[name] - pdf.actual_queries) ** 2).sum()
        for name in ("forecast_queries", "mean_load")
    }
    assert sse["forecast_queries"] <= 0.4 * sse["mean_load"]


def test_statement_profiles_match_sql(spark, data_dir):
    sql = """WITH work AS (
            SELECT query_id,
                sum(row_count) FILTER (kind = 'scan' AND row_count > 0) AS scanned,
                sum(packets) FILTER (kind IN ('dist', 'bcast') AND packets > 0) AS sent
            FROM (SELECT DISTINCT * FROM step_log) GROUP BY ALL
        )
        SELECT trim(querytxt, ' ') AS statement_text, count(*) AS runs,
            avg(epoch_us(endtime) - epoch_us(starttime)) / 1e6 AS avg_sec,
            avg(ifnull(scanned, 0)) AS avg_scanned_rows, avg(ifnull(sent, 0)) AS avg_packets
        FROM (SELECT DISTINCT * FROM query_log) LEFT JOIN work USING (query_id)
        WHERE querytxt IS NOT NULL AND endtime >= starttime GROUP BY ALL"""
    assert_same_rows(
        backtests.statement_classes(spark, data_dir).drop("cluster_id"),
        run_sql(sql, data_dir),
    )


def test_workload_classes_explain_most_of_the_variance(spark, sample_dir):
    pdf = backtests.statement_classes(spark, sample_dir).toPandas()
    features = np.log1p(pdf[list(workload_classes.MEASURES)])
    features = (features - features.mean()) / features.std(ddof=0)
    squared_residuals = (
        features - features.groupby(pdf.cluster_id).transform("mean")
    ) ** 2
    assert set(pdf.cluster_id) == set(range(6))
    assert squared_residuals.to_numpy().sum() <= 0.33 * (features**2).to_numpy().sum()
