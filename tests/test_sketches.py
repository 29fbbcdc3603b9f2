"""Compare the approximate, sketch-based reports with exact results."""

from bisect import bisect_left, bisect_right

from loadledger.analysis import reports, sketches
from loadledger.sources.logs import ParquetLogs
from tests.support import assert_same_rows, collect_records, run_sql


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        """SELECT queue_start_time::DATE AS run_date, service_class,
            list_sort(list((epoch_us(exec_end_time) - epoch_us(queue_start_time)) / 1e6)) AS durations
        FROM queue_log WHERE userid <> 1 AND exec_end_time >= queue_start_time GROUP BY ALL""",
        data_dir,
    )
    groups = {
        (row["run_date"], row["service_class"]): row["durations"]
        for row in collect_records(exact)
    }
    for row in collect_records(reports.approx_queue_percentiles(spark, data_dir)):
        durations = groups.pop((row["run_date"], row["service_class"]))
        assert row["log_rows"] == len(durations)
        assert row["p50_sec"] <= row["p95_sec"] <= row["p99_sec"]
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_sec"]
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert any(
                abs(rank - percentile / 100 * len(durations))
                <= 0.005 * len(durations) + 1
                for rank in ranks
            )
    assert not groups


def test_weekly_reader_counts_are_within_tolerance(
    spark, large_dir, awkward_dir, empty_dir
):
    sql = """WITH scans AS (
            SELECT DISTINCT tbl, starttime::DATE AS run_date, query_id, userid FROM step_log WHERE kind = 'scan'
        )
        SELECT d.tbl, d.run_date, count(DISTINCT query_id) AS approx_queries, count(DISTINCT userid) AS approx_users
        FROM (SELECT DISTINCT tbl, run_date FROM scans) d
        JOIN scans s ON s.tbl = d.tbl AND s.run_date BETWEEN d.run_date - 6 AND d.run_date
        GROUP BY ALL"""
    for data_dir in (large_dir, awkward_dir, empty_dir):
        exact_counts = {
            (row["tbl"], row["run_date"]): row
            for row in collect_records(run_sql(sql, data_dir))
        }
        for row in collect_records(
            reports.approx_weekly_table_readers(spark, data_dir)
        ):
            expected = exact_counts.pop((row["tbl"], row["run_date"]))
            for column in ("approx_queries", "approx_users"):
                assert abs(row[column] - expected[column]) <= max(
                    0.05 * expected[column], 2
                )
        assert not exact_counts


def test_table_access_sketches_merge_overlapping_batches(spark, awkward_dir, tmp_path):
    steps_df = ParquetLogs(spark, awkward_dir)["step_log"]
    sketch_store = sketches.TableAccessSketches(spark, str(tmp_path))
    sketch_store.add(steps_df.filter("query_id < 50"))
    sketch_store.add(steps_df.filter("query_id > 20"))
    assert_same_rows(
        sketch_store.rolling(), reports.approx_weekly_table_readers(spark, awkward_dir)
    )


def test_frequent_statements_are_exactly_those_meeting_frequency_threshold(
    spark, large_dir, awkward_dir, empty_dir
):
    sql = """SELECT trim(querytxt, ' ') AS statement_text, count(*) AS approx_runs,
            (sum(count(*)) OVER ())::BIGINT AS total_runs
        FROM query_log WHERE userid <> 1 AND querytxt IS NOT NULL
        GROUP BY 1 QUALIFY approx_runs * 200 >= total_runs"""
    for data_dir in (large_dir, awkward_dir, empty_dir):
        assert_same_rows(
            reports.approx_frequent_statements(spark, data_dir), run_sql(sql, data_dir)
        )


def test_statement_at_frequency_threshold_is_found_in_high_cardinality_log(
    spark, tmp_path
):
    text = "CASE id % 200 WHEN 0 THEN 'just enough' WHEN 1 THEN if(id = 1, 'x', 'one short') ELSE string(id) END"
    log_df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        "2L AS userid", f"{text} AS querytxt"
    )
    log_df.write.parquet(str(tmp_path / "query_log.parquet"))
    expected = [
        {"statement_text": "just enough", "approx_runs": 2_000, "total_runs": 400_000}
    ]
    assert (
        collect_records(reports.approx_frequent_statements(spark, str(tmp_path)))
        == expected
    )
