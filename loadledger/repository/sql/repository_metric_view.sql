SELECT
    id, guid, ts, longest_database_name, longest_query_count, longest_query_text,
    longest_min_execution_time, longest_max_execution_time, longest_average_execution_time,
    longest_total_execution_time, longest_max_query_id, longest_last_run_date, longest_aborted, longest_event
FROM metric_archive
WHERE longest_query_count IS NOT NULL
