WITH readings AS (
    SELECT id, ts, measure_name, reading
    FROM metric_archive UNPIVOT (reading FOR measure_name IN (
        current_is_vacuum_in_process,
        current_queries_running,
        current_transaction_count,
        current_ungranted_locks_on_resources,
        lasthour_internal_broadcasting,
        lasthour_perf_alert_count,
        lasthour_queries_spilled_to_disk_count,
        lasthour_wlm_queuetime,
        lasthour_avgqueryexecutiontime_sec,
        lasthour_maxqueryexecutiontime_sec
    ))
)
SELECT measure_name, ts, reading AS latest_value, lag(reading) OVER in_order AS previous_value
FROM readings
WINDOW in_order AS (PARTITION BY measure_name ORDER BY ts, id)
QUALIFY lead(id) OVER in_order IS NULL
