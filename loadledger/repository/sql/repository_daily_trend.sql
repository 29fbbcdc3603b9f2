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
SELECT
    ts::DATE AS run_date,
    measure_name,
    count(*) AS readings,
    min(reading) AS min_value,
    avg(reading) AS avg_value,
    max(reading) AS max_value
FROM readings
GROUP BY ALL
