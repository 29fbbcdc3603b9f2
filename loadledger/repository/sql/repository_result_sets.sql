SELECT
    guid,
    CASE
        WHEN current_queries_running IS NOT NULL THEN 'queries_running'
        WHEN lasthour_maxqueryexecutiontime_sec IS NOT NULL THEN 'query_runtime'
        WHEN lasthour_wlm_queuetime IS NOT NULL THEN 'queue_wait'
        WHEN current_ungranted_locks_on_resources IS NOT NULL THEN 'ungranted_locks'
        WHEN current_is_vacuum_in_process IS NOT NULL THEN 'vacuum_in_process'
        WHEN current_transaction_count IS NOT NULL THEN 'open_transactions'
        WHEN lasthour_internal_broadcasting IS NOT NULL THEN 'heavy_distribution'
        WHEN lasthour_perf_alert_count IS NOT NULL THEN 'alerted_queries'
        WHEN lasthour_queries_spilled_to_disk_count IS NOT NULL THEN 'disk_spill'
        WHEN missingstats_plan_node IS NOT NULL THEN 'missing_statistics'
        WHEN lasthour_wlm_maxqueryexecutiontime_sec IS NOT NULL THEN 'runtime_by_queue'
        WHEN lasthour_wlm_query_count IS NOT NULL THEN 'queries_by_queue'
        WHEN alerted_table IS NOT NULL THEN 'performance_alerts'
        WHEN filters_table_name IS NOT NULL THEN 'scan_filters'
        WHEN longest_query_count IS NOT NULL THEN 'longest_running'
        WHEN skew_tableid IS NOT NULL THEN 'table_skew'
        WHEN vacuum_xid IS NOT NULL THEN 'vacuum_events'
        WHEN lashour_wlm_queries_spilled_to_disk_count > 0 THEN 'disk_spill_by_queue'
        WHEN wlm_queue_id IS NOT NULL THEN 'queue_wait_by_queue'
        ELSE 'unknown'
    END AS metric,
    min(ts) AS ts,
    count(*) AS stored_rows,
    min(id) AS min_id,
    max(id) AS max_id
FROM metric_archive
GROUP BY ALL
