WITH newest AS (
    SELECT
        *,
        date_trunc('hour', ts) AS run_hour,
        CASE
            WHEN lasthour_wlm_query_count IS NOT NULL THEN 'count'
            WHEN lasthour_wlm_maxqueryexecutiontime_sec IS NOT NULL THEN 'runtime'
            WHEN lashour_wlm_queries_spilled_to_disk_count > 0 THEN 'spill'
            ELSE 'wait'
        END AS row_type
    FROM metric_archive
    WHERE wlm_queue_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_hour, wlm_queue_id, row_type ORDER BY ts DESC, id DESC) = 1
)
SELECT
    run_hour,
    wlm_queue_id,
    max(lasthour_wlm_query_count) FILTER (row_type = 'count') AS query_count,
    max(lasthour_wlm_maxqueryexecutiontime_sec) FILTER (row_type = 'runtime') AS max_sec,
    max(lasthour_wlm_avgqueryexecutiontime_sec) FILTER (row_type = 'runtime') AS avg_sec,
    max(lashour_wlm_queries_spilled_to_disk_count) FILTER (row_type = 'spill') AS spilled_queries,
    max(lasthour_wlm_total_queuetime_by_queue) FILTER (row_type = 'wait') AS wait_sec
FROM newest
GROUP BY ALL
