SELECT
    service_class AS wlm_queue_id,
    count(DISTINCT query_id) AS lashour_wlm_queries_spilled_to_disk_count
FROM step_log s JOIN queue_log USING (query_id)
WHERE s.userid > 1 AND is_diskbased = 't' AND left(step_label, 4) IN ('hash', 'sort', 'aggr')
    AND starttime >= TIMESTAMP '2024-01-30 14:00:00' AND starttime < TIMESTAMP '2024-01-30 15:00:00'
GROUP BY ALL
