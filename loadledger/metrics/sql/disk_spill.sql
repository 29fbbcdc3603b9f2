SELECT
    count(DISTINCT query_id) AS lasthour_queries_spilled_to_disk_count
FROM step_log s
WHERE s.userid > 1 AND is_diskbased = 't' AND left(step_label, 4) IN ('hash', 'sort', 'aggr')
    AND starttime >= TIMESTAMP '2024-01-30 14:00:00' AND starttime < TIMESTAMP '2024-01-30 15:00:00'
