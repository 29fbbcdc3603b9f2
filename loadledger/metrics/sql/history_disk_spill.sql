SELECT
    date_trunc('hour', starttime) + INTERVAL 1 HOUR AS tick,
    count(DISTINCT query_id) AS lasthour_queries_spilled_to_disk_count
FROM step_log s
WHERE s.userid > 1 AND is_diskbased = 't' AND left(step_label, 4) IN ('hash', 'sort', 'aggr')
    AND starttime IS NOT NULL
GROUP BY ALL
