SELECT
    service_class AS wlm_queue_id,
    count(DISTINCT query_id) AS lasthour_wlm_query_count
FROM queue_log
WHERE userid <> 1
    AND queue_start_time >= TIMESTAMP '2024-01-30 14:00:00' AND queue_start_time < TIMESTAMP '2024-01-30 15:00:00'
GROUP BY ALL
