SELECT
    date_trunc('hour', queue_start_time) + INTERVAL 1 HOUR AS tick,
    service_class AS wlm_queue_id,
    count(DISTINCT query_id) AS lasthour_wlm_query_count
FROM queue_log
WHERE userid <> 1
GROUP BY ALL
