SELECT
    date_trunc('hour', queue_start_time) + INTERVAL 1 HOUR AS tick,
    sum(total_queue_time) / 1e6 AS lasthour_wlm_queuetime
FROM queue_log
WHERE total_queue_time > 0
GROUP BY ALL
