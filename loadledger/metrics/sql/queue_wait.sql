SELECT
    sum(total_queue_time) / 1e6 AS lasthour_wlm_queuetime
FROM queue_log
WHERE total_queue_time > 0
    AND queue_start_time >= TIMESTAMP '2024-01-30 14:00:00' AND queue_start_time < TIMESTAMP '2024-01-30 15:00:00'
