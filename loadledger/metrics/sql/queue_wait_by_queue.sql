WITH waits AS (
    SELECT c.service_class AS wlm_queue_id, queue_start_time, total_queue_time
    FROM queue_log q LEFT JOIN cluster_config c ON c.kind = 'queue' AND c.service_class = q.service_class
    WHERE queue_start_time < TIMESTAMP '2024-01-30 15:00:00'
)
SELECT wlm_queue_id, sum(total_queue_time) / 1e6 AS lasthour_wlm_total_queuetime_by_queue
FROM waits
WHERE CASE
    WHEN wlm_queue_id IS NULL THEN queue_start_time >= TIMESTAMP '2024-01-30 14:00:00' AND total_queue_time > 0
    ELSE wlm_queue_id > 4
END
GROUP BY ALL
