WITH ticks AS (
    SELECT
        unnest(generate_series(date_trunc('hour', min(queue_start_time)), max(queue_start_time), INTERVAL 1 HOUR))
        + INTERVAL 1 HOUR AS tick
    FROM queue_log
),
waits AS (
    SELECT c.service_class AS wlm_queue_id, queue_start_time, total_queue_time
    FROM queue_log q LEFT JOIN cluster_config c ON c.kind = 'queue' AND c.service_class = q.service_class
)
SELECT tick, wlm_queue_id, sum(total_queue_time) / 1e6 AS lasthour_wlm_total_queuetime_by_queue
FROM ticks JOIN waits ON queue_start_time < tick
WHERE CASE
    WHEN wlm_queue_id IS NULL THEN queue_start_time >= tick - INTERVAL 1 HOUR AND total_queue_time > 0
    ELSE wlm_queue_id > 4
END
GROUP BY ALL
