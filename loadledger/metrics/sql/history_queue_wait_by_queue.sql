SELECT
    date_trunc('hour', queue_start_time) + INTERVAL 1 HOUR AS tick,
    c.service_class AS wlm_queue_id,
    sum(total_queue_time) / 1e6 AS lasthour_wlm_total_queuetime_by_queue
FROM queue_log q LEFT JOIN cluster_config c ON c.kind = 'queue' AND c.service_class = q.service_class
WHERE total_queue_time > 0 AND (c.service_class IS NULL OR c.service_class > 4)
GROUP BY ALL
