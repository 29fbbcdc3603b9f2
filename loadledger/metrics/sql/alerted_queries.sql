SELECT
    count(DISTINCT query_id) AS lasthour_perf_alert_count
FROM alert_log
WHERE userid > 1
    AND event_time >= TIMESTAMP '2024-01-30 14:00:00' AND event_time < TIMESTAMP '2024-01-30 15:00:00'
