SELECT
    date_trunc('hour', event_time) + INTERVAL 1 HOUR AS tick,
    count(DISTINCT query_id) AS lasthour_perf_alert_count
FROM alert_log
WHERE userid > 1
GROUP BY ALL
