WITH entries AS (
    SELECT 'query_log' AS log_name, starttime AS event_time FROM query_log
    UNION ALL SELECT 'queue_log', queue_start_time FROM queue_log
    UNION ALL SELECT 'step_log', starttime FROM step_log
    UNION ALL SELECT 'alert_log', event_time FROM alert_log
    UNION ALL SELECT 'vacuum_log', eventtime FROM vacuum_log
)
SELECT log_name, event_time::DATE AS log_date, count(*) AS log_rows
FROM entries
GROUP BY ALL
