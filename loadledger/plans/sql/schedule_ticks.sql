WITH ticks AS (
    SELECT unnest(generate_series(date_trunc('hour', min(starttime)), max(starttime), INTERVAL 1 HOUR))
        + INTERVAL 1 HOUR AS tick
    FROM query_log
)
SELECT tick, unnest([
    'queries_running', 'query_runtime', 'queue_wait', 'ungranted_locks', 'vacuum_in_process', 'open_transactions',
    'heavy_distribution', 'alerted_queries', 'disk_spill', 'missing_statistics', 'queue_wait_by_queue',
    'disk_spill_by_queue', 'runtime_by_queue', 'queries_by_queue'
]) AS metric, 'hourly' AS cadence
FROM ticks
UNION ALL
SELECT tick, unnest(['performance_alerts', 'scan_filters', 'longest_running', 'table_skew', 'vacuum_events']), 'daily'
FROM ticks
WHERE hour(tick) = 15
