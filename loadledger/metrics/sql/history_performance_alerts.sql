WITH scans AS (SELECT query_id, slice, segment, perm_table_name, row_count AS scanned FROM step_log WHERE kind = 'scan'),
dists AS (SELECT query_id, slice, segment, row_count AS distributed FROM step_log WHERE kind = 'dist'),
bcasts AS (SELECT query_id, slice, segment, row_count AS broadcast FROM step_log WHERE kind = 'bcast'),
combinations AS (
    SELECT * FROM alert_log
    LEFT JOIN scans USING (query_id, slice, segment)
    LEFT JOIN dists USING (query_id, slice, segment)
    LEFT JOIN bcasts USING (query_id, slice, segment)
    WHERE userid > 1
),
ticks AS (
    SELECT DISTINCT date_trunc('day', event_time) + to_days(ahead::INT) + INTERVAL 15 HOUR AS tick
    FROM alert_log, range(8) AS offsets(ahead)
)
SELECT
    tick,
    ifnull(trim(perm_table_name, ' '), 'NA') AS alerted_table,
    sum(coalesce(broadcast, distributed, scanned, 0))::BIGINT AS alerted_rows,
    trim(regexp_extract(event_text, '^[^:]*'), ' ') AS alerted_event,
    left(trim(solution, ' '), 60) AS solution,
    max(query_id) AS alerted_sample_query
FROM combinations JOIN ticks ON event_time >= date_trunc('day', tick) - INTERVAL 7 DAY AND event_time < tick
GROUP BY ALL
