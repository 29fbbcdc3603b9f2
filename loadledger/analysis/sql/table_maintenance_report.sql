WITH hits AS (
    SELECT tbl, query_id, trim(regexp_extract(event_text, '^[^:]*'), ' ') AS alert
    FROM step_log LEFT JOIN alert_log USING (query_id, slice, segment)
    WHERE kind = 'scan' AND starttime >= TIMESTAMP '2024-01-23' AND starttime < TIMESTAMP '2024-01-30 15:00:00'
)
SELECT
    table_id,
    table_name,
    (SELECT count(*) FROM block_list WHERE tbl = table_id) AS blocks,
    (SELECT count(DISTINCT query_id) FROM hits WHERE tbl = table_id) AS scan_queries,
    (
        SELECT count(DISTINCT query_id) FROM hits
        WHERE tbl = table_id AND alert = 'Scanned a large number of deleted rows'
    ) AS deleted_alert_queries,
    (
        SELECT count(DISTINCT query_id) FROM hits WHERE tbl = table_id AND alert = 'Missing query planner statistics'
    ) AS stats_alert_queries,
    (
        SELECT max(eventtime) FROM vacuum_log v
        WHERE v.table_id = t.table_id AND status = 'Finished' AND eventtime < TIMESTAMP '2024-01-30 15:00:00'
    ) AS last_vacuum
FROM table_info t
