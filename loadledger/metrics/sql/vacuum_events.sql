SELECT
    elapsed_time / 1e6 AS vacuum_elapsedtime_sec,
    table_name AS vacuum_table,
    xid AS vacuum_xid,
    min(starttime) AS vacuum_starttime,
    max(endtime) AS vacuum_endtime
FROM vacuum_log JOIN query_log USING (xid)
WHERE status = 'Finished'
    AND starttime >= TIMESTAMP '2024-01-29 15:00:00' AND starttime < TIMESTAMP '2024-01-30 15:00:00'
GROUP BY ALL
