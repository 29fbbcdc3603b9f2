SELECT
    date_trunc('day', starttime + INTERVAL 9 HOUR) + INTERVAL 15 HOUR AS tick,
    elapsed_time / 1e6 AS vacuum_elapsedtime_sec,
    table_name AS vacuum_table,
    xid AS vacuum_xid,
    min(starttime) AS vacuum_starttime,
    max(endtime) AS vacuum_endtime
FROM vacuum_log JOIN query_log USING (xid)
WHERE status = 'Finished'
GROUP BY ALL
