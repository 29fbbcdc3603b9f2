WITH candidates AS (
    SELECT xid AS vacuum_xid, table_name AS vacuum_table, max(endtime) AS vacuum_endtime
    FROM vacuum_log JOIN query_log USING (xid)
    WHERE status = 'Finished'
    GROUP BY ALL
)
SELECT
    *,
    ifnull(length(vacuum_table) > 100, false) AS too_long,
    TRY_CAST(vacuum_xid AS INT) IS NULL AS out_of_range,
    vacuum_endtime IS NULL AS no_timestamp,
    NOT (too_long OR out_of_range OR no_timestamp) AS accepted
FROM candidates
