WITH vacuums AS (
    SELECT DISTINCT xid, table_id, eventtime - to_microseconds(elapsed_time) AS vacuum_start, eventtime AS vacuum_end
    FROM vacuum_log
    WHERE status = 'Finished' AND elapsed_time > 0
),
scans AS (SELECT DISTINCT * FROM step_log WHERE kind = 'scan' AND endtime > starttime)
SELECT
    vacuums.*,
    count(query_id) AS overlapping_scans,
    count(DISTINCT query_id) AS overlapping_queries,
    sum(if(query_id IS NULL, 0, epoch_us(least(endtime, vacuum_end)) - epoch_us(greatest(starttime, vacuum_start))))
        / 1e6 AS overlap_sec
FROM vacuums LEFT JOIN scans ON tbl = table_id AND starttime < vacuum_end AND endtime > vacuum_start
GROUP BY ALL
