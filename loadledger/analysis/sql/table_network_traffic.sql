WITH scans AS (SELECT DISTINCT query_id, segment, tbl AS table_id FROM step_log WHERE kind = 'scan'),
sent AS (SELECT DISTINCT * FROM step_log WHERE kind IN ('dist', 'bcast'))
SELECT
    table_id,
    table_name,
    diststyle,
    size_mb,
    count(DISTINCT (query_id, segment)) AS segments,
    ifnull(sum(row_count) FILTER (kind = 'dist' AND row_count > 0), 0)::BIGINT AS distributed_rows,
    ifnull(sum(row_count) FILTER (kind = 'bcast' AND row_count > 0), 0)::BIGINT AS broadcast_rows,
    ifnull(sum(packets) FILTER (packets > 0), 0)::BIGINT AS packets
FROM table_info JOIN scans USING (table_id) JOIN sent USING (query_id, segment)
GROUP BY ALL
