WITH RECURSIVE reads AS (
    SELECT DISTINCT query_id, table_id FROM step_log JOIN table_info ON tbl = table_id WHERE kind = 'scan'
),
links AS (SELECT DISTINCT a.table_id AS here, b.table_id AS there FROM reads a JOIN reads b USING (query_id)),
reachable AS (
    SELECT table_id, table_id AS here FROM table_info
    UNION
    SELECT table_id, there FROM reachable JOIN links USING (here)
)
SELECT r.table_id, min(here) AS group_id, count(*) AS group_tables, sum(ifnull(size_mb, 0))::BIGINT AS group_size_mb
FROM reachable r JOIN table_info t ON t.table_id = here
GROUP BY ALL
