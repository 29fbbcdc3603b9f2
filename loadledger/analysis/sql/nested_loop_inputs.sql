WITH RECURSIVE nodes AS (
    SELECT
        query_id,
        nodeid,
        bool_or(contains(plannode, 'Seq Scan on')) AS is_scan,
        bool_or(contains(plannode, 'Nested Loop')) AS is_loop,
        count(*) OVER (PARTITION BY query_id) AS plan_size
    FROM explain_log
    WHERE nodeid > 0
    GROUP BY query_id, nodeid
),
climbs AS (
    SELECT query_id, nodeid AS scan, nodeid, 0 AS levels, plan_size FROM nodes WHERE is_scan
    UNION
    SELECT query_id, scan, parentid, levels + 1, plan_size
    FROM climbs JOIN explain_log USING (query_id, nodeid)
    WHERE parentid > 0 AND levels < plan_size
)
SELECT
    query_id,
    scan AS nodeid,
    first(nodes.nodeid ORDER BY levels, nodes.nodeid) AS loop_nodeid,
    min(levels) AS levels_up,
    count(DISTINCT nodes.nodeid) AS loops_above
FROM climbs JOIN nodes USING (query_id, nodeid)
WHERE is_loop AND nodes.nodeid <> scan
GROUP BY query_id, scan
