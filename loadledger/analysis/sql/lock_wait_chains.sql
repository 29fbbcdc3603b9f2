WITH RECURSIVE locks AS (SELECT * FROM live_state WHERE kind = 'lock' AND pid <> 1002),
waits AS (
    SELECT DISTINCT a.pid, b.pid AS blocker
    FROM locks a JOIN locks b USING (relation_id)
    WHERE NOT a.is_granted AND b.is_granted AND a.pid <> b.pid
),
chains AS (
    SELECT pid, blocker AS root, 1 AS hops FROM waits WHERE blocker NOT IN (SELECT pid FROM waits)
    UNION
    SELECT waits.pid, root, hops + 1
    FROM chains JOIN waits ON waits.blocker = chains.pid
    WHERE hops < (SELECT count(DISTINCT pid) FROM waits)
)
SELECT
    pid,
    count(DISTINCT blocker) AS direct_blockers,
    first(root ORDER BY chains.hops, root) AS root_pid,
    min(chains.hops) AS hops,
    count(root) = 0 AS deadlocked
FROM waits LEFT JOIN chains USING (pid)
GROUP BY pid
