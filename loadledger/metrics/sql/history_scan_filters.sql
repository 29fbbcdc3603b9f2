WITH triples AS (
    SELECT query_id, perm_table_name, info, starttime, date_diff('second', starttime, endtime) AS seconds
    FROM explain_log
    JOIN plan_step_log USING (userid, query_id, nodeid)
    JOIN step_log USING (userid, query_id, segment, step)
    WHERE nodeid > 0 AND starts_with(info, 'Filter:')
        AND kind = 'scan' AND NOT starts_with(perm_table_name, 'Internal Worktable')
),
ticks AS (
    SELECT DISTINCT date_trunc('day', starttime) + to_days(ahead::INT) + INTERVAL 15 HOUR AS tick
    FROM triples, range(8) AS offsets(ahead)
)
SELECT
    tick,
    trim(perm_table_name, ' ') AS filters_table_name,
    left(trim(info, ' '), 100) AS filters_filter,
    sum(if(seconds < 0, 0, seconds))::BIGINT AS filters_secs,
    count(DISTINCT query_id) AS filters_num,
    max(query_id) AS filters_query
FROM triples JOIN ticks ON starttime > date_trunc('day', tick) - INTERVAL 7 DAY AND starttime < tick
GROUP BY ALL
