WITH starts AS (SELECT query_id, min(starttime) AS began FROM query_log GROUP BY query_id),
of_queries AS (
    SELECT 'query_log' AS log_name, query_id, userid, starttime AS since, endtime AS till, t::VARCHAR AS content
    FROM query_log t
    UNION ALL
    SELECT 'queue_log', query_id, userid, queue_start_time, exec_end_time, t::VARCHAR FROM queue_log t
    UNION ALL
    SELECT 'step_log', query_id, userid, starttime, endtime, t::VARCHAR FROM step_log t
    UNION ALL
    SELECT 'alert_log', query_id, userid, event_time, event_time, t::VARCHAR FROM alert_log t
    UNION ALL
    SELECT 'explain_log', query_id, userid, began, TIMESTAMP 'infinity', t::VARCHAR
    FROM explain_log t LEFT JOIN starts USING (query_id)
    UNION ALL
    SELECT 'plan_step_log', query_id, userid, began, TIMESTAMP 'infinity', t::VARCHAR
    FROM plan_step_log t LEFT JOIN starts USING (query_id)
),
entries(log_name, since, content, no_user, no_end, backwards, orphan) AS (
    SELECT log_name, since, content, userid IS NULL, till IS NULL, till < since, began IS NULL
    FROM of_queries LEFT JOIN starts USING (query_id)
    UNION ALL
    SELECT
        'vacuum_log', eventtime, t::VARCHAR, false, status = 'Finished' AND elapsed_time IS NULL, elapsed_time < 0,
        xid NOT IN (SELECT xid FROM query_log)
    FROM vacuum_log t
)
SELECT
    log_name,
    since::DATE AS run_date,
    count(*) AS log_rows,
    count(*) - count(DISTINCT content) AS repeats,
    count(*) FILTER (no_user) AS no_user,
    count(*) FILTER (no_end) AS no_end,
    count(*) FILTER (backwards) AS ends_before_start,
    count(*) FILTER (orphan) AS orphans
FROM entries
GROUP BY ALL
