WITH kinds AS (
    SELECT DISTINCT query_id, trim(regexp_extract(event_text, '^[^:]*'), ' ') AS kind
    FROM alert_log
    WHERE event_time >= TIMESTAMP '2024-01-23 00:00:00' AND event_time < TIMESTAMP '2024-01-30 15:00:00'
),
runs AS (
    SELECT
        query_id, query_label, aborted, starttime,
        trim(db_name, ' ') AS db,
        trim(querytxt, ' ') AS statement,
        date_diff('second', starttime, endtime)::DOUBLE AS seconds,
        CASE kind
            WHEN 'Very selective query filter' THEN 'Filter'
            WHEN 'Scanned a large number of deleted rows' THEN 'Deleted'
            WHEN 'Nested Loop Join in the query plan' THEN 'Nested Loop'
            WHEN 'Distributed a large number of rows across the network' THEN 'Distributed'
            WHEN 'Broadcasted a large number of rows across the network' THEN 'Broadcast'
            WHEN 'Missing query planner statistics' THEN 'Stats'
            ELSE kind
        END AS longest_event
    FROM query_log LEFT JOIN kinds USING (query_id)
    WHERE userid <> 1 AND starttime >= TIMESTAMP '2024-01-23 00:00:00' AND starttime < TIMESTAMP '2024-01-30 15:00:00'
)
SELECT
    db AS longest_database_name,
    count(*) AS longest_query_count,
    left(statement, 80) AS longest_query_text,
    min(seconds) AS longest_min_execution_time,
    max(seconds) AS longest_max_execution_time,
    avg(seconds) AS longest_average_execution_time,
    sum(seconds) AS longest_total_execution_time,
    max(query_id) AS longest_max_query_id,
    max(starttime) AS longest_last_run_date,
    aborted AS longest_aborted,
    longest_event
FROM runs
GROUP BY db, query_label, statement, aborted, longest_event
ORDER BY sum(seconds) DESC NULLS LAST, max(query_id) DESC, longest_event NULLS LAST
LIMIT 50
