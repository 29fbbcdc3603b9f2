WITH ticks AS (
    SELECT DISTINCT date_trunc('day', starttime) + to_days(ahead::INT) + INTERVAL 15 HOUR AS tick
    FROM query_log, range(8) AS offsets(ahead)
),
kinds AS (
    SELECT DISTINCT tick, query_id, trim(regexp_extract(event_text, '^[^:]*'), ' ') AS kind
    FROM alert_log JOIN ticks ON event_time >= date_trunc('day', tick) - INTERVAL 7 DAY AND event_time < tick
),
runs AS (
    SELECT
        tick, query_id, query_label, aborted, starttime,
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
    FROM query_log
    JOIN ticks ON starttime >= date_trunc('day', tick) - INTERVAL 7 DAY AND starttime < tick
    LEFT JOIN kinds USING (tick, query_id)
    WHERE userid <> 1
)
SELECT
    tick,
    (row_number() OVER (
        PARTITION BY tick ORDER BY sum(seconds) DESC NULLS LAST, max(query_id) DESC, longest_event NULLS LAST
    ))::INT AS position_no,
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
GROUP BY tick, db, query_label, statement, aborted, longest_event
QUALIFY position_no <= 50
