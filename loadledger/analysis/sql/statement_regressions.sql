WITH runs AS (
    SELECT DISTINCT
        query_id,
        trim(db_name, ' ') AS db_name,
        trim(querytxt, ' ') AS statement_text,
        starttime >= TIMESTAMP '2024-01-23' AS recent,
        (epoch_us(endtime) - epoch_us(starttime)) / 1e6 AS seconds
    FROM query_log
    WHERE userid <> 1 AND aborted = 0 AND querytxt IS NOT NULL AND endtime > starttime
        AND starttime >= TIMESTAMP '2024-01-16' AND starttime < TIMESTAMP '2024-01-30'
)
SELECT
    db_name,
    statement_text,
    count(*) FILTER (NOT recent) AS prior_runs,
    count(*) FILTER (recent) AS recent_runs,
    median(seconds) FILTER (NOT recent) AS prior_median_sec,
    median(seconds) FILTER (recent) AS recent_median_sec,
    recent_median_sec / prior_median_sec AS slowdown
FROM runs
GROUP BY db_name, statement_text
HAVING prior_runs > 0 AND recent_runs > 0
