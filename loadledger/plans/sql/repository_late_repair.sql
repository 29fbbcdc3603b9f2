WITH runs AS (
    SELECT
        date_trunc('hour', starttime) + INTERVAL 1 HOUR AS tick,
        epoch_us(endtime) // 1000 - epoch_us(starttime) // 1000 AS millis,
        ifnull(endtime < tick, false) AS on_time
    FROM query_log
    WHERE userid <> 1
)
SELECT
    tick,
    count(*) AS log_rows,
    max(millis) / 1000 AS lasthour_maxqueryexecutiontime_sec,
    avg(millis) / 1000 AS lasthour_avgqueryexecutiontime_sec,
    CASE WHEN bool_and(on_time) THEN 'kept' WHEN bool_or(on_time) THEN 'updated' ELSE 'inserted' END AS outcome
FROM runs
GROUP BY tick
