SELECT
    max(epoch_us(endtime) // 1000 - epoch_us(starttime) // 1000) / 1000 AS lasthour_maxqueryexecutiontime_sec,
    avg(epoch_us(endtime) // 1000 - epoch_us(starttime) // 1000) / 1000 AS lasthour_avgqueryexecutiontime_sec
FROM query_log
WHERE userid <> 1
    AND starttime >= TIMESTAMP '2024-01-30 14:00:00' AND starttime < TIMESTAMP '2024-01-30 15:00:00'
