SELECT
    date_trunc('hour', starttime) + INTERVAL 1 HOUR AS tick,
    max(epoch_us(endtime) // 1000 - epoch_us(starttime) // 1000) / 1000 AS lasthour_maxqueryexecutiontime_sec,
    avg(epoch_us(endtime) // 1000 - epoch_us(starttime) // 1000) / 1000 AS lasthour_avgqueryexecutiontime_sec
FROM query_log
WHERE userid <> 1
GROUP BY ALL
