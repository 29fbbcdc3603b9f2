WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(starttime)), max(starttime), INTERVAL 1 HOUR)) AS h
    FROM query_log
),
runs AS (
    SELECT date_trunc('hour', starttime) AS h, epoch_us(endtime) // 1000 - epoch_us(starttime) // 1000 AS millis
    FROM query_log
    WHERE userid <> 1
),
heavy AS (
    SELECT date_trunc('hour', starttime) AS h, query_id, count(*) AS steps
    FROM step_log
    WHERE kind = 'dist'
    GROUP BY ALL
    HAVING sum(packets) > 1000000
)
SELECT
    h + INTERVAL 1 HOUR AS tick,
    (SELECT ifnull(max(millis), 0) / 1000 FROM runs WHERE runs.h = hours.h) AS lasthour_maxqueryexecutiontime_sec,
    (SELECT ifnull(avg(millis), 0) / 1000 FROM runs WHERE runs.h = hours.h) AS lasthour_avgqueryexecutiontime_sec,
    (
        SELECT ifnull(sum(total_queue_time), 0) / 1e6 FROM queue_log
        WHERE total_queue_time > 0 AND date_trunc('hour', queue_start_time) = h
    ) AS lasthour_wlm_queuetime,
    (SELECT ifnull(sum(steps), 0)::BIGINT FROM heavy WHERE heavy.h = hours.h) AS lasthour_internal_broadcasting,
    (
        SELECT count(DISTINCT query_id) FROM alert_log WHERE userid > 1 AND date_trunc('hour', event_time) = h
    ) AS lasthour_perf_alert_count,
    (
        SELECT count(DISTINCT query_id) FROM step_log
        WHERE userid > 1 AND is_diskbased = 't' AND left(step_label, 4) IN ('hash', 'sort', 'aggr')
            AND date_trunc('hour', starttime) = h
    ) AS lasthour_queries_spilled_to_disk_count
FROM hours
