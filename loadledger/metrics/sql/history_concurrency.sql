WITH queries AS (
    SELECT DISTINCT query_id, starttime, endtime FROM query_log WHERE userid > 1 AND endtime > starttime
),
pieces AS (
    SELECT
        h + INTERVAL 1 HOUR AS tick, query_id, endtime, greatest(starttime, h) AS since, least(endtime, tick) AS until
    FROM (SELECT *, unnest(range(date_trunc('hour', starttime), endtime, INTERVAL 1 HOUR)) AS h FROM queries)
),
levels AS (
    SELECT
        *,
        (SELECT count(*) FROM pieces b WHERE b.tick = a.tick AND b.since <= a.since AND a.since < b.until) AS running
    FROM pieces a
)
SELECT
    tick,
    max(running) AS peak_running,
    count(*) FILTER (endtime > tick) AS running_at_tick,
    sum(epoch_us(until) - epoch_us(since)) / 1e6 AS busy_sec
FROM levels
GROUP BY tick
