WITH steps AS (
    SELECT
        date_trunc('hour', starttime) + INTERVAL 1 HOUR AS tick,
        sum(packets) OVER (PARTITION BY query_id, date_trunc('hour', starttime)) AS query_packets
    FROM step_log
    WHERE kind = 'dist' AND starttime IS NOT NULL
)
SELECT tick, count(*) AS lasthour_internal_broadcasting FROM steps WHERE query_packets > 1000000 GROUP BY tick
