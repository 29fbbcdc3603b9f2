WITH steps AS (
    SELECT sum(packets) OVER (PARTITION BY query_id) AS query_packets
    FROM step_log
    WHERE kind = 'dist' AND starttime >= TIMESTAMP '2024-01-30 14:00:00' AND starttime < TIMESTAMP '2024-01-30 15:00:00'
)
SELECT nullif(count(*), 0) AS lasthour_internal_broadcasting FROM steps WHERE query_packets > 1000000
