WITH hours AS (
    SELECT
        service_class,
        date_trunc('hour', queue_start_time) + INTERVAL 1 HOUR AS tick,
        sum(total_queue_time)::DOUBLE AS micros
    FROM queue_log
    WHERE service_class IS NOT NULL AND total_queue_time > 0
    GROUP BY ALL
),
centred AS (SELECT *, median(micros) OVER (PARTITION BY service_class, hour(tick)) AS usual FROM hours),
scaled AS (SELECT *, median(abs(micros - usual)) OVER (PARTITION BY service_class, hour(tick)) AS spread FROM centred)
SELECT
    service_class,
    tick,
    micros / 1e6 AS wait_sec,
    usual / 1e6 AS usual_sec,
    spread / 1e6 AS spread_sec,
    (micros - usual) / nullif(spread, 0) AS score
FROM scaled
