WITH stays AS (
    SELECT DISTINCT *, queue_start_time + to_microseconds(greatest(total_queue_time, 0)) AS admitted
    FROM queue_log
),
phases AS (
    SELECT service_class, true AS waiting, queue_start_time AS since, admitted AS till FROM stays
    UNION ALL
    SELECT service_class, false, admitted, exec_end_time FROM stays
),
hours AS (
    SELECT *, unnest(range(date_trunc('hour', since), till, INTERVAL 1 HOUR)) AS h FROM phases WHERE since < till
),
pieces AS (
    SELECT service_class, waiting, h, greatest(since, h) AS since, least(till, h + INTERVAL 1 HOUR) AS till FROM hours
),
levels AS (
    SELECT
        *,
        (epoch_us(till) - epoch_us(since)) / 3.6e9 AS share_of_hour,
        (
            SELECT count(*) FROM pieces other
            WHERE other.service_class IS NOT DISTINCT FROM p.service_class AND other.waiting = p.waiting
                AND other.h = p.h AND other.since <= p.since AND other.till > p.since
        ) AS open_at_start
    FROM pieces p
)
SELECT
    h + INTERVAL 1 HOUR AS tick,
    service_class AS wlm_queue_id,
    ifnull(max(open_at_start) FILTER (waiting), 0) AS peak_waiting,
    ifnull(max(open_at_start) FILTER (NOT waiting), 0) AS peak_executing,
    ifnull(sum(share_of_hour) FILTER (waiting), 0) AS avg_waiting,
    ifnull(sum(share_of_hour) FILTER (NOT waiting), 0) AS avg_executing
FROM levels
GROUP BY h, service_class
