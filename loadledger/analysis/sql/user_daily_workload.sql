WITH steps AS (SELECT DISTINCT * FROM step_log),
stays AS (SELECT DISTINCT * FROM queue_log),
queries AS (
    SELECT DISTINCT
        q.*,
        (SELECT sum(total_queue_time) FROM stays WHERE query_id = q.query_id AND total_queue_time > 0) AS waited,
        (SELECT sum(row_count) FROM steps WHERE query_id = q.query_id AND kind = 'scan') AS scanned,
        query_id IN (
            SELECT query_id FROM steps WHERE is_diskbased = 't' AND left(step_label, 4) IN ('hash', 'sort', 'aggr')
        ) AS spilled,
        query_id IN (SELECT query_id FROM alert_log) AS alerted
    FROM query_log q
)
SELECT
    userid,
    starttime::DATE AS run_date,
    count(*) AS queries,
    sum(if(endtime > starttime, epoch_us(endtime) - epoch_us(starttime), 0)) / 1e6 AS run_sec,
    sum(ifnull(waited, 0)) / 1e6 AS wait_sec,
    sum(ifnull(scanned, 0))::BIGINT AS scanned_rows,
    count(*) FILTER (spilled) AS spilled_queries,
    count(*) FILTER (alerted) AS alerted_queries
FROM queries
GROUP BY ALL
