WITH scans AS (
    SELECT query_id, segment, step, tbl AS table_id, greatest(sum(row_count), 1)::DOUBLE AS actual
    FROM (SELECT DISTINCT * FROM step_log WHERE kind = 'scan' AND row_count IS NOT NULL)
    GROUP BY ALL
),
estimates AS (
    SELECT query_id, segment, step, greatest(max(est_rows), 1)::DOUBLE AS estimate
    FROM plan_step_log
    WHERE est_rows IS NOT NULL
    GROUP BY ALL
)
SELECT
    table_id,
    table_name,
    count(*) AS scans,
    count(*) FILTER (actual > 10 * estimate) AS underestimates,
    count(*) FILTER (estimate > 10 * actual) AS overestimates,
    exp(avg(abs(ln(actual / estimate)))) AS typical_error,
    max(greatest(actual / estimate, estimate / actual)) AS worst_error
FROM table_info JOIN scans USING (table_id) JOIN estimates USING (query_id, segment, step)
GROUP BY ALL
