WITH gaps AS (
    SELECT covered + INTERVAL 1 HOUR AS gap_start, lead(covered) OVER (ORDER BY covered) AS gap_end
    FROM (SELECT DISTINCT date_trunc('hour', ts) AS covered FROM metric_archive)
),
missed AS (SELECT *, unnest(range(gap_start, gap_end, INTERVAL 1 HOUR)) AS run FROM gaps)
SELECT gap_start, gap_end, count(*) AS missed_runs, count(*) FILTER (hour(run) = 15) AS missed_daily_runs
FROM missed
GROUP BY ALL
