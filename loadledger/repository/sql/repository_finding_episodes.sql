WITH reports AS (
    SELECT DISTINCT
        if(missingstats_plan_node IS NULL, 'performance_alerts', 'missing_statistics') AS metric,
        coalesce(missingstats_plan_node, alerted_table) AS subject,
        if(missingstats_plan_node IS NULL, alerted_event, NULL) AS alert_kind,
        date_trunc('hour', ts) AS h
    FROM metric_archive
    WHERE subject IS NOT NULL
),
checks AS (SELECT DISTINCT metric, h FROM reports),
misses AS (
    SELECT metric, subject, alert_kind, h FROM (SELECT DISTINCT * EXCLUDE (h) FROM reports) JOIN checks USING (metric)
    EXCEPT
    FROM reports
),
cleared AS (
    SELECT r.*, min(m.h) AS cleared_at
    FROM reports r
    LEFT JOIN misses m
        ON m.metric = r.metric AND m.subject = r.subject AND m.alert_kind IS NOT DISTINCT FROM r.alert_kind AND m.h > r.h
    GROUP BY ALL
)
SELECT
    metric,
    subject,
    alert_kind,
    row_number() OVER (PARTITION BY metric, subject, alert_kind ORDER BY min(h))::INT AS episode_no,
    min(h) AS first_seen,
    max(h) AS last_seen,
    count(*) AS checks,
    cleared_at
FROM cleared
GROUP BY metric, subject, alert_kind, cleared_at
