WITH daily AS (
    SELECT *, ts::DATE AS run_date
    FROM metric_archive
    WHERE skew_tableid IS NOT NULL AND skew_size_in_mb IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY skew_tableid, run_date ORDER BY ts DESC, id DESC) = 1
)
SELECT
    skew_tableid,
    last(skew_tablename ORDER BY run_date) AS skew_tablename,
    count(*) AS snapshots,
    min(run_date) AS first_date,
    max(run_date) AS last_date,
    last(skew_size_in_mb ORDER BY run_date) AS skew_size_in_mb,
    (last(skew_size_in_mb ORDER BY run_date) - first(skew_size_in_mb ORDER BY run_date))
        / nullif(last_date - first_date, 0) AS growth_mb_per_day,
    max(skew_ratio_across_slices) AS peak_skew_ratio
FROM daily
GROUP BY skew_tableid
