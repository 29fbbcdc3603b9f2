WITH steps AS (
    SELECT
        query_id,
        segment,
        step,
        count(DISTINCT slice) AS slices,
        first(slice ORDER BY row_count DESC, slice) AS busiest_slice,
        max(row_count) AS max_rows,
        min(row_count) AS min_rows
    FROM step_log
    WHERE row_count IS NOT NULL
    GROUP BY ALL
)
SELECT *, (max_rows - min_rows) / greatest(min_rows, 1) AS skew_ratio
FROM steps
WHERE slices >= 2
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY skew_ratio DESC, segment, step) = 1
