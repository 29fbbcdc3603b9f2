WITH blocks AS (SELECT tbl, slice, count(*) AS n FROM block_list GROUP BY ALL),
slices AS (SELECT nullif(count(DISTINCT slice), 0) AS total FROM cluster_config WHERE kind = 'slice')
SELECT
    schema_name AS skew_schemaname,
    table_name AS skew_tablename,
    table_id AS skew_tableid,
    size_mb AS skew_size_in_mb,
    ifnull(diststyle <> 'EVEN' AND diststyle <> 'ALL', false)::INT AS skew_has_dist_key,
    (sortkey1 IS NOT NULL)::INT AS skew_has_sort_key,
    ifnull(encoded = 'Y', false)::INT AS skew_has_col_encoding,
    (max(n) - min(n)) / min(n) AS skew_ratio_across_slices,
    100 * count(*) / any_value(total) AS skew_pct_slices_populated
FROM table_info JOIN blocks ON tbl = table_id, slices
GROUP BY ALL
