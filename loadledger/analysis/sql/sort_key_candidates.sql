WITH filtered AS (
    SELECT DISTINCT step_log.*, regexp_extract(info[8:], '[A-Za-z0-9_]+') AS filter_column
    FROM explain_log JOIN plan_step_log USING (query_id, nodeid) JOIN step_log USING (query_id, segment, step)
    WHERE nodeid > 0 AND starts_with(info, 'Filter:') AND kind = 'scan' AND filter_column <> ''
),
costs AS (
    SELECT
        tbl AS table_id,
        filter_column,
        sum(if(endtime > starttime, epoch_us(endtime) - epoch_us(starttime), 0)) AS micros,
        count(DISTINCT query_id) AS queries
    FROM filtered
    GROUP BY ALL
)
SELECT
    table_id, table_name, sortkey1, filter_column, micros / 1e6 AS scan_sec, queries,
    ifnull(sortkey1 = filter_column, false) AS already_sorted
FROM table_info JOIN costs USING (table_id)
QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY micros DESC, filter_column) = 1
