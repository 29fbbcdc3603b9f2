WITH fields AS (
    SELECT query_id, 'query_label' AS field_name, query_label AS raw FROM query_log
    UNION
    SELECT query_id, 'querytxt', querytxt FROM query_log
),
numbered AS (
    SELECT *, TRY_CAST(
        regexp_extract(raw, '^[\t\n\v\f\r\pZ\x{FEFF}]*([-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?)', 1) AS DOUBLE
    ) AS number
    FROM fields
)
SELECT
    query_id,
    field_name,
    CASE
        WHEN raw IS NULL OR number = 0 THEN 0
        WHEN abs(number) >= 1e-6 AND abs(number) < 1e21 THEN number
    END AS number_value,
    CASE
        WHEN number_value IS NULL
        THEN replace(regexp_replace(raw, ' GMT[^\n\r\x{2028}\x{2029}]*', '', 'gi'), '''', '"')
    END AS text_value
FROM numbered
