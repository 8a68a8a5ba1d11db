WITH deals AS (FROM {{clean_rows_per_file}} JOIN {{schema_check}} USING (file_id) WHERE schema_ok),
loaded AS (
    SELECT file_id, count(*) AS n, sum(exact) AS total FROM {{with_exact_amounts}} GROUP BY file_id
)
SELECT file_id, if(schema_ok, 'loaded', 'refused') AS status, accepted_lines AS rows_read,
       rejected_lines, coalesce(n, 0) AS rows_loaded,
       coalesce(total, 0)::VARCHAR::DOUBLE AS total_funding
FROM {{schema_check}} JOIN {{source_profile}} USING (file_id) LEFT JOIN loaded USING (file_id)
