WITH cleaned AS (
    SELECT file_id, count(*) AS kept,
           10 * count(*) - count(company_name) - count(sector) - count(city) - count(funding_amount)
               - count(round) - count(investor) - 2 * count(date) - count(country) - count(year)
               AS faults
    FROM {{clean_rows_per_file}}
    GROUP BY file_id
)
SELECT file_id, accepted_lines AS rows_read, coalesce(kept, 0) AS rows_clean,
       coalesce(faults, 0) AS issues, greatest(100 - issues, 0) AS quality_score,
       if(issues = 0, 'PASS', 'WARN') AS status, schema_ok,
       schema_ok AND quality_score >= 80 AS published
FROM {{schema_check}} JOIN {{source_profile}} USING (file_id) LEFT JOIN cleaned USING (file_id)
