WITH deals AS MATERIALIZED (FROM {{clean_deals}}),
snapshot AS (
    SELECT coalesce(sum(exact), 0)::VARCHAR::DOUBLE AS total_funding,
           count(DISTINCT row(sector)) + least(count(DISTINCT row(company_name, sector)), 15)
               + count(DISTINCT year) + count(DISTINCT row(round))
               + least(count(DISTINCT investor), 10) + least(count(DISTINCT city), 10)
               AS insight_rows
    FROM {{with_exact_amounts}}
)
SELECT 'success' AS status, rows_in, duplicates_removed, null_amounts, invalid_amounts,
       rows_out AS rows_loaded, total_funding, issues, quality_score,
       audit.status AS quality_status, (SELECT coalesce(max(id), 0) + 1 FROM load_runs) AS run_id,
       insight_rows
FROM {{cleaning_funnel}} POSITIONAL JOIN snapshot POSITIONAL JOIN {{audit_of_deals}} AS audit
