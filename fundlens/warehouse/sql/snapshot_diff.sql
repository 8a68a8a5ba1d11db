WITH exported AS MATERIALIZED (FROM {{clean_deals}}),
kept AS (
    SELECT company_name, sector, city, funding_amount, round, investor, date, country, year
    FROM companies
)
SELECT 'added' AS change, * FROM (FROM exported EXCEPT FROM kept)
UNION ALL
SELECT 'removed', * FROM (FROM kept EXCEPT FROM exported)
