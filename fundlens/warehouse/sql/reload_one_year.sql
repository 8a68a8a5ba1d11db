WITH deals AS (
    SELECT * EXCLUDE (id) FROM companies WHERE year IS DISTINCT FROM 2023
    UNION ALL BY NAME
    SELECT * FROM {{clean_deals}} WHERE year = 2023
)
SELECT year, count(*) AS deals, count(DISTINCT company_name) AS funded_companies,
       sum(exact)::VARCHAR::DOUBLE AS total_funding
FROM {{with_exact_amounts}}
GROUP BY year
