SELECT country, count(*) AS deals, count(DISTINCT company_name) AS funded_companies,
       sum(exact)::VARCHAR::DOUBLE AS total_funding,
       min(date) AS first_date, max(date) AS last_date
FROM {{exact_deals}}
GROUP BY country
