WITH raw AS (FROM raw_deals)
SELECT company_name, sector, city, funding_amount, round, investor, date, country
FROM {{raw_title_cased}}
