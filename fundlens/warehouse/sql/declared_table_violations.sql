SELECT company_name, sector, city, funding_amount, round, investor, date, year, country,
       'company_name NOT NULL' AS broken_rule
FROM {{clean_deals}}
WHERE company_name IS NULL
