WITH trimmed AS (FROM {{trim_strings}}), raw AS (FROM trimmed)
SELECT company_name, sector, city, funding_amount, round, investor,
       coalesce(iso, iso_time, month_first, day_first, named_month) AS date, country
FROM {{raw_date_readings}}
