-- The table `raw` without outer white space in the deal fields.
SELECT * EXCLUDE (company_name, sector, city, funding_amount, round, investor, date, country),
       regexp_replace(
           COLUMNS('^(company_name|sector|city|funding_amount|round|investor|date|country)$'),
           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
FROM raw
