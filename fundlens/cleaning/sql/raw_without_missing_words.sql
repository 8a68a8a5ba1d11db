-- The table `raw` with missing-value words in the deal fields turned into nulls.
SELECT * EXCLUDE (company_name, sector, city, funding_amount, round, investor, date, country),
       CASE WHEN COLUMNS('^(company_name|sector|city|funding_amount|round|investor|date|country)$')
                 NOT IN {{missing_words}}
            THEN COLUMNS('^(company_name|sector|city|funding_amount|round|investor|date|country)$')
       END
FROM raw
