-- The table `raw` with each run of cased letters in its names as a capital and lower case.
SELECT * EXCLUDE (company_name, sector, city, round, country),
       list_reduce(
           regexp_extract_all(
               COLUMNS('^(company_name|sector|city|round|country)$'),
               '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda done, run: done || upper(run[1]) || lower(run[2:]), '')
FROM raw
