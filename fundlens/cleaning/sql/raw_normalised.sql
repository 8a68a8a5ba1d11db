-- Every row of the table `raw`, normalised, with its year. Other columns are unchanged.
WITH known AS (FROM {{raw_without_missing_words}}),
stripped AS (WITH raw AS (FROM known) FROM {{raw_stripped}}),
cased AS (WITH raw AS (FROM stripped) FROM {{raw_title_cased}}),
priced AS (WITH raw AS (FROM cased) FROM {{raw_with_amounts}}),
typed AS (
    SELECT * EXCLUDE (company_name, sector, city, funding_amount, round, investor, date, country),
           nullif(company_name, '') AS company_name,
           nullif(sector, '') AS sector,
           nullif(city, '') AS city,
           funding_amount,
           nullif(round, '') AS round,
           nullif(investor, '') AS investor,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d?-\d\d?') AND date NOT LIKE '0000%'
                THEN TRY_CAST(date AS DATE) END AS date,
           nullif(country, '') AS country
    FROM priced
)
SELECT *, year(date)::INTEGER AS year FROM typed
