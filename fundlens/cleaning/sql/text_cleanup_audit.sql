WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM raw_deals),
raw AS (FROM numbered),
stages AS (
    SELECT 'given' AS stage, * EXCLUDE (funding_amount, date) FROM numbered
    UNION ALL BY NAME
    SELECT 'stripped' AS stage, * EXCLUDE (funding_amount, date) FROM {{raw_stripped}}
    UNION ALL BY NAME
    SELECT 'tidied' AS stage, * EXCLUDE (funding_amount, date, year) FROM {{raw_normalised}}
), cells AS (
    SELECT row_no, column_name,
           max(text) FILTER (stage = 'given') AS given,
           max(text) FILTER (stage = 'stripped') AS stripped,
           max(text) FILTER (stage = 'tidied') AS tidied
    FROM stages UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (company_name, sector, city, round, investor, country))
    GROUP BY ALL
)
SELECT column_name,
       count(row_no) FILTER (given IS NULL) AS already_null,
       count(*) FILTER (given IN {{missing_words}}) AS token_nulls,
       count(*) FILTER (stripped = '') AS blank_nulls,
       count(tidied) FILTER (stripped <> given) AS trimmed,
       count(*) FILTER (tidied <> stripped) AS recased,
       count(DISTINCT given) AS distinct_before,
       count(DISTINCT tidied) AS distinct_after
FROM unnest(['company_name', 'sector', 'city', 'round', 'investor', 'country']) AS n(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
