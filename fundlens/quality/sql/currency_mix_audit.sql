WITH deals AS (FROM {{clean_deals_with_currency}})
SELECT year, currency, count(*) AS deals, sum(exact)::VARCHAR::DOUBLE AS face_total,
       face_total / sum(sum(exact)) OVER (PARTITION BY year)::VARCHAR::DOUBLE AS share_of_year
FROM {{with_exact_amounts}}
GROUP BY year, currency
