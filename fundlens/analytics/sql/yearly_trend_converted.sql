WITH rates AS (
    SELECT rate_date, max(rupees_per_dollar) AS rate
    FROM rupee_rates
    WHERE rupees_per_dollar > 0 AND isfinite(rupees_per_dollar)
    GROUP BY ALL
), rated AS (
    SELECT *, (SELECT arg_max(rate, rate_date) FROM rates WHERE rate_date <= date) AS rate
    FROM {{clean_deals_with_currency}}
    WHERE date IS NOT NULL
)
SELECT year, count(*) AS deals,
       count(*) FILTER (currency = 'rupee') AS rupee_deals,
       count(*) FILTER (currency = 'rupee' AND rate IS NULL) AS unconverted_deals,
       coalesce(fsum(funding_amount / if(currency = 'rupee', rate, 1)), 0) / 1e6 AS total_usd_m
FROM rated
GROUP BY year
