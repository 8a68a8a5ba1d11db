SELECT sector, round, count(*) AS deals,
       min(funding_amount) AS min_amount, max(funding_amount) AS max_amount,
       sum(exact)::VARCHAR::DOUBLE / count(*) AS mean_amount,
       (quantile_disc(funding_amount, 0.5) - quantile_disc(-funding_amount, 0.5)) / 2
           AS median_amount
FROM {{exact_deals}}
GROUP BY ALL
