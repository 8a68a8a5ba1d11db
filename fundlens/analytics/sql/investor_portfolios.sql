WITH sectors AS (
    SELECT investor, sector, count(*) AS n FROM companies WHERE sector IS NOT NULL GROUP BY ALL
), tastes AS (
    SELECT investor, first(sector ORDER BY n DESC, sector) AS top_sector,
           sum(n * n) / (sum(n) * sum(n)) AS concentration
    FROM sectors
    GROUP BY investor
), activity AS (
    SELECT investor, count(*) AS deals, count(DISTINCT company_name) AS funded_companies,
           sum(exact)::VARCHAR::DOUBLE AS total_deployed,
           (quantile_disc(funding_amount, 0.5) - quantile_disc(-funding_amount, 0.5)) / 2
               AS median_ticket,
           min(date) AS first_date, max(date) AS last_date
    FROM {{exact_deals}}
    WHERE investor IS NOT NULL
    GROUP BY investor
)
SELECT * FROM activity LEFT JOIN tastes USING (investor)
