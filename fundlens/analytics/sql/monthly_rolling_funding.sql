WITH active AS (
    SELECT sector, date_trunc('month', date)::DATE AS month_start, count(*) AS n, sum(exact) AS total
    FROM {{exact_deals}}
    WHERE sector IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT sector,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM active
    GROUP BY sector
)
SELECT sector, month_start, coalesce(n, 0) AS deals,
       coalesce(total, 0)::VARCHAR::DOUBLE AS total_funding,
       coalesce(sum(n) OVER last_twelve, 0)::BIGINT AS deals_12m,
       coalesce(sum(total) OVER last_twelve, 0)::VARCHAR::DOUBLE AS funding_12m
FROM calendar LEFT JOIN active USING (sector, month_start)
WINDOW last_twelve AS (PARTITION BY sector ORDER BY month_start ROWS 11 PRECEDING)
