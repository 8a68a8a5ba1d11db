WITH totals AS (
    SELECT sector, year, count(*) AS deals, sum(exact) AS total
    FROM {{exact_deals}}
    WHERE sector IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT t.sector, t.year, t.deals,
       t.total::VARCHAR::DOUBLE AS total_funding, p.total::VARCHAR::DOUBLE AS previous_total,
       total_funding / nullif(previous_total, 0) AS growth_factor,
       total_funding / nullif(sum(t.total) OVER (PARTITION BY t.year), 0)::VARCHAR::DOUBLE
           AS share_of_year
FROM totals AS t LEFT JOIN totals AS p ON p.sector = t.sector AND p.year = t.year - 1
