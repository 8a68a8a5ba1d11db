WITH raised AS (
    SELECT sector, year, company_name, round(sum(exact), 2) AS total
    FROM {{exact_deals}}
    WHERE company_name IS NOT NULL AND sector IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT sector, year,
       row_number() OVER (PARTITION BY sector, year ORDER BY total DESC, company_name)::INTEGER
           AS rank,
       company_name, total::VARCHAR::DOUBLE AS total_raised,
       total_raised / nullif(sum(total) OVER (PARTITION BY sector, year), 0)::VARCHAR::DOUBLE
           AS share
FROM raised
QUALIFY rank <= 3
