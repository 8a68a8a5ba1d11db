WITH listings AS (
    SELECT company_name, sector, count(*) AS n, sum(exact) AS total,
           row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, sector) AS place
    FROM {{exact_deals}}
    WHERE company_name IS NOT NULL AND sector IS NOT NULL
    GROUP BY company_name, sector
)
SELECT company_name, count(*) AS sectors, sum(n)::BIGINT AS deals,
       arg_min(sector, place) AS main_sector,
       (sum(n) FILTER (place > 1))::BIGINT AS stray_deals,
       (sum(total) FILTER (place > 1))::VARCHAR::DOUBLE AS stray_funding
FROM listings
GROUP BY company_name
HAVING count(*) > 1
