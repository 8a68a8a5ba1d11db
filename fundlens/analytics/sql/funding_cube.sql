SELECT grouping(sector, year, round)::INTEGER AS level, sector, year, round,
       count(*) AS deals, count(DISTINCT company_name) AS funded_companies,
       sum(exact)::VARCHAR::DOUBLE AS total_funding, total_funding / deals AS avg_funding
FROM {{exact_deals}}
GROUP BY CUBE (sector, year, round)
HAVING deals > 0
