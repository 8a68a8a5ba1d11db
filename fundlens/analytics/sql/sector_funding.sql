WITH deals AS (FROM companies) FROM {{funding_per_sector}} ORDER BY total_funding DESC, sector
