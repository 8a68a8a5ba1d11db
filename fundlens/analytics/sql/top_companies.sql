SELECT company_name, sector, round(sum(exact), 2)::VARCHAR::DOUBLE AS total_raised
FROM {{exact_deals}}
GROUP BY ALL
ORDER BY total_raised DESC, company_name, sector
LIMIT 15
