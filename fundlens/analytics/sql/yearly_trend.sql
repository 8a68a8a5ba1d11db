SELECT year, count(*) AS deals, floor(sum(exact) + 5000)::HUGEINT // 10000 / 100 AS total_usd_m
FROM {{exact_deals}}
WHERE year IS NOT NULL
GROUP BY ALL
ORDER BY ALL
