SELECT investor, count(*) AS deals, round(sum(exact), 2)::VARCHAR::DOUBLE AS total_deployed
FROM {{exact_deals}}
WHERE investor IS NOT NULL
GROUP BY ALL
ORDER BY deals DESC, investor
LIMIT 10
