SELECT round, count(*) AS deals,
       floor(200 * sum(exact) + count(*))::HUGEINT // (2 * count(*)) / 100 AS avg_funding
FROM {{exact_deals}}
GROUP BY ALL
ORDER BY avg_funding DESC, round
