-- The sector summary of the table `deals`. The mean is rounded half up in whole numbers.
SELECT sector, count(*) AS deals,
       round(sum(exact), 2)::VARCHAR::DOUBLE AS total_funding,
       floor(200 * sum(exact) + count(*))::HUGEINT // (2 * count(*)) / 100 AS avg_funding
FROM {{with_exact_amounts}}
GROUP BY sector
ORDER BY total_funding DESC, sector
