SELECT round, count(*) AS records
FROM {{normalised_deals}}
WHERE round IS NOT NULL
GROUP BY round
ORDER BY records DESC, round
