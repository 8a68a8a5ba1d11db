SELECT sector, count(*) AS records
FROM {{normalised_deals}}
WHERE sector IS NOT NULL
GROUP BY sector
ORDER BY records DESC, sector
