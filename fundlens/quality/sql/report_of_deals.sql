-- The flattened quality report of the table `deals`.
WITH audit AS (FROM {{audit_of_deals}}),
nulls AS (SELECT count(*) - count(COLUMNS(*)) FROM deals),
counts AS (
    SELECT total_records, duplicates, invalid_funding, negative_funding, zero_funding, date_nulls,
           quality_score, 1 AS schema_ok
    FROM audit
), amounts AS (
    SELECT min_amount AS min, max_amount AS max, mean_amount AS mean, median_amount AS median
    FROM audit
)
SELECT metric, '' AS item, value::DOUBLE AS value FROM counts UNPIVOT (value FOR metric IN (*))
UNION ALL
SELECT 'missing_values', item, value FROM nulls UNPIVOT (value FOR item IN (*))
UNION ALL
SELECT 'funding_stats', item, value FROM amounts UNPIVOT INCLUDE NULLS (value FOR item IN (*))
UNION ALL
SELECT 'records_per_sector', sector, count(*) FROM deals WHERE sector IS NOT NULL GROUP BY sector
UNION ALL
SELECT 'records_per_round', round, count(*) FROM deals WHERE round IS NOT NULL GROUP BY round
UNION ALL
SELECT 'status', status, issues FROM audit
