-- Smallest and largest usual ticket of each funding round; any other has 100,000 to 10,000,000.
WITH ranges(round, low, high) AS (
    VALUES ('Seed', 5e4, 2e6), ('Pre-Series A', 5e5, 5e6), ('Bridge', 1e6, 8e6),
           ('Series A', 2e6, 2e7), ('Series B', 1.5e7, 8e7), ('Series C', 5e7, 3e8)
), bounded AS (
    SELECT id, round, funding_amount,
           least(greatest(funding_amount, coalesce(low, 1e5)), coalesce(high, 1e7)) AS bound
    FROM companies LEFT JOIN ranges USING (round)
)
SELECT id, round, funding_amount, if(funding_amount < bound, 'below', 'above') AS side, bound
FROM bounded
WHERE funding_amount <> bound
