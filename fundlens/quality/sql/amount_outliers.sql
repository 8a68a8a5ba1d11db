WITH centred AS (
    SELECT *, log10(funding_amount) AS x, median(x) OVER (PARTITION BY round, year) AS m
    FROM companies
), spread AS (
    SELECT *, median(abs(x - m)) OVER (PARTITION BY round, year) AS d FROM centred
)
SELECT id, round, year, funding_amount, pow(10, m) AS typical_amount, (x - m) / d AS deviation
FROM spread
WHERE d > 0 AND abs(x - m) > 5 * d
