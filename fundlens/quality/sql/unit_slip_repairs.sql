WITH tried AS (
    SELECT id, funding_amount, unnest([0.001, 0.01, 100, 1000])::DOUBLE AS factor,
           typical_amount, log10(funding_amount / typical_amount) / deviation AS spread
    FROM {{amount_outliers}}
), judged AS (
    SELECT *, abs(log10(funding_amount * factor / typical_amount)) / spread AS deviation FROM tried
)
SELECT id, funding_amount, factor, funding_amount * factor AS repaired_amount
FROM judged
WHERE deviation <= 2
QUALIFY row_number() OVER (PARTITION BY id ORDER BY deviation) = 1
