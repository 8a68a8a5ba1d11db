WITH equal_rows AS (
    SELECT * EXCLUDE (amount_text), count(*) AS n, min(amount_text) AS first_text
    FROM {{normalised_with_amount_text}}
    GROUP BY ALL
)
SELECT * EXCLUDE (n, first_text), 'duplicate' AS reason, n - 1 AS dropped_rows,
       first_text AS amount_text
FROM equal_rows WHERE n > 1
UNION ALL
SELECT * EXCLUDE (n, first_text), if(funding_amount IS NULL, 'null_amount', 'invalid_amount'), 1,
       first_text
FROM equal_rows WHERE funding_amount IS NULL OR funding_amount <= 0
