WITH raw AS (
    SELECT funding_amount, funding_amount AS amount_text, count(*) AS n_rows
    FROM raw_deals WHERE funding_amount IS NOT NULL GROUP BY ALL
)
SELECT amount_text, n_rows, funding_amount AS amount,
       CASE sign(funding_amount) WHEN 1 THEN 'positive' WHEN 0 THEN 'zero' WHEN -1 THEN 'negative'
            ELSE 'unreadable' END AS outcome
FROM {{raw_with_amounts}}
