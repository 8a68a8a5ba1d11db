SELECT nullif(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT * EXCLUDE (exact) REPLACE (round(exact, 2) AS funding_amount) FROM {{exact_deals}}
)
