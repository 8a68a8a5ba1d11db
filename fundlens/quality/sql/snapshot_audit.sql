WITH deals AS (SELECT * EXCLUDE (id) FROM companies)
SELECT * EXCLUDE (min_amount, max_amount, mean_amount, median_amount) FROM {{audit_of_deals}}
