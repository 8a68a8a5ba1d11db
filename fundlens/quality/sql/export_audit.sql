SELECT * EXCLUDE (min_amount, max_amount, mean_amount, median_amount)
FROM {{audit_before_cleaning}}
