SELECT min_amount, max_amount, mean_amount FROM {{audit_before_cleaning}}
