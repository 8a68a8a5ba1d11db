SELECT median_amount FROM {{audit_before_cleaning}}
