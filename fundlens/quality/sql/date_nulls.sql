SELECT date_nulls FROM {{audit_before_cleaning}}
