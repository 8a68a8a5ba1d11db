SELECT invalid_funding FROM {{audit_before_cleaning}}
