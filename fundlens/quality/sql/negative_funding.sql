SELECT negative_funding FROM {{audit_before_cleaning}}
