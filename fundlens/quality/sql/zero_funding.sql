SELECT zero_funding FROM {{audit_before_cleaning}}
