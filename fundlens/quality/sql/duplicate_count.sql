SELECT duplicates FROM {{audit_before_cleaning}}
