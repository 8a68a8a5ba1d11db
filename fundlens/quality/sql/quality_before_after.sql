SELECT 'before' AS stage, * FROM {{audit_before_cleaning}}
UNION ALL
SELECT 'after', * FROM {{audit_after_cleaning}}
