WITH known AS (
    SELECT * FROM {{usable_messages}}
    WHERE sent_at <= TIMESTAMP '2025-01-15'
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY sent_at DESC, message_id DESC) = 1
), deals AS (
    SELECT sector, funding_amount FROM known WHERE change_type <> 'withdraw'
    UNION ALL
    SELECT sector, funding_amount FROM companies WHERE id NOT IN (SELECT deal_id FROM known)
)
FROM {{funding_per_sector}}
