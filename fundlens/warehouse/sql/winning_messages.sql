SELECT * FROM {{usable_messages}}
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY sent_at DESC, message_id DESC) = 1
