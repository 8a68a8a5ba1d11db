SELECT deal_id, message_id, sent_at, change_type = 'withdraw' AS withdrawn,
       CASE WHEN change_type <> 'withdraw' THEN
           COLUMNS('^(company_name|sector|city|funding_amount|round|investor|date|country|year)$')
       END
FROM {{winning_messages}}
