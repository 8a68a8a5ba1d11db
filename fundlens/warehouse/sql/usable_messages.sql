SELECT * FROM {{normalised_messages}}
WHERE deal_id IS NOT NULL AND sent_at IS NOT NULL
  AND (change_type = 'withdraw' OR change_type IN ('new', 'amend') AND funding_amount > 0)
