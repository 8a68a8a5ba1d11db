WITH winners AS MATERIALIZED (FROM {{winning_messages}})
SELECT deal_id AS id, company_name, sector, city, funding_amount, round, investor, date, country,
       year, message_id
FROM winners WHERE change_type <> 'withdraw'
UNION ALL BY NAME
SELECT * FROM companies WHERE id NOT IN (SELECT deal_id FROM winners)
